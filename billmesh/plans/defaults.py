"""Default run calendar and parameters of the standard plans.

The payments feed covers updates made in September 2026 and the natural run
day after it is 2026-10-01. Every plan takes these as keyword arguments, so a
scheduled run passes its own dates.
"""

import datetime as dt

# Training cutoff of the weekly model: payments created strictly after it.
MODEL_CUTOFF = dt.datetime(2026, 8, 1)
# Run day of the daily job, and the instant its merge is stamped with.
RUN_DAY = dt.date(2026, 10, 1)
RUN_AS_OF = dt.datetime(2026, 10, 1)
# Overlap, in days, re-fetched before the last loaded date.
OVERLAP_DAYS = 1
# Look-back, in days, when a service has never loaded.
FIRST_LOOKBACK_DAYS = 30
# Training window of the daily run: the 30 days before the run day.
DAILY_TRAINING_DAYS = 30
# Neighbours per client by default, and for the post-build validation.
DEFAULT_K = 5
VALIDATION_K = 10
VALIDATION_PAYMENTS = 5
# Instant for the time-travel view.
AS_OF_INSTANT = dt.datetime(2026, 6, 15)
# Lower bound of the incremental scan.
SCAN_BOUND = dt.date(2026, 9, 15)
# Lower bound of the scan of saved API pages.
PAGED_SCAN_BOUND = dt.date(2026, 9, 24)
# Dates read back from the landing zone (the last has no partition).
LANDED_DATES = [dt.date(2026, 9, 3), dt.date(2026, 9, 4), dt.date(2026, 10, 20)]
# Ledger entries recorded by the upsert plan, and when.
LEDGER_ENTRIES = [("payments", dt.date(2026, 10, 1)), ("companies", dt.date(2026, 8, 30))]
LEDGER_AT = dt.datetime(2026, 10, 1, 3, 0, 0)
# Services asked about by the resume plan; the last has never loaded.
RESUME_SERVICES = ["payments", "companies", "new_service"]
# Services that must have loaded before payments are ingested.
REQUIRED_SERVICES = ["companies"]
# Later payments of the hold-out evaluation: created on or after this instant.
HOLDOUT_FROM = dt.datetime(2026, 9, 1)
# Days on which the backtest builds a model, and how long it then looks ahead.
BACKTEST_DAYS = [dt.date(2026, month, 1) for month in (5, 6, 7, 8)]
BACKTEST_HORIZON_DAYS = 30
# Training cutoff of the model whose lists are published after the daily run.
PUBLISH_CUTOFF = dt.datetime(2026, 9, 1)
# A correction is late when updated more than this many days after creation.
LATE_AFTER_DAYS = 7
