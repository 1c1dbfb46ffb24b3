"""Ready-to-run plans: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the engine's tables as ``<name>.parquet``.
Parameters default to the standard run calendar in :mod:`billmesh.plans.defaults`
and can be overridden by keyword.
"""
