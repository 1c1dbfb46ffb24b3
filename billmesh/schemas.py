"""Declared schemas of every table the engine reads or writes.

Feeds arrive as text exactly as the upstream APIs send them; the history, the
company dimension and the ledger carry the warehouse types. Reading with a
declared schema keeps plans stable when a file gains or loses a column and
lets Parquet prune columns without sampling.
"""

from pyspark.sql import types as T

# Payment records as the payments API returns them: every field is text.
PAYMENT_FEED = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("payment_at", T.StringType()),
        T.StructField("company_code", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("external_client_id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)

FEED_COLUMNS = [f.name for f in PAYMENT_FEED.fields]

# Conformed payment versions, typed as the history stores them.
CONFORMED_PAYMENT = T.StructType(
    [
        T.StructField("payment_id", T.StringType()),
        T.StructField("payment_at", T.TimestampNTZType()),
        T.StructField("company_code", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DecimalType(15, 2)),
        T.StructField("external_client_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

CONFORMED_COLUMNS = [f.name for f in CONFORMED_PAYMENT.fields]

# The type-2 payment history: one row per version of (payment_id, company_code).
PAYMENT_HISTORY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("payment_id", T.StringType()),
        T.StructField("payment_at", T.TimestampNTZType()),
        T.StructField("company_code", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DecimalType(15, 2)),
        T.StructField("external_client_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("end_date", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)

HISTORY_COLUMNS = [f.name for f in PAYMENT_HISTORY.fields]

# The company catalogue as the companies API returns it.
COMPANY_FEED = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("company_code", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("is_top_biller", T.BooleanType()),
    ]
)

# The published company dimension.
COMPANY_DIMENSION = T.StructType(
    [
        T.StructField("company_id", T.StringType()),
        T.StructField("company_code", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("is_top_biller", T.BooleanType()),
    ]
)

DIMENSION_COLUMNS = [f.name for f in COMPANY_DIMENSION.fields]

# The load ledger: one row per successful load of a service and date.
LOAD_LEDGER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("last_date_update", T.DateType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

LEDGER_COLUMNS = [f.name for f in LOAD_LEDGER.fields]

# Saved answers of the payments API, one row per page requested.
PAYMENT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("updated_from", T.DateType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

RECOMMENDATION_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("num_recommendations", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

# One company element of a recommendation list.
COMPANY_DETAIL = T.StructType(
    [
        T.StructField("company_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("company_code", T.StringType()),
    ]
)

# Feature records exported with the model.
COMPANY_FEATURES = T.StructType(
    [
        T.StructField("company_id", T.StringType()),
        T.StructField("average_amount", T.DoubleType()),
        T.StructField("average_frequency", T.DoubleType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("is_top_biller", T.BooleanType()),
        T.StructField("co_occurrence_vector", T.ArrayType(T.LongType())),
    ]
)

FEATURE_RECORD = T.StructType(
    COMPANY_FEATURES.fields + [T.StructField("vector_dimension", T.IntegerType())]
)

VECTOR_INDEX = T.StructType(
    [
        T.StructField("company_id", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.DoubleType())),
        T.StructField("norm", T.DoubleType()),
        T.StructField("vector_dimension", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "payment_feed": PAYMENT_FEED,
    "payment_history": PAYMENT_HISTORY,
    "payment_pages": PAYMENT_PAGES,
    "company_feed": COMPANY_FEED,
    "load_ledger": LOAD_LEDGER,
    "recommendation_requests": RECOMMENDATION_REQUESTS,
}
