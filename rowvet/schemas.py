"""Column layouts shared by every layer: message rows, envelopes, records and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Transaction payload fields, in schema order.  The order decides which missing
# value is named first.
TRANSACTION_FIELDS = (
    "transaction_id",
    "customer_id",
    "amount",
    "payment_method",
    "location",
    "transaction_timestamp",
    "status",
)

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name == "amount" else T.StringType())
        for name in TRANSACTION_FIELDS
    ]
)

# Columns of a message source (the Kafka source layout).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LINEAGE = ("topic", "partition", "offset")
ENVELOPE = ("topic", "partition", "offset", "timestamp", "raw_json")

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("raw_json", T.StringType()),
    ]
)

BRONZE_SCHEMA = T.StructType(ENVELOPE_SCHEMA.fields + [T.StructField("batch_id", T.IntegerType())])

VERDICT_FIELDS = [
    T.StructField("quality_status", T.StringType()),
    T.StructField("quality_reason", T.StringType()),
]



def quality_results_schema(record: T.StructType) -> T.StructType:
    """The record's fields with its verdict and batch."""
    return T.StructType(record.fields + VERDICT_FIELDS + [T.StructField("batch_id", T.IntegerType())])


def silver_schema(record: T.StructType) -> T.StructType:
    """The record's fields with its verdict, lineage and batch."""
    lineage = [f for f in ENVELOPE_SCHEMA.fields if f.name != "raw_json"]
    return T.StructType(record.fields + VERDICT_FIELDS + lineage + [T.StructField("batch_id", T.IntegerType())])


QUALITY_RESULTS_SCHEMA = quality_results_schema(TRANSACTION_SCHEMA)
SILVER_SCHEMA = silver_schema(TRANSACTION_SCHEMA)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)
QUALITY_RESULTS_COLUMNS = tuple(f.name for f in QUALITY_RESULTS_SCHEMA.fields)

METRIC_COUNTS = (
    "total_records",
    "valid_records",
    "invalid_records",
    "duplicate_records",
    "schema_violations",
    "anomalies",
)

METRICS_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.IntegerType()), T.StructField("metric_timestamp", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in METRIC_COUNTS]
    + [T.StructField("quality_score", T.DoubleType())]
)

SEEN_KEYS_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("first_batch_id", T.LongType())]
)

# Highest message offset of each topic partition and batch, used to drop re-delivered messages.
OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("max_offset", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)

# Columns shown by the report page and the batch preview.
REPORT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "amount",
    "payment_method",
    "location",
    "status",
    "quality_status",
    "quality_reason",
)
