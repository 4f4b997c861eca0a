import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowvet.schemas import ENVELOPE_SCHEMA, TRANSACTION_FIELDS

# A made-up payment record for the tests; cases change one field at a time.
BASE = {
    "transaction_id": "T1",
    "customer_id": "CUST1000",
    "amount": 250.5,
    "payment_method": "UPI",
    "location": "Pune",
    "transaction_timestamp": "2024-01-01T00:00:00+00:00",
    "status": "SUCCESS",
}


def record(**changes):
    """A payload built from the base record; ``None`` values are written as JSON null,
    and keys given in ``drop`` are removed."""
    drop = changes.pop("drop", ())
    body = {**BASE, **changes}
    for k in drop:
        body.pop(k)
    return json.dumps(body)


def envelopes(spark, payloads, batch_ids=None, topic="t"):
    """Envelope rows for raw payload texts, one per offset, with a batch column."""
    rows = []
    for i, p in enumerate(payloads):
        b = 0 if batch_ids is None else batch_ids[i]
        rows.append((topic, 0, i, None, p, b))
    schema = T.StructType(ENVELOPE_SCHEMA.fields + [T.StructField("batch_id", T.IntegerType())])
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("timestamp", F.timestamp_seconds(F.col("offset")))


__all__ = ["BASE", "record", "envelopes", "TRANSACTION_FIELDS"]
