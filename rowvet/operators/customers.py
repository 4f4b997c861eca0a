"""Payment patterns of customers, as features for the outlier model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvet.operators.rules import ANOMALY, VALID

CUSTOMER_FEATURES = ("transactions", "mean_amount", "largest_amount", "failed_share")


def customer_features(labelled: DataFrame) -> DataFrame:
    """One row per customer over the usable records: VALID or ANOMALY, with a finite amount."""
    amount = F.col("amount")
    finite = ~F.isnan(amount) & (F.abs(amount) < F.lit(float("inf")))
    usable = labelled.where(F.col("quality_status").isin(VALID, ANOMALY) & finite)
    return usable.groupBy("customer_id").agg(
        F.count("*").alias("transactions"),
        F.avg("amount").alias("mean_amount"),
        F.max("amount").alias("largest_amount"),
        (F.count_if(F.col("status") == "FAILED") / F.count("*")).alias("failed_share"),
    )
