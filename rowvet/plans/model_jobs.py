"""Outlier-model jobs: training, scoring, saving, and model-driven labels."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowvet.operators import reports as R
from rowvet.operators.iforest import (
    IsolationForest, IsolationForestModel, anomalous_ids, flag_anomalous_keys as flag_keys, flagged_share,
)
from rowvet.operators.quantiles import approx_quantile
from rowvet.operators.rules import VALID
from rowvet.plans.checks import labelled_landing
from rowvet.plans.labelling import label_records as label_all, to_silver
from rowvet.schemas import LINEAGE
from rowvet.session import run_folder
from rowvet.sources.tables import table

AMOUNT_FOREST = dict(features=("amount",), n_trees=100, sample_size=256, contamination=0.05, seed=42,
                     identity=LINEAGE)


def training_rows(silver: DataFrame) -> DataFrame:
    """Amounts of VALID records; VALID implies 0 < amount <= 100000, so all are finite."""
    return silver.where((F.col("quality_status") == F.lit(VALID)) & F.col("amount").isNotNull()).select(
        *LINEAGE, "amount"
    )


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts of the landing layer's VALID Silver records: the outlier model's training rows."""
    return training_rows(labelled_landing(spark, folder))


def landing_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of the landing layer, kept for jobs that both train on it and score it."""
    return to_silver(labelled_landing(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)


def fit_amount_model(spark: SparkSession, folder: str, silver: DataFrame | None = None
                     ) -> tuple[IsolationForestModel, DataFrame]:
    source = silver if silver is not None else to_silver(labelled_landing(spark, folder))
    train = training_rows(source).persist(StorageLevel.MEMORY_AND_DISK)
    return IsolationForest(**AMOUNT_FOREST).fit(train), train


def iforest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The node table of an isolation forest fitted on the training amounts (100 trees, seed 42)."""
    model, train = fit_amount_model(spark, folder)
    train.unpersist()
    return model.node_table(spark)


def iforest_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The exact 0.95-quantile cut of the training scores and the share of rows above it."""
    model, train = fit_amount_model(spark, folder)
    return flagged_share(model.transform(train), model.threshold)


def approx_training_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The cut from a mergeable quantile sketch (rank error at most 1e-4) instead of the exact one.

    The sketch is asked for the lower order statistic of the exact cut's
    interpolation (0-based rank ``floor(q * (n - 1))``): any value from it up to the
    next order statistic flags the same rows as the exact cut.
    """
    model, train = fit_amount_model(spark, folder)
    scored = train.withColumn("score", model.score_column(spark)).persist(StorageLevel.MEMORY_AND_DISK)
    n = scored.count()
    q = 1.0 - model.contamination
    rank = math.floor(q * (n - 1))
    cut = approx_quantile(scored, "score", min(1.0, (rank + 1) / n), accuracy=10_000)
    return flagged_share(scored, cut)


def saved_amount_model(spark: SparkSession, folder: str, name: str, silver: DataFrame | None = None
                       ) -> tuple[IsolationForestModel, str]:
    model, train = fit_amount_model(spark, folder, silver)
    train.unpersist()
    path = run_folder(spark, name)
    model.save(spark, path)
    return IsolationForestModel.load(spark, path), path


def iforest_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score and outlier flag of every Silver record's amount, from the saved and reloaded forest."""
    silver = landing_silver(spark, folder)
    model, _ = saved_amount_model(spark, folder, "iforest_predict", silver)
    return model.transform(silver).select(*LINEAGE, "amount", "score", "ml_flag")


def iforest_anomalous_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the transaction IDs with at least one flagged amount."""
    silver = landing_silver(spark, folder)
    model, _ = saved_amount_model(spark, folder, "iforest_anomalous_ids", silver)
    return anomalous_ids(model.transform(silver))


def flag_anomalous_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each Silver record shares an ID with a model outlier of its batch."""
    silver = landing_silver(spark, folder)
    model, _ = saved_amount_model(spark, folder, "flag_anomalous_keys", silver)
    out = flag_keys(silver, model)
    return out.select(*LINEAGE, "batch_id", "transaction_id", "ml_anomaly")


def iforest_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from the fitted forest and from its saved and reloaded copy, side by side."""
    silver = landing_silver(spark, folder)
    model, train = fit_amount_model(spark, folder, silver)
    train.unpersist()
    path = run_folder(spark, "iforest_save_load")
    model.save(spark, path)
    loaded = IsolationForestModel.load(spark, path)
    both = silver.select(
        *LINEAGE, model.score_column(spark).alias("score"), loaded.score_column(spark).alias("reloaded_score")
    )
    return both


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of a fit and how many of them the new forest flags."""
    model, train = fit_amount_model(spark, folder)
    return model.transform(train).agg(
        F.count(F.lit(1)).alias("training_rows"), F.count_if("ml_flag").alias("flagged_rows")
    )


def train_model(spark: SparkSession, silver: DataFrame, path: str) -> DataFrame:
    """Fit the amount model on ``silver``'s VALID amounts, save it under ``path``, and summarise."""
    train = training_rows(silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = IsolationForest(**AMOUNT_FOREST).fit(train)
        model.save(spark, path)
        saved = IsolationForestModel.load(spark, path)
        return saved.transform(train).agg(
            F.count(F.lit(1)).alias("training_rows"),
            F.count_if("ml_flag").alias("flagged_rows"),
            F.lit(saved.threshold).cast("double").alias("threshold"),
        ).persist()
    finally:
        train.unpersist()


def train_iforest_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload the amount model; report training rows, flagged rows and the cut."""
    out = train_model(spark, to_silver(labelled_landing(spark, folder)), run_folder(spark, "train_iforest_model"))
    out.count()
    return out


def iforest_retrain_cycle(spark: SparkSession, folder: str, rounds: int = 3) -> DataFrame:
    """Round 1 trains on VALID Silver without a model; each later round relabels the landed
    batches with the previous model and trains on the VALID rows that remain."""
    bronze = table(spark, folder, "bronze_landing")
    rows = []
    model = None
    for r in range(1, rounds + 1):
        silver = label_all(bronze, model=model).select("quality_status", *LINEAGE, "amount")
        train = training_rows(silver).persist(StorageLevel.MEMORY_AND_DISK)
        model = IsolationForest(**AMOUNT_FOREST).fit(train)
        stats = model.transform(train).agg(F.count(F.lit(1)), F.count_if("ml_flag")).first()
        rows.append((r, int(stats[0]), int(stats[1])))
        train.unpersist()
    return spark.createDataFrame(rows, "round int, training_rows bigint, flagged_rows bigint")


def report_ml_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Silver labelled with the trained model; rows whose reason names the model anomaly."""
    model, _ = saved_amount_model(spark, folder, "report_ml_anomalies")
    silver = to_silver(label_all(table(spark, folder, "bronze_landing"), model=model))
    return R.ml_anomalies(silver)


def iforest_multi_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Forest on events' value and hour of day; every events row scored."""
    events = table(spark, folder, "events").withColumns(
        {"f_value": F.col("value").cast("double"), "f_hour": F.hour("ts").cast("double")}
    )
    forest = IsolationForest(features=("f_value", "f_hour"), n_trees=100, sample_size=256,
                             contamination=0.05, seed=42)
    model = forest.fit(events)
    return model.transform(events).select("event_id", "score", "ml_flag")
