"""Report-page jobs over Silver and metrics of the landing layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowvet.operators import reports as R
from rowvet.plans.checks import labelled_landing
from rowvet.plans.labelling import to_silver


def report_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """All-time totals by status and the overall quality score of the landing layer's Silver."""
    return R.kpis(to_silver(labelled_landing(spark, folder)))


def report_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Silver records per status, largest first."""
    return R.status_distribution(to_silver(labelled_landing(spark, folder)))


def report_recent(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty Silver records with the latest message time."""
    return R.recent(to_silver(labelled_landing(spark, folder)), 20)


def report_problem_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every Silver record whose status is not VALID."""
    return R.problem_rows(to_silver(labelled_landing(spark, folder)))


def results_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the first twenty Silver records in partition and offset order."""
    return R.preview(labelled_landing(spark, folder), 20)
