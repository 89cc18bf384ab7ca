"""Holdout split and model evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.operators.running import running_totals
from tripsieve.schema import PICKUP
from tripsieve.sources import storage
from tripsieve.sources.parquet import write_table

log = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return whether a trip is in the holdout set. Splitting by day avoids leaking daily effects such as weather."""
    return F.dayofmonth(F.col(PICKUP).cast("date")) % 5 == 0


def report(metrics: DataFrame, output_dir: str, title: str) -> None:
    """Write a single-row metrics table to the ``report`` subfolder and log it."""
    log.info(
        "%s: %s",
        title,
        write_table(metrics, storage.join(output_dir, "report")).first().asDict(),
    )


def compute_auc(scored: DataFrame, label_col: str, probability_col: str) -> DataFrame:
    """Return one row with the trip count and the exact ROC AUC (``auc``), counting ties as half."""
    counts = scored.groupBy(F.col(probability_col).alias("step")).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    counts = counts.withColumns({"reached": F.col("negatives"), "wanted": F.lit(True)})
    counts = running_totals(counts, ["step"], ["reached"], "wanted")
    counts = counts.withColumn("outranked", F.col("reached") - F.col("negatives") / 2)
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return counts.agg(
        F.sum(F.col("positives") + F.col("negatives")).alias("held_out_trips"),
        F.try_divide(F.sum(F.col("positives") * F.col("outranked")), pair_count).alias(
            "auc"
        ),
    )
