"""Pairwise reconciliation of exports.

Each export is aggregated to one row containing its trip fingerprint and its small hourly table. Only these
summaries are self-joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.reconcile.fingerprints import fingerprint_exports, verdict
from tripsieve.schema import HOURLY_TYPES
from tripsieve.sources.scratch import materialize


def reconcile_exports(export_trips: DataFrame, export_hourly: DataFrame) -> DataFrame:
    """Return row counts, fingerprints and a verdict for each pair of exports found in either table."""
    hourly = (
        export_hourly.groupBy("export_id", *HOURLY_TYPES).count().groupBy("export_id")
    )
    hourly = hourly.agg(
        F.sort_array(F.collect_list(F.struct(*HOURLY_TYPES, "count"))).alias("hourly")
    )
    summaries = fingerprint_exports(export_trips).join(hourly, "export_id", "full")
    summaries = materialize(
        summaries.fillna({"row_count": 0, "fingerprint": "0"}), "fingerprints"
    )

    left = summaries.toDF("left_id", "left_rows", "left_hash", "left_hourly")
    right = summaries.toDF("right_id", "right_rows", "right_hash", "right_hourly")
    trips_equal = (F.col("left_rows") == F.col("right_rows")) & (
        F.col("left_hash") == F.col("right_hash")
    )
    hourly_equal = F.col("left_hourly").eqNullSafe(F.col("right_hourly"))
    return left.join(right, F.col("left_id") < F.col("right_id")).select(
        *(
            f"{side}_{name}"
            for name in ("id", "rows", "hash")
            for side in ("left", "right")
        ),
        trips_equal.alias("trips_equal"),
        hourly_equal.alias("hourly_equal"),
        verdict(trips_equal & hourly_equal),
    )
