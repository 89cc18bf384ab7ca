"""Split trips at hour or day boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.functions import clock
from tripsieve.schema import DROPOFF, PICKUP


def split_by_period(timed_trips: DataFrame, period_sec: int) -> DataFrame:
    """Explode each cleaned trip into one row per ``period`` it overlaps.

    The overlap is the half-open interval ``[from_sec, until_sec)``, in whole seconds from the period start.
    The trip duration limit bounds the number of rows per trip.
    """
    intervals = timed_trips.withColumns(
        {
            "from_sec": clock.epoch_seconds(F.col(PICKUP)),
            "until_sec": clock.epoch_seconds(F.col(DROPOFF)),
        }
    )
    first = clock.floor_div(F.col("from_sec"), period_sec)
    last = clock.floor_div(F.col("until_sec") - 1, period_sec)
    period_start = F.col("period") * period_sec
    return intervals.withColumn(
        "period", F.explode(F.sequence(first, last))
    ).withColumns(
        {
            "from_sec": F.greatest(F.col("from_sec") - period_start, F.lit(0)),
            "until_sec": F.least(F.col("until_sec") - period_start, F.lit(period_sec)),
        }
    )
