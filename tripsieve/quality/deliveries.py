"""Detect duplicates, late-arriving trips, reversals and feed gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions import clock
from tripsieve.functions.values import is_finite
from tripsieve.operators.repeats import count_copies
from tripsieve.operators.rules import drop_incomplete, filter_valid_trips
from tripsieve.operators.zones import join_trip_zones
from tripsieve.schema import CORE_COLUMNS, CORE_TYPES, PICKUP

_AMOUNT_COLUMNS = ("fare_amount", "total_amount")
_NON_KEY_COLUMNS = ("passenger_count", "payment_type")
_CHARGE_TYPES = {
    name: dtype for name, dtype in CORE_TYPES.items() if name not in _NON_KEY_COLUMNS
}


def find_duplicates(raw_trips: DataFrame) -> DataFrame:
    """Return the complete trips that occur more than once, with their copy counts and file months."""
    duplicates = count_copies(drop_incomplete(raw_trips)).repeated
    return duplicates.groupBy(*CORE_COLUMNS).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("month_count"),
        F.min("file_month").alias("first_month"),
        F.max("file_month").alias("last_month"),
    )


def lateness(raw_trips: DataFrame) -> DataFrame:
    """Count each file's complete rows and first-seen trips, grouped by months since pickup."""
    trips = drop_incomplete(raw_trips)
    first_seen = trips.groupBy(*CORE_COLUMNS).agg(
        F.min("file_month").alias("file_month")
    )
    combined = trips.withColumn("is_new", F.lit(False)).unionByName(
        first_seen.withColumn("is_new", F.lit(True))
    )
    months_late = clock.month_number(F.col("file_month")) - clock.month_number(
        F.col(PICKUP)
    )
    return combined.groupBy("file_month", months_late.alias("months_late")).agg(
        F.count_if(~F.col("is_new")).alias("row_count"),
        F.count_if("is_new").alias("new_trips"),
    )


def _aggregate_charges(raw_trips: DataFrame) -> DataFrame:
    """Return one row per charge, with its counts of distinct charge and reversal records.

    Uses a single aggregation with map-side deduplication. Records for the same charge can differ
    only in passenger count and payment type.
    """
    is_reversal = F.col("total_amount") < 0
    variant = F.struct(*_NON_KEY_COLUMNS)
    charged_amounts = {
        name: F.when(is_reversal, -F.col(name)).otherwise(F.col(name))
        for name in _AMOUNT_COLUMNS
    }
    variant_cols = {
        "charge_count": F.when(~is_reversal, variant),
        "reversal_count": F.when(is_reversal, variant),
    }
    grouped = (
        drop_incomplete(raw_trips)
        .withColumns(charged_amounts | variant_cols)
        .groupBy(*_CHARGE_TYPES)
    )
    counts = grouped.agg(
        *(
            F.size(F.collect_set(name)).cast("bigint").alias(name)
            for name in variant_cols
        )
    )
    return counts.withColumn("cancelled_count", F.least(*variant_cols))


def find_reversals(raw_trips: DataFrame) -> DataFrame:
    """Return reversals (records with negated amounts), grouped with the charges they cancel."""
    return _aggregate_charges(raw_trips).where(F.col("reversal_count") > 0)


def settled_revenue(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the revenue of valid trips per pickup date, both gross and net of reversals.

    Each trip counts once even if the lookup has duplicate zone ids. Infinite amounts are treated as 0.
    """
    charges = filter_valid_trips(
        _aggregate_charges(raw_trips), required=_CHARGE_TYPES
    ).where(F.col("charge_count") > 0)
    amount = F.when(is_finite(F.col("total_amount")), F.col("total_amount")).otherwise(
        0.0
    )
    by_date = join_trip_zones(charges, zones, (), "left_semi").groupBy(
        clock.format_date(F.col(PICKUP)).alias("pickup_date")
    )
    return by_date.agg(
        F.sum("charge_count").alias("trip_count"),
        F.sum("cancelled_count").alias("cancelled_count"),
        F.sum(amount * F.col("charge_count")).alias("charged_amount"),
        F.sum(amount * (F.col("charge_count") - F.col("cancelled_count"))).alias(
            "settled_amount"
        ),
    )


def feed_gaps(
    raw_trips: DataFrame, threshold_sec: int = 2 * clock.SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than ``threshold_sec`` between a vendor's consecutive pickups.

    Such a gap cannot fit inside a time bucket of that length, so each bucket is reduced to its first and
    last pickup. By default, that leaves at most twelve rows per vendor and day to sort, regardless of volume.
    """
    pickups = raw_trips.select("vendorid", PICKUP).dropna()
    buckets = pickups.groupBy(
        "vendorid", clock.period_number(F.col(PICKUP), threshold_sec)
    ).agg(F.min(PICKUP).alias("first_pickup"), F.max(PICKUP).alias("last_pickup"))
    next_pickup = F.lead("first_pickup").over(
        Window.partitionBy("vendorid").orderBy("first_pickup")
    )
    gaps = buckets.select(
        "vendorid",
        F.col("last_pickup").alias("gap_start"),
        next_pickup.alias("gap_end"),
    )
    gap_duration = F.col("gap_end") - F.col("gap_start")
    return gaps.where(gap_duration > clock.seconds(threshold_sec)).withColumn(
        "gap_sec", gap_duration.cast("bigint")
    )
