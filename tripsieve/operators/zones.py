"""Join the zone lookup to a trip's pickup and dropoff endpoints."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.operators.joins import broadcast_if_small

# The zone id join key for each trip endpoint.
ENDPOINT_ID_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}


def zones_for_endpoint(
    zones: DataFrame, endpoint: str, columns: tuple[str, ...] = ("borough", "zone")
) -> DataFrame:
    """Alias the lookup columns for one endpoint, e.g. as ``pulocationid`` and ``pickup_borough``."""
    return zones.selectExpr(
        f"locationid AS {ENDPOINT_ID_COLUMNS[endpoint]}",
        *(f"{name} AS {endpoint}_{name}" for name in columns),
    )


def join_endpoint_zone(
    trips: DataFrame,
    zones: DataFrame,
    endpoint: str,
    columns: tuple[str, ...] = ("borough", "zone"),
    how: str = "inner",
) -> DataFrame:
    """Join the lookup columns for one endpoint. By default, unmatched ids drop trips and duplicate ids fan out."""
    return trips.join(
        broadcast_if_small(zones_for_endpoint(zones, endpoint, columns)),
        ENDPOINT_ID_COLUMNS[endpoint],
        how,
    )


def join_trip_zones(
    trips: DataFrame,
    zones: DataFrame,
    columns: tuple[str, ...] = ("borough", "zone"),
    how: str = "inner",
) -> DataFrame:
    """Apply :func:`join_endpoint_zone` to the pickup and then the dropoff."""
    for endpoint in ENDPOINT_ID_COLUMNS:
        trips = join_endpoint_zone(trips, zones, endpoint, columns, how)
    return trips


def number_zone_duplicates(zones: DataFrame) -> DataFrame:
    """Add ``listing_no``, a row number that distinguishes lookup rows with the same id."""
    window = Window.partitionBy("locationid").orderBy("borough", "zone")
    return zones.withColumn("listing_no", F.row_number().over(window))


def with_zone_match_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the match counts ``pickup_listings`` and ``dropoff_listings`` without dropping or duplicating trips."""
    zone_counts = zones.groupBy("locationid").agg(F.count("*").alias("listings"))
    joined = join_trip_zones(trips, zone_counts, ("listings",), "left")
    return joined.fillna(
        0, [f"{endpoint}_listings" for endpoint in ENDPOINT_ID_COLUMNS]
    )
