import logging
import os

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import EDGE_CASE_ZONES
from tests.comparing import (
    assert_matches_definition,
    to_multiset,
    parquet_file_mtimes,
    final_plan,
    records,
    run_sql,
    to_tuples,
)
from tests.rows import (
    LEGACY_TYPES,
    cleaned_trip,
    make_df,
    trip,
    write_parquet,
    write_zone_csv,
    make_zones_df,
)
from tripsieve.dataset import Dataset
from tripsieve.errors import InputError
from tripsieve.operators.cleaning import clean
from tripsieve.plans import queries
from tripsieve.plans.clean_files import clean_trip_files
from tripsieve.plans.publish import publish_by_date, read_published
from tripsieve.plans.quarantine import clean_with_quarantine, count_and_validate_trips
from tripsieve.plans.zone_lookup import ZoneLookup
from tripsieve.schema import CLEANED_TYPES

UPDATED_LOOKUP = [
    *((*zone, None) for zone in EDGE_CASE_ZONES if zone[0] not in (2, 5)),
    (2, "NA", "", "a.csv"),
    (5, "", "Last", "b.csv"),
    (7, "East", 'Two\r\nLines, "Old"', "b.csv"),
    (10, " Far ", "Edge", "c.csv"),
]


def test_rerun_overwrites_both_tables_and_preserves_other_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_parquet(input_dir / "new.parquet", [trip(), trip("2024-01-07 11:00")])
    write_parquet(input_dir / "old.parquet", [trip(passenger_count=1.9)], LEGACY_TYPES)
    args = (
        spark,
        str(input_dir),
        write_zone_csv(input_dir / "zones.csv"),
        str(output_dir),
    )
    assert sorted(to_tuples(clean_trip_files(*args).report())) == [
        (10, 1, 12.0, 2, 2),
        (11, 1, 12.0, 2, 2),
    ]

    (output_dir / "notes.txt").write_text("keep me")
    write_parquet(input_dir / "new.parquet", [])
    assert to_tuples(clean_trip_files(*args).report()) == [(10, 1, 12.0, 2, 1)]
    output_df = spark.read.parquet(str(output_dir / "trips"))
    assert (output_df.dtypes, records(output_df)) == (
        list(CLEANED_TYPES.items()),
        [cleaned_trip()],
    )
    assert (output_dir / "notes.txt").read_text() == "keep me"

    write_parquet(input_dir / "broken.parquet", [trip()], {"vendorid": "bigint"})
    with pytest.raises(InputError):
        clean_trip_files(*args)
    assert spark.read.parquet(str(output_dir / "trips")).count() == 1


def test_published_partitions_match_cleaned_trips(spark, awkward_dir, tmp_path):
    manifest = publish_by_date(Dataset(spark, awkward_dir).cleaned_trips, str(tmp_path))
    assert_matches_definition(
        read_published(spark, str(tmp_path)), awkward_dir, "cleaned_trips"
    )
    expected = run_sql(
        awkward_dir,
        "SELECT pickup_date, count(*), sum(duration_sec) FROM ${cleaned_trips} GROUP BY ALL",
    )
    assert to_multiset(manifest.drop("file_count")) == to_multiset(expected)
    for row in manifest.collect():
        assert (
            row.file_count
            == len(
                list(tmp_path.glob(f"trips/pickup_date={row.pickup_date}/*.parquet"))
            )
            == 1
        )


def test_republish_overwrites_only_partitions_in_input(spark, tmp_path):
    def publish(*dates: str) -> dict:
        trips = make_df(
            spark, [cleaned_trip(pickup_date=date) for date in dates], CLEANED_TYPES
        )
        return dict(
            to_tuples(
                publish_by_date(trips, str(tmp_path)).select("pickup_date", "row_count")
            )
        )

    assert publish() == {}
    assert publish("2024-01-07", "2024-01-07", "2024-01-08") == {
        "2024-01-07": 2,
        "2024-01-08": 1,
    }
    assert publish("2024-01-07", "2024-01-09") == {
        "2024-01-07": 1,
        "2024-01-08": 1,
        "2024-01-09": 1,
    }


def test_publish_does_not_read_other_partitions(spark, tmp_path):
    publish_by_date(make_df(spark, [cleaned_trip()], CLEANED_TYPES), str(tmp_path))
    for path, mtime in parquet_file_mtimes(tmp_path / "trips").items():
        path.write_text("corrupted for the test, so that reading it would fail")
        os.utime(path, ns=(mtime, mtime))
    manifest = publish_by_date(
        make_df(spark, [cleaned_trip(pickup_date="2024-01-08")], CLEANED_TYPES),
        str(tmp_path),
    )
    assert sorted(to_tuples(manifest)) == [
        ("2024-01-07", 1, 600, 1),
        ("2024-01-08", 1, 600, 1),
    ]


def test_validation_shuffles_trips_once_and_accounts_for_every_row(
    spark, medium_dir, tmp_path
):
    data = Dataset(spark, medium_dir)
    assert (
        final_plan(count_and_validate_trips(data.raw_trips, data.zones)).count(
            "partial_min(file_month"
        )
        == 1
    )
    rejected = clean_with_quarantine(
        data.raw_trips, data.zones.dropDuplicates(["locationid"]), str(tmp_path)
    )
    assert (
        rejected.count() + spark.read.parquet(str(tmp_path / "trips")).count()
        == data.raw_trips.count()
    )


def test_quarantine_and_cleaned_trips_are_overwritten_together(spark, tmp_path):
    for trips in (
        [trip(lasting=0), trip(vendorid=2)],
        [trip(), trip(), trip(fare_amount=-1.0, pulocationid=99)],
    ):
        rejected = clean_with_quarantine(
            make_df(spark, trips), make_zones_df(spark), str(tmp_path)
        )
    assert to_multiset(rejected.select("reason")) == {("duplicate",): 1, ("fare",): 1}
    assert records(spark.read.parquet(str(tmp_path / "trips"))) == [cleaned_trip()]


def test_replay_recovers_exactly_the_trips_in_newly_added_zones(spark, awkward_dir):
    with_new_lookup = clean(
        Dataset(spark, awkward_dir).raw_trips, make_zones_df(spark, UPDATED_LOOKUP)
    )
    replayed = to_multiset(queries.replay_quarantined_trips(spark, awkward_dir))
    assert replayed and replayed == to_multiset(
        with_new_lookup.where("pulocationid = 7")
    )


def test_read_zone_csv_maps_columns_by_header_and_logs_invalid_files(
    spark, awkward_dir, caplog
):
    with caplog.at_level(logging.WARNING):
        actual = queries.read_zone_csv(spark, awkward_dir)
    assert sorted(to_tuples(actual)) == [
        ("a.csv", 2, "NA", ""),
        ("a.csv", 7, "West", "Back\\slash"),
        ("b.csv", 5, "", "Last"),
        ("b.csv", 5, "N/A", "First"),
        ("b.csv", 7, "East", 'Two\r\nLines, "Old"'),
        ("c.csv", 2, "Old", ""),
        ("c.csv", 10, " Far ", "Edge"),
    ]
    assert "no_zone.csv is skipped: its header lacks zone" in caplog.text
    assert "blank.csv" in caplog.text


def test_upsert_keeps_latest_record_per_zone(spark, awkward_dir):
    assert sorted(to_tuples(queries.upsert_zone_lookup(spark, awkward_dir))) == sorted(
        UPDATED_LOOKUP
    )


def test_zone_updates_are_order_independent_idempotent_and_resumable(
    spark, awkward_dir, tmp_path, stop_once
):
    data = Dataset(spark, awkward_dir)
    lookup = ZoneLookup(spark, str(tmp_path / "lookup"))
    lookup.start_from(data.zones)
    stop_once("lookup")
    with pytest.raises(InterruptedError):
        lookup.apply(data.table("zone_files"))
    assert to_multiset(lookup.read().drop("file_name")) == to_multiset(data.zones)

    for name in ["b.csv", "a.csv", "c.csv", "a.csv"]:
        lookup.start_from(data.zones)
        lookup.apply(data.table("zone_files").where(F.col("file_name") == name))
    assert sorted(to_tuples(lookup.read())) == sorted(UPDATED_LOOKUP)
