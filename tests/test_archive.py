import pytest

from tests.comparing import to_multiset, parquet_file_mtimes, to_tuples
from tests.rows import FEB, JAN, MAR, ZONES, make_df, trip, make_zones_df
from tripsieve.archive import queries, shelves
from tripsieve.archive.daily_speeds import DailyHourSpeeds
from tripsieve.archive.register import TripRegistry
from tripsieve.archive.trip_archive import TripArchive
from tripsieve.dataset import Dataset
from tripsieve.errors import InputError
from tripsieve.operators.cleaning import clean
from tripsieve.operators.speed_totals import hourly_speeds
from tripsieve.plans.queries import upsert_zone_lookup

JANUARY_TRIP = trip()
LATE_TRIP = trip("2024-01-07 10:30", 300)
FEBRUARY_TRIP = trip("2024-02-03 08:00")
UNKNOWN_ZONE_TRIP = trip("1969-12-31 23:50", pulocationid=9)


def make_monthly_batch(month, *trips: dict) -> list[dict]:
    return [row | {"file_month": month} for row in trips]


JANUARY_BATCH = make_monthly_batch(
    JAN, JANUARY_TRIP, JANUARY_TRIP, UNKNOWN_ZONE_TRIP, trip(lasting=0)
)
FEBRUARY_BATCH = make_monthly_batch(FEB, JANUARY_TRIP, LATE_TRIP, FEBRUARY_TRIP)
EXPECTED_LOAD_LOG = [(JAN, 4, 1, 0, 1), (FEB, 3, 2, 1, 3)]


@pytest.fixture
def open_archive(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    TripArchive(spark, archive_dir).use_zones(make_zones_df(spark))
    return lambda: TripArchive(spark, archive_dir)


def trip_file_mtimes(root_dir) -> dict:
    return {
        path: mtime
        for path, mtime in parquet_file_mtimes(root_dir).items()
        if path.parent.name.startswith("shelf=")
    }


def assert_archive_matches(
    archive: TripArchive, raw_rows: list[dict], zones: list = ZONES
) -> None:
    expected_df = clean(
        make_df(archive.spark, raw_rows), make_zones_df(archive.spark, zones)
    )
    assert to_multiset(archive.trips()) == to_multiset(expected_df)
    assert to_multiset(archive.hourly_speeds()) == to_multiset(
        hourly_speeds(expected_df)
    )


def test_zone_refresh_matches_full_recompute_with_new_lookup(spark, awkward_dir):
    expected_df = clean(
        Dataset(spark, awkward_dir).raw_trips, upsert_zone_lookup(spark, awkward_dir)
    )
    assert to_multiset(queries.refresh_trip_zones(spark, awkward_dir)) == to_multiset(
        expected_df
    )


def test_load_resumes_after_interruption_and_skips_loaded_batches(
    spark, open_archive, stop_once
):
    sources = {"all": make_df(spark, JANUARY_BATCH + FEBRUARY_BATCH)}
    assert open_archive().load({"first": make_df(spark, JANUARY_BATCH)}) == [JAN]
    stop_once("archive")
    with pytest.raises(InterruptedError):
        open_archive().load(sources)
    assert to_tuples(open_archive().load_record()) == EXPECTED_LOAD_LOG[:1]
    assert_archive_matches(open_archive(), JANUARY_BATCH)

    assert open_archive().load(sources) == [FEB]
    assert open_archive().load(sources) == []
    assert sorted(to_tuples(open_archive().load_record())) == EXPECTED_LOAD_LOG
    assert_archive_matches(open_archive(), JANUARY_BATCH + FEBRUARY_BATCH)


def test_later_commit_does_not_publish_rows_from_interrupted_load(
    spark, open_archive, stop_once
):
    stop_once("archive")
    with pytest.raises(InterruptedError):
        open_archive().load({"first": make_df(spark, JANUARY_BATCH)})
    open_archive().use_zones(make_zones_df(spark, ZONES[:2]))
    assert open_archive().trips().isEmpty()


def test_rejects_stale_writer(spark, open_archive):
    stale_archive = open_archive()
    open_archive().load({"first": make_df(spark, JANUARY_BATCH)})
    with pytest.raises(RuntimeError, match="has changed"):
        stale_archive.load({"second": make_df(spark, FEBRUARY_BATCH)})
    assert open_archive().trips().count() == 1


def test_rejects_null_file_month(spark, open_archive):
    with pytest.raises(InputError, match="file_month"):
        open_archive().load(
            {"undated": make_df(spark, [JANUARY_TRIP, trip(file_month=None)])}
        )


def test_loads_nothing_if_any_batch_is_missing_a_column(spark, open_archive):
    with pytest.raises(InputError, match="second lacks .*vendorid"):
        open_archive().load(
            {
                "first": make_df(spark, JANUARY_BATCH),
                "second": make_df(spark, FEBRUARY_BATCH).drop("vendorid"),
            }
        )
    assert open_archive().deliveries() == []


def test_batches_too_large_to_broadcast_produce_same_archive(
    spark, open_archive, monkeypatch
):
    monkeypatch.setattr(shelves, "MAX_BROADCAST_HASHES", 0)
    rows = (
        JANUARY_BATCH
        + FEBRUARY_BATCH
        + make_monthly_batch(FEB, *(FEBRUARY_TRIP | {"vendorid": i} for i in range(60)))
    )
    open_archive().load({"all": make_df(spark, rows)})
    assert_archive_matches(open_archive(), rows)


def test_month_can_be_replaced_repeatedly(spark, open_archive):
    def replace_months(rows: list[dict]) -> list[tuple]:
        return sorted(
            to_tuples(open_archive().replace(make_df(spark, rows)).changes_by_date())
        )

    open_archive().replace(make_df(spark, JANUARY_BATCH + FEBRUARY_BATCH))
    # The new January batch omits JANUARY_TRIP, but the February batch still contains it.
    new_january = make_monthly_batch(JAN, trip("2023-12-31 23:00"))
    assert replace_months(new_january) == [("2023-12-31", 0, 0, 1, 1)]
    assert replace_months(new_january) == []

    latest_rows = make_monthly_batch(JAN, trip(lasting=0)) + make_monthly_batch(
        FEB, LATE_TRIP, FEBRUARY_TRIP | {"total_amount": 13.0}
    )
    assert replace_months(latest_rows) == [
        ("2023-12-31", 1, 1, 0, 0),
        ("2024-01-07", 2, 1, 0, 1),
        ("2024-02-03", 1, 1, 1, 1),
    ]
    assert_archive_matches(open_archive(), latest_rows)


def test_zone_lookup_changes_apply_without_rewriting_trip_files(
    spark, open_archive, tmp_path
):
    open_archive().replace(make_df(spark, JANUARY_BATCH + FEBRUARY_BATCH))
    mtimes_before = trip_file_mtimes(tmp_path)
    for zones in (
        [*ZONES, (1, "West", "Annex"), (9, "", "New")],
        [(9, "East", "Newer"), ZONES[1]],
    ):
        open_archive().use_zones(make_zones_df(spark, zones))
        assert_archive_matches(open_archive(), JANUARY_BATCH + FEBRUARY_BATCH, zones)
    versions = sorted((tmp_path / "archive").iterdir())
    open_archive().use_zones(make_zones_df(spark, zones[::-1]))
    assert sorted((tmp_path / "archive").iterdir()) == versions
    assert open_archive().superseded_folders() == [str(versions[0]), str(versions[2])]
    assert trip_file_mtimes(tmp_path) == mtimes_before


def test_replace_rewrites_only_affected_date_partitions(spark, open_archive, tmp_path):
    open_archive().replace(
        make_df(
            spark,
            make_monthly_batch(JAN, JANUARY_TRIP, trip("2024-01-20"))
            + make_monthly_batch(FEB, LATE_TRIP),
        )
    )
    mtimes_before = trip_file_mtimes(tmp_path)
    open_archive().replace(make_df(spark, make_monthly_batch(FEB, FEBRUARY_TRIP)))
    written_files = trip_file_mtimes(tmp_path).items() - mtimes_before.items()
    assert {path.parent.name for path, _ in written_files} == {
        "shelf=20240107",
        "shelf=20240203",
    }


@pytest.mark.parametrize("stopped_in", ["seen", "speeds"])
def test_daily_speeds_count_each_batch_exactly_once_after_interruption(
    spark, tmp_path, stop_once, stopped_in
):
    def update_speeds(rows: list[dict]) -> DailyHourSpeeds:
        speeds = DailyHourSpeeds(spark, str(tmp_path))
        speeds.update(make_df(spark, rows), make_zones_df(spark))
        return speeds

    rows = JANUARY_BATCH + FEBRUARY_BATCH + make_monthly_batch(MAR, LATE_TRIP)
    update_speeds(JANUARY_BATCH)
    stop_once(stopped_in)
    with pytest.raises(InterruptedError):
        update_speeds(rows)
    update_speeds(rows)
    expected = [
        ("2024-01-07", 10, 2, 18.0, JAN, FEB),
        ("2024-02-03", 8, 1, 12.0, FEB, FEB),
    ]
    assert sorted(to_tuples(update_speeds(rows).read())) == expected


def test_registry_lookup_prunes_partitions_by_pickup_date(spark, tmp_path):
    registry = TripRegistry(spark, str(tmp_path))
    registry.admit(make_df(spark, [JANUARY_TRIP, FEBRUARY_TRIP, UNKNOWN_ZONE_TRIP]), 0)
    batch_df = make_df(spark, [FEBRUARY_TRIP])
    result_df = registry.look_up(batch_df, shelves.count_rows_by_partition(batch_df))
    assert {file.split("/")[-2] for file in result_df.inputFiles()} == {
        "shelf=20240203"
    }
    assert [row.is_stored for row in result_df.collect()] == [True]


def test_registry_folder_count_stays_bounded_across_batches(spark, tmp_path):
    TripRegistry(spark, str(tmp_path)).admit(make_df(spark, [trip(vendorid=0)]), 0)
    registry = TripRegistry(spark, str(tmp_path))
    partition_sizes = {20240107: 2}
    for batch_id in range(1, 30):
        batch_df = make_df(
            spark, [trip(vendorid=batch_id), trip(vendorid=batch_id // 2)]
        )
        assert to_tuples(
            registry.admit(batch_df, batch_id, partition_sizes).select("vendorid")
        ) == [(batch_id,)]
        assert (
            len({file.rpartition("/")[0] for file in registry.read().inputFiles()})
            <= shelves.MAX_FOLDERS_PER_PARTITION
        )
    assert sorted(to_tuples(registry.read().select("vendorid"))) == list(zip(range(30)))
    # Versions written by a previous run are never deleted.
    assert (
        registry.versions.committed()[0] == 0
        and len(list(tmp_path.iterdir())) <= shelves.MAX_FOLDERS_PER_PARTITION + 2
    )
