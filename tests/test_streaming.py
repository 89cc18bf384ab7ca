import datetime as dt
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import (
    assert_matches_definition,
    to_multiset,
    parquet_file_mtimes,
    records,
    to_tuples,
)
from tests.rows import TABLE_TYPES, make_arrow_table, trip, make_zones_df
from tripsieve.dataset import Dataset
from tripsieve.reconcile.queries import export_fingerprints
from tripsieve.schema import RAW_TRIP_TYPES, LOG_LINE_TYPES, PICKUP
from tripsieve.sources import storage
from tripsieve.streaming import queries
from tripsieve.streaming.arrivals import read_file_stream
from tripsieve.streaming.exports import FingerprintStream
from tripsieve.streaming.job import StreamJob, read_batches, write_batch
from tripsieve.streaming.resources import MemoryAlertStream, PeakStream
from tripsieve.streaming.trips import (
    BoroughWindowStream,
    CleanTripsStream,
    HourlySpeedStream,
    RejectionStream,
)

QUERY_CASES = [
    (queries.stream_clean_trips, "streamed_trips"),
    (queries.stream_hourly_avg_speed, "streamed_hourly_speeds"),
    (queries.stream_borough_speed_windows, "borough_windows"),
    (queries.stream_rejection_counts, "outcome_counts"),
    (queries.stream_peak_resources, "counted_worker_peaks"),
    (queries.stream_memory_alerts, "memory_alerts"),
]


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that adds a file to the landing directory and returns a stream over that directory."""
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()

    def add_file(table: pa.Table, types: dict[str, str]):
        index = len(list(landing_dir.iterdir()))
        pq.write_table(table, landing_dir / f"{index}.parquet")
        os.utime(landing_dir / f"{index}.parquet", (1e9 + index, 1e9 + index))
        return read_file_stream(spark, str(landing_dir), types, files_per_batch=1)

    return add_file


@pytest.fixture
def run_with_a_stop(awkward_dir, land):
    """Return a function that runs a job on three micro-batches, with a crash and restart after the second is stored."""

    def run(job_factory: Callable[[], StreamJob], table_name: str) -> StreamJob:
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        shuffled = table.take(np.random.default_rng(0).permutation(table.num_rows))
        table = table.sort_by("line_no") if table_name == "resource_logs" else shuffled
        for row_indices in np.array_split(np.arange(table.num_rows), 3):
            stream = land(table.take(row_indices), TABLE_TYPES[table_name])

        failing_job = job_factory()
        original_store = failing_job.store

        def store_and_fail(batch, batch_id: int) -> None:
            original_store(batch, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped by the test")

        failing_job.store = store_and_fail
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            failing_job.catch_up(stream)
        restarted_job = job_factory()
        restarted_job.catch_up(stream)
        return restarted_job

    return run


@pytest.fixture
def zones(spark, awkward_dir):
    return Dataset(spark, awkward_dir).zones


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.mark.parametrize(("query", "definition"), QUERY_CASES)
def test_query_matches_sql_definition(result_of, any_dir, query, definition):
    assert_matches_definition(result_of(query), any_dir, definition)


def test_cleaned_trips_are_written_exactly_once_across_restarts(
    run_with_a_stop, zones, folder, awkward_dir
):
    job = run_with_a_stop(
        lambda: CleanTripsStream(zones, folder, f"{folder}-output"), "trips"
    )
    assert_matches_definition(job.result(), awkward_dir, "streamed_trips")


def test_hourly_speeds_count_each_batch_exactly_once(
    run_with_a_stop, zones, folder, awkward_dir
):
    job = run_with_a_stop(lambda: HourlySpeedStream(zones, folder), "trips")
    assert_matches_definition(job.result(), awkward_dir, "streamed_hourly_speeds")


def test_windows_count_each_batch_exactly_once(
    run_with_a_stop, zones, folder, awkward_dir
):
    job = run_with_a_stop(lambda: BoroughWindowStream(zones, folder), "trips")
    assert_matches_definition(job.result(), awkward_dir, "borough_windows")


def test_out_of_range_rows_are_quarantined_without_dropping_valid_rows(
    spark, land, folder
):
    out_of_range = ["2071-08-17", "2023-12-24 23:59:59.999999", "2024-02-02"]
    land(
        make_arrow_table(
            [trip(ts) for ts in out_of_range] + [trip(**{PICKUP: None})], RAW_TRIP_TYPES
        ),
        RAW_TRIP_TYPES,
    )
    in_range = ["2023-12-25", "2024-02-01 23:59:59.999999"]
    stream = land(
        make_arrow_table([trip(ts) for ts in in_range], RAW_TRIP_TYPES), RAW_TRIP_TYPES
    )
    job = BoroughWindowStream(make_zones_df(spark), folder)
    window_starts = sorted(
        f"{row.window_start:%m-%d %H:%M}" for row in job.catch_up(stream).collect()
    )
    assert window_starts[:4] == [
        "02-01 23:00",
        "02-01 23:15",
        "02-01 23:30",
        "02-01 23:45",
    ]
    assert window_starts[4:] == [
        "12-24 23:15",
        "12-24 23:30",
        "12-24 23:45",
        "12-25 00:00",
    ]
    assert {row[PICKUP] for row in records(job.untimely_rows())} == {
        None,
        *map(dt.datetime.fromisoformat, out_of_range),
    }


def test_batch_rewrites_only_affected_date_partitions(spark, land, folder, tmp_path):
    for ts in ("2024-01-07 10:00", "2024-01-09 10:00"):
        mtimes_before = parquet_file_mtimes(tmp_path / "job" / "windows")
        stream = land(make_arrow_table([trip(ts)], RAW_TRIP_TYPES), RAW_TRIP_TYPES)
        windows = BoroughWindowStream(make_zones_df(spark), folder).catch_up(stream)
    written_files = (
        parquet_file_mtimes(tmp_path / "job" / "windows").items()
        - mtimes_before.items()
    )
    assert ([path.parent.name for path, _ in written_files], windows.count()) == (
        ["shelf=20240109"],
        8,
    )


def test_backlog_is_split_into_batches_by_byte_limit(spark, land, folder, tmp_path):
    for vendor_id in range(11):
        land(
            make_arrow_table([trip(vendorid=vendor_id)], RAW_TRIP_TYPES), RAW_TRIP_TYPES
        )
    job = RejectionStream(make_zones_df(spark), folder)
    batch_sizes = []
    job.store = lambda batch, _: batch_sizes.append(batch.count())
    job.run(
        read_file_stream(
            spark, str(tmp_path / "arrivals"), RAW_TRIP_TYPES, bytes_per_batch=100
        )
    )
    assert batch_sizes == [1] * 11


def test_write_batch_is_idempotent_after_interrupted_move(spark, folder, monkeypatch):
    original_move = storage.move

    def move_and_fail(*args) -> None:
        original_move(*args)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move", move_and_fail)
        write_batch(spark.range(4, numPartitions=2), folder, 0)
    write_batch(spark.range(4, numPartitions=3), folder, 0)
    write_batch(spark.range(4, 5), folder, 1)
    assert sorted(to_tuples(read_batches(spark, folder, {"id": "bigint"}))) == list(
        zip(range(5))
    )


def test_rejected_rows_are_counted_and_quarantined_exactly_once(
    run_with_a_stop, zones, folder, awkward_dir
):
    job = run_with_a_stop(lambda: RejectionStream(zones, folder), "trips")
    assert_matches_definition(job.result(), awkward_dir, "outcome_counts")
    quarantined = (
        job.rejected_rows().groupBy("file_month", "vendorid", "outcome").count()
    )
    assert to_multiset(quarantined) == to_multiset(
        job.result().where("outcome != 'sound'")
    )


def test_streaming_fingerprints_match_batch_fingerprints(
    spark, run_with_a_stop, folder, awkward_dir
):
    expected = [
        (
            export_id,
            row_count,
            fingerprint,
            "IDENTICAL" if same_as == 3 else "DIFFERENT",
        )
        for export_id, row_count, fingerprint, same_as in sorted(
            to_tuples(export_fingerprints(spark, awkward_dir))
        )
    ]
    job = run_with_a_stop(lambda: FingerprintStream(spark, folder), "export_trips")
    assert sorted(to_tuples(job.result())) == expected
    assert (
        sorted(to_tuples(queries.stream_reconcile_exports(spark, awkward_dir)))
        == expected
    )


def test_peaks_count_each_line_exactly_once(
    spark, run_with_a_stop, folder, awkward_dir
):
    job = run_with_a_stop(lambda: PeakStream(spark, folder), "resource_logs")
    assert_matches_definition(job.result(), awkward_dir, "counted_worker_peaks")


def test_alerts_are_independent_of_batching_and_restarts(
    spark, run_with_a_stop, folder, awkward_dir
):
    job = run_with_a_stop(lambda: MemoryAlertStream(spark, folder), "resource_logs")
    assert_matches_definition(job.result(), awkward_dir, "memory_alerts")


def test_alert_is_inserted_on_open_and_updated_until_closed(spark, land, folder):
    def ingest_and_get_alerts(**mib_by_line: int) -> list[tuple]:
        lines = [
            ("log", int(line[1:]), f"w,1%,{used_mib}MiB / 100MiB")
            for line, used_mib in mib_by_line.items()
        ]
        result = MemoryAlertStream(spark, folder).catch_up(
            land(make_arrow_table(lines, LOG_LINE_TYPES), LOG_LINE_TYPES)
        )
        return sorted(to_tuples(result.drop("log_file", "node")))

    assert ingest_and_get_alerts(n1=85, n2=90, n3=80) == [(2, None, 2, 0.9)]
    assert ingest_and_get_alerts(n4=85, n5=95) == [(2, None, 4, 0.95)]
    assert ingest_and_get_alerts(n6=79, n7=89, n8=91) == [
        (2, 6, 4, 0.95),
        (8, None, 1, 0.91),
    ]
