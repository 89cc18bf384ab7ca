import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.comparing import records
from tests.rows import (
    JAN,
    LEGACY_TYPES,
    make_arrow_table,
    cleaned_trip,
    trip,
    write_parquet,
    write_zone_csv,
)
from tripsieve.catalog import named_queries
from tripsieve.cli import main
from tripsieve.schema import CLEANED_TYPES, CORE_TYPES, DROPOFF, PICKUP


@pytest.fixture
def run(spark, capsys, configure):
    """Return a function that runs a CLI command and returns its exit code and combined stdout and stderr."""
    configure(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )

    def run_command(*args, **options) -> tuple[int, str]:
        exit_code = main(
            [*map(str, args), *(f"--{name}={value}" for name, value in options.items())]
        )
        return exit_code, "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def inputs(tmp_path) -> dict:
    input_dir = tmp_path / "in"
    write_parquet(
        input_dir / "trips_2024-01.parquet", [trip(), trip(lasting=0)], CORE_TYPES
    )
    write_parquet(
        input_dir / "trips_2024-02.parquet",
        [trip(), trip("2024-02-03 08:00")],
        CORE_TYPES,
    )
    return {"input": input_dir, "zones": write_zone_csv(input_dir / "zones.csv")}


def test_clean_and_reconcile(run, inputs, tmp_path):
    left = tmp_path / "left"
    right = tmp_path / "right"
    assert run("clean", **inputs, output=left) == (
        0,
        "files read: 2\nrows written: 2\n",
    )
    write_parquet(inputs["input"] / "old.parquet", [trip()], LEGACY_TYPES)
    assert run("clean", **inputs, output=right, partitions=3) == (
        0,
        "files read: 3\nrows written: 2\n",
    )
    exit_code, report = run("reconcile", left, right)
    assert (exit_code, report.splitlines()[2:]) == (
        0,
        ["hourly tables: equal", "verdict: IDENTICAL"],
    )

    write_parquet(right / "trips" / "extra.parquet", [cleaned_trip()], CLEANED_TYPES)
    exit_code, report = run("reconcile", left, right)
    assert (exit_code, report.splitlines()[-1]) == (1, "verdict: DIFFERENT")
    assert (
        f"{left}: 2 trips, fingerprint " in report
        and f"{right}: 3 trips, fingerprint " in report
    )


def test_invalid_inputs_print_error_and_exit_with_code_2(run, inputs, tmp_path):
    exit_code, message = run(
        "clean", input=tmp_path, zones=inputs["zones"], output=tmp_path / "out"
    )
    assert exit_code == 2 and "no trip files" in message
    exit_code, message = run("reconcile", tmp_path / "absent", tmp_path / "absent")
    assert exit_code == 2 and "absent" in message


def test_quarantine_and_publish(run, inputs, tmp_path):
    exit_code, reasons = run("quarantine", **inputs, output=tmp_path / "checked")
    assert exit_code == 0 and "|duplicate|1" in reasons and "|duration |1" in reasons
    exit_code, manifest = run("publish", **inputs, output=tmp_path / "published")
    assert exit_code == 0 and "2024-01-07" in manifest and "2024-02-03" in manifest


def test_load_and_reissue(run, inputs, tmp_path):
    archive = tmp_path / "archive"
    assert "deliveries loaded: 2" in run("load", **inputs, archive=archive)[1]
    assert "deliveries loaded: 0" in run("load", **inputs, archive=archive)[1]
    write_parquet(
        tmp_path / "reissued" / "again.parquet", [trip("2024-01-20", file_month=JAN)]
    )
    preview, _, report_path = run(
        "reissue", input=tmp_path / "reissued", archive=archive
    )[1].partition("whole report: ")
    assert "2024-01-20" in preview
    assert pq.read_table(report_path.strip())["pickup_date"].to_pylist() == [
        "2024-01-20"
    ]


def test_daily_speeds(run, inputs, tmp_path):
    assert run("daily-speeds", **inputs, archive=tmp_path / "speeds") == (
        0,
        "hours stored: 2\n",
    )


def test_stream(spark, run, inputs, tmp_path):
    assert (
        run(
            "stream", **inputs, output=tmp_path / "out", progress=tmp_path / "progress"
        )[0]
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert (output_df.count(), output_df.dtypes) == (2, list(CLEANED_TYPES.items()))


@pytest.mark.parametrize(
    ("types", "column"),
    [
        (
            {
                name: dtype
                for name, dtype in CORE_TYPES.items()
                if name != "fare_amount"
            },
            "fare_amount",
        ),
        (LEGACY_TYPES, "passenger_count"),
    ],
)
def test_stream_fails_on_schema_mismatch_and_resumes_after_fix(
    spark, run, inputs, tmp_path, types, column
):
    paths = {"output": tmp_path / "out", "progress": tmp_path / "progress"}
    bad_file = inputs["input"] / "un fit.parquet"
    write_parquet(bad_file, [trip(vendorid=7)], types)
    exit_code, message = run("stream", **inputs, **paths)
    assert exit_code == 2 and "un fit.parquet" in message and column in message
    assert not paths["output"].exists() and not list(
        paths["progress"].glob("commits/[0-9]*")
    )

    write_parquet(bad_file, [trip(vendorid=7)], CORE_TYPES | {"vendorid": "int"})
    assert run("stream", **inputs, **paths)[0] == 0
    assert spark.read.parquet(str(paths["output"])).count() == 3


def test_clean_supports_user_functions_and_paths_with_brackets(run, inputs, tmp_path):
    inputs["zones"] = write_zone_csv(tmp_path / "zones[1].csv")
    assert run("clean", **inputs, output=tmp_path / "out[1]")[0] == 0
    for option in (
        "--speed-function=tripsieve.usercode.speed_functions:speed_of_row",
        "--batch-steps=tripsieve.usercode.numpy_steps:NUMPY_STEPS",
    ):
        assert run("clean", option, **inputs, output=tmp_path / "own")[0] == 0
        assert run("reconcile", tmp_path / "out[1]", tmp_path / "own")[0] == 0
    run("clean", "--speed-function=operator:mul", **inputs, output=tmp_path / "own")
    assert pq.read_table(tmp_path / "own" / "trips")["avg_speed_mph"].to_pylist() == [
        1200.0,
        1200.0,
    ]


def test_clean_reads_nanosecond_timestamps_and_can_preserve_column_case(run, tmp_path):
    table = make_arrow_table(
        [trip(), trip(), trip("1969-12-31 23:59:59.999999")], CORE_TYPES
    )
    columns = {name.replace("vendorid", "VendorID"): table[name] for name in CORE_TYPES}
    for name in (PICKUP, DROPOFF):
        columns[name] = pc.add(
            table[name].cast(pa.timestamp("ns")),
            pa.array([0, 999, 999], pa.duration("ns")),
        )
    pq.write_table(pa.table(columns), tmp_path / "nanoseconds.parquet")
    paths = {
        "input": tmp_path,
        "zones": write_zone_csv(tmp_path / "zones.csv"),
        "output": tmp_path / "out",
    }
    assert run("clean", "--keep-spelling", **paths) == (
        0,
        "files read: 1\nrows written: 2\n",
    )
    output_rows = records(pq.read_table(tmp_path / "out" / "trips"))
    assert sorted((row["VendorID"], row["pickup_date"]) for row in output_rows) == [
        (1, "1969-12-31"),
        (1, "2024-01-07"),
    ]


def test_peaks_and_import_logs(run, tmp_path):
    # Synthetic logs with intentionally malformed lines.
    lines = [
        b"a,150.54%,900MiB / 4GiB",
        b"a,99.0%,1.5GiB / 4GiB",
        b"\xff\x00,,",
        b"b,0.26%,512MiB / 4GiB",
    ]
    (tmp_path / "one.csv").write_bytes(b"\n".join(lines))
    (tmp_path / "two.csv").write_text("a,--,2GiB / 4GiB\n")
    logs = tmp_path / "one.csv", tmp_path / "two.csv"
    assert run("peaks", *logs)[1].splitlines() == [
        "one.csv: a peaked at 150.5% CPU and 1.50 GiB memory",
        "one.csv: b peaked at 0.3% CPU and 0.50 GiB memory",
        "two.csv: a peaked at unknown CPU and 2.00 GiB memory",
    ]
    assert run("import-logs", *logs, output=tmp_path / "lines") == (
        0,
        "lines stored: 5\n",
    )


def test_query(spark, run, small_dir, tmp_path):
    assert (
        run("query", "cleaning_funnel", data=small_dir, output=tmp_path / "funnel")[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 7


def test_named_queries_have_single_line_docstrings():
    assert [
        name
        for name, query in named_queries().items()
        if not query.__doc__ or "\n" in query.__doc__
    ] == []
