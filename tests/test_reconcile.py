import math
import sys
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Row

from tests.comparing import (
    assert_matches_definition,
    to_multiset,
    records,
    run_sql,
    to_tuples,
)
from tests.rows import (
    TABLE_TYPES,
    ZONES,
    cleaned_trip,
    make_df,
    trip,
    write_dataset,
    write_parquet,
)
from tripsieve.dataset import Dataset
from tripsieve.errors import InputError
from tripsieve.functions.hashing import portable_row_hash, row_hash
from tripsieve.reconcile import queries
from tripsieve.reconcile.audits import audit_hourly
from tripsieve.reconcile.differences import MAX_EXPORTS, compare_trips
from tripsieve.reconcile.folders import reconcile_folders
from tripsieve.schema import CLEANED_TYPES, HOURLY_TYPES

A = cleaned_trip()
B = cleaned_trip(fare_amount=0.0)
C = cleaned_trip(vendorid=2)
HOURLY_ROWS = [(10, 2, 12.0), (11, 1, math.nan)]

QUERY_CASES = [
    (queries.cleaned_trips_fingerprint, "portable_fingerprint"),
    (queries.compare_export_trips, "compared_trips"),
    (queries.compare_hourly_tables, "compared_hours"),
    (queries.diff_export_rows, "differing_rows"),
    (queries.reconcile_by_date, "compared_dates"),
    (queries.diff_export_columns, "compared_columns"),
    (queries.audit_export_rules, "export_rule_failures"),
    (queries.audit_export_hourly, "export_hourly_problems"),
]


@pytest.mark.parametrize(("query", "definition"), QUERY_CASES)
def test_query_matches_sql_definition(result_of, any_dir, query, definition):
    assert_matches_definition(result_of(query), any_dir, definition)


def multisets_by_export(data_dir: str, table: str) -> defaultdict[int, Counter]:
    exports = defaultdict(Counter)
    for export_id, *row in to_tuples(run_sql(data_dir, f"SELECT * FROM {table}")):
        exports[export_id][tuple(row)] += 1
    return exports


def test_pairwise_verdicts_match_row_level_comparison(result_of, any_dir):
    trips = multisets_by_export(any_dir, "export_trips")
    hourly = multisets_by_export(any_dir, "export_hourly")
    actual = [Row(**row) for row in records(result_of(queries.reconcile_outputs))]
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted({*trips, *hourly}), 2)
    )
    for row in actual:
        left, right = row[:2]
        assert (row.left_rows, row.right_rows) == (
            trips[left].total(),
            trips[right].total(),
        )
        assert (
            row.trips_equal
            == (row.left_hash == row.right_hash)
            == (trips[left] == trips[right])
        )
        assert row.hourly_equal == (hourly[left] == hourly[right])
        assert row.verdict == (
            "IDENTICAL" if row.trips_equal and row.hourly_equal else "DIFFERENT"
        )
        assert (row.left_hash == "0") == (row.left_rows == 0)


def test_fingerprints_sum_row_hashes_and_distinguish_exports(result_of, any_dir):
    trips = multisets_by_export(any_dir, "export_trips")
    sums = Counter()
    for export_id, hex_hash in to_tuples(
        result_of(queries.export_row_hashes).select(["export_id", "row_hash"])
    ):
        sums[export_id] += int(hex_hash, 16)
    assert sorted(to_tuples(result_of(queries.export_fingerprints))) == [
        (
            export_id,
            rows.total(),
            f"{sums[export_id] % 2**64:x}",
            min(other for other in trips if trips[other] == rows),
        )
        for export_id, rows in sorted(trips.items())
    ]


@pytest.mark.parametrize("hash_of", [row_hash, portable_row_hash])
def test_row_hashes_match_iff_rows_are_equal(spark, awkward_dir, hash_of):
    df = Dataset(spark, awkward_dir).table("export_trips").drop("export_id")
    hashed = set(to_tuples(df.withColumn("hash", hash_of(CLEANED_TYPES))))
    assert (
        len({row[:-1] for row in hashed})
        == len({row[-1] for row in hashed})
        == len(hashed)
    )


def test_compares_all_exports_across_multiple_shuffles(spark):
    rows = [
        {"export_id": export_id} | (C if export_id % 7 == 1 else A)
        for export_id in range(40)
    ]
    actual = compare_trips(make_df(spark, rows, TABLE_TYPES["export_trips"]))
    assert to_multiset(actual) == Counter(
        (export_id, 1, 1, export_id % 7 != 1) for export_id in range(1, 40)
    )


def write_output(
    folder,
    trips=(A, A, B),
    trip_types=CLEANED_TYPES,
    hours=HOURLY_ROWS,
    hour_types=HOURLY_TYPES,
) -> str:
    for index, row in enumerate(trips):
        values = {name: row[name.lower()] for name in trip_types}
        write_parquet(folder / "trips" / f"{index}.parquet", [values], trip_types)
    hourly_rows = [dict(zip(HOURLY_TYPES, row)) for row in hours]
    write_parquet(folder / "avg_speed_per_hour" / "0.parquet", hourly_rows, hour_types)
    return str(folder)


@pytest.mark.parametrize(
    ("changes", "verdict"),
    [
        (
            {"trips": [B | {"fare_amount": -0.0}, A, A], "hours": HOURLY_ROWS[::-1]},
            "IDENTICAL",
        ),
        (
            {
                "trip_types": {
                    name.replace("v", "V"): dtype
                    for name, dtype in reversed(CLEANED_TYPES.items())
                }
            },
            "IDENTICAL",
        ),
        ({"trip_types": CLEANED_TYPES | {"vendorid": "int"}}, "IDENTICAL"),
        ({"trips": [C, C, B]}, "DIFFERENT"),
        ({"trips": [A, B]}, "DIFFERENT"),
        ({"trips": [A, A, B | {"pickup_zone": "Harbour "}]}, "DIFFERENT"),
        ({"hours": [(10, 2, math.nextafter(12.0, 0)), HOURLY_ROWS[1]]}, "DIFFERENT"),
        ({"hours": [*HOURLY_ROWS, HOURLY_ROWS[0]]}, "DIFFERENT"),
        ({"hour_types": dict(reversed(HOURLY_TYPES.items()))}, "DIFFERENT"),
        ({"hour_types": HOURLY_TYPES | {"pickup_hour": "int"}}, "DIFFERENT"),
    ],
)
def test_folders_are_identical_only_if_contents_match(
    spark, tmp_path, changes, verdict
):
    left = write_output(tmp_path / "left")
    right = write_output(tmp_path / "right", **changes)
    assert reconcile_folders(spark, left, right).verdict == verdict


def test_portable_hash_distinguishes_doubles_and_matches_reference_engine(
    spark, tmp_path
):
    magnitudes = [
        5e-324,
        sys.float_info.min,
        1e-20,
        0.0001,
        0.5,
        1.0,
        2.0**62,
        1e19,
        1e300,
        sys.float_info.max,
    ]
    amounts = {
        math.nextafter(magnitude, toward)
        for magnitude in magnitudes
        for toward in (0, magnitude, math.inf)
    }
    df = make_df(
        spark,
        list(zip({*amounts, *(-x for x in amounts), math.nan, None})),
        {"x": "double"},
    )
    assert set(to_multiset(df.select(portable_row_hash({"x": "double"}))).values()) == {
        1
    }

    data_dir = write_dataset(
        tmp_path, trips=[trip(fare_amount=amount) for amount in amounts], zones=ZONES
    )
    assert_matches_definition(
        queries.cleaned_trips_fingerprint(spark, data_dir),
        data_dir,
        "portable_fingerprint",
    )


def test_hourly_audit_sums_large_speeds_exactly(spark):
    large = 2.0**59
    valid_cases = [
        ([1e35], 1e35 * 10_000 / 10_000),
        ([1e305, 9.0, -1e305], 3.0),
        ([2 * large, 1.0, -large, -large], 0.25),
    ]
    cases_by_hour = dict(enumerate([([10.0, 1e35], 5.0), *valid_cases]))
    trip_rows = [
        (1, hour, speed)
        for hour, (speeds, _) in cases_by_hour.items()
        for speed in speeds
    ]
    trips = make_df(
        spark,
        trip_rows,
        {"export_id": "bigint", "pickup_hour": "bigint", "avg_speed_mph": "double"},
    )
    hourly_rows = [
        (1, hour, len(speeds), mean) for hour, (speeds, mean) in cases_by_hour.items()
    ]
    reported_hourly = make_df(spark, hourly_rows, TABLE_TYPES["export_hourly"])
    assert to_tuples(audit_hourly(trips, reported_hourly)) == [
        (1, 0, 2, 1, "wrong_mean")
    ]


def test_exceeding_max_exports_raises(spark):
    with pytest.raises(InputError, match="several runs"):
        compare_trips(spark.range(MAX_EXPORTS + 1).toDF("export_id"))
