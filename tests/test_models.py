import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import to_multiset, run_sql_definition, records, run_sql, to_tuples
from tests.rows import cleaned_trip, make_df, trip, make_zones_df
from tripsieve.dataset import Dataset
from tripsieve.models import queries
from tripsieve.models.additive import Factor, load_model, train_model
from tripsieve.models.anomalies import rank_anomalies
from tripsieve.models.demand import forecast_week
from tripsieve.models.evaluation import is_held_out, compute_auc
from tripsieve.models.predictions import (
    impute_passengers,
    predict_cash,
    predict_durations,
)
from tripsieve.models.rhythms import cluster_hourly_profiles
from tripsieve.models.tariff import fit_tariffs
from tripsieve.operators.cleaning import clean_with_timestamps
from tripsieve.schema import CLEANED_TYPES, PICKUP

TRIP_OUTPUT_COLUMNS = [PICKUP, "pulocationid", "dolocationid", "trip_distance"]

IMPUTABLE_TRIPS = """
    SELECT DISTINCT * EXCLUDE (file_month, duration_sec, stated_count) REPLACE (stated_count AS passenger_count)
    FROM (SELECT * REPLACE (0 AS passenger_count), passenger_count AS stated_count, ${duration} AS duration_sec
          FROM ${raw_trips})
    WHERE ${first_failure} IS NULL
"""


def split(trips: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    held_out = trips[PICKUP].dt.day % 5 == 0
    return trips[~held_out], trips[held_out]


def assert_same_trips(
    actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str]
) -> None:
    assert (
        actual[columns]
        .value_counts()
        .sort_index()
        .equals(expected[columns].value_counts().sort_index())
    )


def read_records(spark, base_dir, name: str) -> list[dict]:
    return records(spark.read.parquet(str(base_dir / name)))


def make_cleaned_trips_with_times(spark, raw_rows: list[dict]):
    return clean_with_timestamps(make_df(spark, raw_rows), make_zones_df(spark))


def test_saved_additive_model_recovers_effects_and_ignores_unseen_levels(
    spark, tmp_path
):
    types = {"a": "string", "b": "bigint", "y": "double"}
    train_df = make_df(
        spark,
        [(a, b, 10.0 * len(a) + b) for a in ("", "x", "xx") for b in (1, 3)],
        types,
    )
    train_model(
        train_df, F.col("y"), [Factor(("a",), 0), Factor(("b",), 0)], str(tmp_path)
    )
    test_df = make_df(spark, [("xx", 1, None), ("new", 3, None)], types)
    assert dict(
        to_tuples(
            load_model(spark, str(tmp_path)).predict(test_df, "p").select("a", "p")
        )
    ) == {"xx": 21, "new": 13}


def test_held_out_durations_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    trips = Dataset(spark, awkward_dir).timed_trips
    corrupted = trips.withColumn(
        "duration_sec", F.when(is_held_out(), 1).otherwise(F.col("duration_sec"))
    )
    original_predictions, corrupted_predictions = (
        sorted(
            row.predicted_sec
            for row in predict_durations(df, str(tmp_path / name)).collect()
        )
        for name, df in [("true", trips), ("garbled", corrupted)]
    )
    assert original_predictions and original_predictions == pytest.approx(
        corrupted_predictions
    )


def test_passenger_imputation_outperforms_mean_baseline(spark, medium_dir, tmp_path):
    data = Dataset(spark, medium_dir)
    scored = (
        impute_passengers(data.raw_trips, data.zones, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    train_labels = split(run_sql(medium_dir, IMPUTABLE_TRIPS).to_pandas())[0][
        "passenger_count"
    ]
    assert (
        scored["expected_passengers"]
        .between(train_labels.min(), train_labels.max())
        .all()
    )

    labeled = scored.dropna()
    predictions = labeled["expected_passengers"], train_labels.mean()
    mse, baseline_mse = (
        ((labeled["passenger_count"] - prediction) ** 2).mean()
        for prediction in predictions
    )
    assert mse < baseline_mse
    assert list(read_records(spark, tmp_path, "report")[0].values()) == pytest.approx(
        [len(labeled), mse, baseline_mse]
    )
    recovered = read_records(spark, tmp_path, "recovered_trips")
    assert len(recovered) == len(scored) - len(labeled)
    assert {(row["passenger_count"], row["is_estimated"]) for row in recovered} == {
        (None, True)
    }


def test_passenger_count_is_imputed_once_per_unlabeled_or_held_out_trip(
    spark, awkward_dir
):
    expected_sql = f"SELECT * FROM ({IMPUTABLE_TRIPS}) WHERE passenger_count IS NULL OR day({PICKUP}) % 5 = 0"
    scored = queries.impute_passenger_count(spark, awkward_dir)
    assert to_multiset(scored.drop("expected_passengers")) == to_multiset(
        run_sql(awkward_dir, expected_sql)
    )


def test_predictions_are_empty_without_training_data(spark, tmp_path):
    rows = [trip("2024-01-05 10:00"), trip("2024-01-06 10:00", passenger_count=None)]
    assert predict_durations(
        make_cleaned_trips_with_times(spark, rows), str(tmp_path / "durations")
    ).isEmpty()
    assert predict_cash(
        make_cleaned_trips_with_times(spark, rows), str(tmp_path / "cash")
    ).isEmpty()
    assert impute_passengers(
        make_df(spark, rows), make_zones_df(spark), str(tmp_path / "passengers")
    ).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.cluster_zone_profiles,
        queries.forecast_zone_demand,
        queries.score_trip_anomalies,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_tariffs_match_least_squares_fit(result_of, any_dir):
    trips = run_sql(
        any_dir,
        "SELECT *, left(pickup_date, 7) AS month FROM ${cleaned_trips} WHERE fare_amount < 500",
    )
    trips_by_month = dict(list(trips.to_pandas().groupby("month")))
    actual = to_tuples(result_of(queries.fit_fare_model))
    assert sorted(row[:2] for row in actual) == [
        (month, len(rows)) for month, rows in trips_by_month.items()
    ]
    for month, count, *fit in actual:
        rows = trips_by_month[month]
        features = np.column_stack(
            [np.ones(count), rows["trip_distance"], rows["duration_sec"] / 60]
        )
        coefs, _, rank, _ = np.linalg.lstsq(features, rows["fare_amount"])
        if count < 30 or rank < 3:
            assert fit == [None] * 4
        else:
            assert fit == pytest.approx(
                [
                    *coefs,
                    np.sqrt(np.mean((features @ coefs - rows["fare_amount"]) ** 2)),
                ]
            )


def test_tariff_is_null_when_features_are_collinear(spark):
    steps = range(1, 41)
    rows = [
        trip("2024-01-07", 60 * n, trip_distance=0.3 * n, fare_amount=float(n))
        for n in steps
    ]
    rows += [
        trip("2024-02-07", 60 * n, trip_distance=0.1, fare_amount=float(n))
        for n in steps
    ]
    for n in steps:
        rows.append(
            trip(
                "2024-03-07",
                600 + 60 * n,
                trip_distance=n % 7 + 1,
                fare_amount=10 + 2 * (n % 7) + n / 2,
            )
        )
    collinear, constant_distance, exact_fit = sorted(
        to_tuples(
            fit_tariffs(make_cleaned_trips_with_times(spark, rows).repartition(5))
        )
    )
    assert collinear[1:] == constant_distance[1:] == (40, None, None, None, None)
    assert exact_fit[2:] == pytest.approx((3, 2, 0.5, 0), abs=1e-6)


def test_forecast_is_robust_to_one_off_demand_spike(spark, tmp_path):
    mondays = [
        dt.datetime(2024, 1, 1, 8) + dt.timedelta(weeks=week) for week in range(10)
    ]
    recurring = [trip(monday, vendorid=i) for monday in mondays for i in range(30)]
    spike = [trip("2024-01-20 22:00", vendorid=i) for i in range(1000)]
    forecast = forecast_week(
        make_cleaned_trips_with_times(spark, recurring + spike),
        dt.date(2024, 3, 11),
        10,
        str(tmp_path),
    )
    by_hour = {
        f"{row.hour_start:%a %H}": row.forecast_trips for row in forecast.collect()
    }
    assert by_hour["Mon 08"] == pytest.approx(30, rel=0.02)
    assert by_hour["Sat 22"] < 1


def test_clustering_converges_and_is_deterministic(spark, small_dir, tmp_path):
    trips = run_sql_definition(small_dir, "cleaned_trips").to_pandas()
    counts = pd.crosstab(trips["pulocationid"], trips["pickup_hour"])
    result = cluster_hourly_profiles(
        Dataset(spark, small_dir).cleaned_trips.repartition(5), str(tmp_path)
    ).toArrow()
    assert to_multiset(result) == to_multiset(
        queries.cluster_zone_profiles(spark, small_dir)
    )

    zones = result.to_pandas().set_index("pulocationid").sort_index()
    assert zones["trip_count"].equals(counts.sum(axis=1))
    assert [
        members.min() == cluster
        for cluster, members in zones.groupby("cluster_id").groups.items()
    ] == [True] * 4
    cluster_counts = counts.groupby(zones["cluster_id"]).sum()
    centroids, profiles = (
        table.div(table.sum(axis=1), axis=0) for table in (cluster_counts, counts)
    )
    assigned_distances = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[zones["cluster_id"]].to_numpy(), axis=1
    )
    min_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    np.testing.assert_allclose(zones["centre_distance"], assigned_distances, atol=1e-12)
    np.testing.assert_allclose(assigned_distances, min_distances, atol=1e-12)
    saved_centroids = {
        row["cluster_id"]: row["centre"]
        for row in read_records(spark, tmp_path, "centres")
    }
    assert saved_centroids == {
        cluster: list(centroid) for cluster, centroid in centroids.iterrows()
    }


def test_cluster_count_does_not_exceed_distinct_profiles(spark, tmp_path):
    hours_by_zone = {1: [3, 3, 9], 2: [3] * 6 + [9] * 3, 3: [20]}
    rows = [
        cleaned_trip(pulocationid=zone, pickup_hour=hour)
        for zone in hours_by_zone
        for hour in hours_by_zone[zone]
    ]
    actual = sorted(
        to_tuples(
            cluster_hourly_profiles(make_df(spark, rows, CLEANED_TYPES), str(tmp_path))
        )
    )
    assert actual == [(1, 3, 1, 0.0), (2, 9, 1, 0.0), (3, 1, 3, 0.0)]


def test_injected_anomalies_rank_first_with_correct_cause(spark, tmp_path):
    rng = random.Random(4)

    def make_trip(
        offset_sec: int, miles: float, seconds_per_mile: float, **overrides
    ) -> dict:
        pickup = dt.datetime(2024, 1, 8, 10) + dt.timedelta(seconds=offset_sec)
        seconds = round(miles * seconds_per_mile)
        return trip(
            pickup,
            seconds,
            **{"trip_distance": miles, "fare_amount": 3 + 2 * miles + seconds / 200}
            | overrides,
        )

    normal_trips = [
        make_trip(i, rng.uniform(1.8, 2.4), rng.uniform(260, 340)) for i in range(400)
    ]
    flat_fares = [
        make_trip(i, 2.0, 300, dolocationid=3, fare_amount=70.0) for i in range(20)
    ]
    anomalies = [
        make_trip(1000, 30, 300),
        make_trip(1001, 2, 9000),
        make_trip(1002, 2, 300, fare_amount=math.inf),
    ]
    trips = make_cleaned_trips_with_times(spark, normal_trips + flat_fares + anomalies)
    ranked = records(rank_anomalies(trips, str(tmp_path)).orderBy("anomaly_rank"))

    assert len(ranked) == 423
    causes = {row[PICKUP]: row["main_cause"] for row in ranked[:3]}
    assert causes == {
        row[PICKUP]: cause
        for row, cause in zip(anomalies, ["distance", "duration", "fare"])
    }
    assert ranked[3]["anomaly_score"] < 4 < ranked[2]["anomaly_score"]
    for row in ranked:
        assert row["anomaly_rank"] == 1 + sum(
            other["anomaly_score"] > row["anomaly_score"] for other in ranked
        )


def test_extreme_and_nearly_equal_fares_get_distinct_ranks(spark, tmp_path):
    fares = [math.inf, 1e300, 1e9, 1e7, 50.0001, 50.0]
    trips = [trip(vendorid=i) for i in range(40)] + [
        trip(fare_amount=fare) for fare in fares
    ]
    ranked = rank_anomalies(make_cleaned_trips_with_times(spark, trips), str(tmp_path))
    assert set(to_tuples(ranked.select("anomaly_rank", "fare_amount"))) == set(
        enumerate([*fares, 10.0], 1)
    )


def test_auc_compares_probabilities_at_full_precision(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(5)
    rows = [
        (rng.random() < step / 60, 0.5 + step * 1e-12)
        for step in rng.choices(range(60), k=300)
    ]
    pair_scores = [
        (p > q) + (p == q) / 2
        for is_cash, p in rows
        if is_cash
        for other, q in rows
        if not other
    ]
    metrics = compute_auc(
        make_df(spark, rows, {"cash": "boolean", "chance": "double"}), "cash", "chance"
    )
    assert to_tuples(metrics) == [(300, sum(pair_scores) / len(pair_scores))]
