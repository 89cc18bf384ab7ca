"""Predict a trip's duration, payment method and passenger count.

Each job saves its model to the ``model`` subfolder, reloads it to score the holdout set into
``predictions``, and writes the holdout metrics to ``report``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.models.additive import Factor, load_model, train_model
from tripsieve.models.evaluation import is_held_out, compute_auc, report
from tripsieve.models.features import with_categorical_features
from tripsieve.operators.cleaning import deduplicate_trips, with_calendar
from tripsieve.operators.rules import filter_valid_trips
from tripsieve.operators.zones import join_trip_zones
from tripsieve.schema import CORE_COLUMNS, CORE_TYPES, PICKUP, ROUTE_KEYS
from tripsieve.sources import storage
from tripsieve.sources.parquet import write_table
from tripsieve.sources.scratch import materialize

CASH_PAYMENT_TYPE = 2

_OUTPUT_COLUMNS = (PICKUP, *ROUTE_KEYS, "trip_distance")

_DURATION_FACTORS = (
    Factor(("is_weekend", "pickup_hour"), 5),
    Factor(("distance_band",), 5),
    Factor(("pulocationid",), 10),
    Factor(("dolocationid",), 10),
)
_CASH_FACTORS = (
    Factor(("pickup_borough",), 2),
    Factor(("distance_class",), 3),
    Factor(("is_weekend", "pickup_hour"), 6),
    Factor(("pulocationid",), 20),
)
_PASSENGER_FACTORS = (
    Factor(("is_weekend",), 20),
    Factor(("pulocationid",), 200),
    Factor(("dolocationid",), 300),
)


def _train_test_split(
    trips: DataFrame, factors: tuple[Factor, ...], *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the columns a model needs and split the rows by day into training and holdout sets."""
    required_cols = dict.fromkeys(
        [*columns, *(column for factor in factors for column in factor.columns)]
    )
    examples = materialize(
        with_categorical_features(trips).select(*required_cols), "examples"
    )
    return examples.where(~is_held_out()), examples.where(is_held_out())


def predict_durations(timed_trips: DataFrame, output_dir: str) -> DataFrame:
    """Return the holdout trips with ``predicted_sec``, based on distance, zones and pickup time."""
    training, holdout = _train_test_split(
        timed_trips, _DURATION_FACTORS, *_OUTPUT_COLUMNS, "duration_sec"
    )
    # Duration grows sublinearly with distance. The target is the log ratio of duration to this curve,
    # so effects are multiplicative and a few very slow trips do not skew the fit.
    curve = F.pow(F.col("trip_distance") + 0.5, 0.75)
    model_dir = storage.join(output_dir, "model")
    train_model(
        training, F.log(F.col("duration_sec") / curve), _DURATION_FACTORS, model_dir
    )

    scored = load_model(timed_trips.sparkSession, model_dir).predict(
        holdout, "log_factor"
    )
    scored = scored.select(
        *_OUTPUT_COLUMNS,
        "duration_sec",
        (F.exp("log_factor") * curve).alias("predicted_sec")
    )
    scored = write_table(scored, storage.join(output_dir, "predictions"))

    seconds_per_mile = training.agg(
        F.sum("duration_sec") / F.sum("trip_distance")
    ).scalar()
    metrics = scored.withColumn(
        "baseline_sec", F.col("trip_distance") * seconds_per_mile
    ).agg(
        F.count("*").alias("held_out_trips"),
        F.avg(F.abs(F.col("predicted_sec") - F.col("duration_sec"))).alias(
            "model_mae_sec"
        ),
        F.avg(F.abs(F.col("baseline_sec") - F.col("duration_sec"))).alias(
            "baseline_mae_sec"
        ),
    )
    report(metrics, output_dir, "trip duration")
    return scored


def predict_cash(timed_trips: DataFrame, output_dir: str) -> DataFrame:
    """Return the holdout trips with the ``paid_cash`` label and the predicted ``cash_probability``."""
    trips = timed_trips.withColumn(
        "paid_cash", F.col("payment_type") == CASH_PAYMENT_TYPE
    )
    training, holdout = _train_test_split(
        trips, _CASH_FACTORS, *_OUTPUT_COLUMNS, "paid_cash"
    )
    model_dir = storage.join(output_dir, "model")
    train_model(
        training,
        F.col("paid_cash").cast("int"),
        _CASH_FACTORS,
        model_dir,
        logistic=True,
    )

    scored = load_model(timed_trips.sparkSession, model_dir).predict(
        holdout, "cash_probability"
    )
    scored = write_table(
        scored.select(*_OUTPUT_COLUMNS, "paid_cash", "cash_probability"),
        storage.join(output_dir, "predictions"),
    )
    report(
        compute_auc(scored, "paid_cash", "cash_probability"), output_dir, "cash payment"
    )
    return scored


def impute_passengers(
    raw_trips: DataFrame,
    zones: DataFrame,
    output_dir: str,
    clip_range: tuple[float, float] = (0, 9),
) -> DataFrame:
    """Predict ``expected_passengers`` for otherwise valid trips with a null count, and for labelled holdout trips.

    Imputed trips are also written to the ``recovered_trips`` subfolder, flagged as estimated. Training counts
    are clipped to ``clip_range`` so that a data entry error cannot skew a zone's mean.
    """
    required_types = {
        name: dtype for name, dtype in CORE_TYPES.items() if name != "passenger_count"
    }
    trips = join_trip_zones(
        deduplicate_trips(filter_valid_trips(raw_trips, required=required_types)),
        zones,
        (),
        "left_semi",
    )
    training_split, holdout = _train_test_split(
        with_calendar(trips), _PASSENGER_FACTORS, *CORE_COLUMNS
    )

    count = F.col("passenger_count").cast("double")
    training = training_split.where(count.isNotNull())
    clipped_count = F.greatest(
        F.least(count, F.lit(clip_range[1])), F.lit(clip_range[0])
    )
    model_dir = storage.join(output_dir, "model")
    train_model(training, clipped_count, _PASSENGER_FACTORS, model_dir)
    min_count, max_count, mean_count = map(
        F.lit, training.agg(F.min(count), F.max(count), F.avg(count)).first()
    )

    to_score = holdout.unionByName(training_split.where(count.isNull()))
    scored = load_model(raw_trips.sparkSession, model_dir).predict(to_score, "estimate")
    expected = F.greatest(F.least("estimate", max_count), min_count).alias(
        "expected_passengers"
    )
    scored = write_table(
        scored.select(*CORE_COLUMNS, expected), storage.join(output_dir, "predictions")
    )

    imputed = scored.where(count.isNull()).withColumn("is_estimated", F.lit(True))
    write_table(imputed, storage.join(output_dir, "recovered_trips"))
    metrics = scored.agg(
        F.count(count).alias("held_out_trips"),
        F.avg(F.pow(F.col("expected_passengers") - count, 2)).alias("model_mse"),
        F.avg(F.pow(mean_count - count, 2)).alias("baseline_mse"),
    )
    report(metrics, output_dir, "passenger count")
    return scored
