import datetime as dt
import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.comparing import to_tuples
from tests.rows import make_df
from tripsieve.functions import clock
from tripsieve.functions.hashing import to_hex_string, wrapping_sum
from tripsieve.functions.rounding import (
    round_exact,
    round_half_up,
    round_scaled,
    to_fixed_point,
)
from tripsieve.functions.speed import validated_speed, unrounded_speed
from tripsieve.usercode.speed_functions import speed_of_row

SPEED_INPUT_TYPES = {"miles": "double", "seconds": "bigint"}


def test_round_exact_matches_python_at_and_near_ties(spark):
    ties = (np.arange(0, 1_000_000, 7) + 0.5) / 10_000
    values = np.concatenate(
        [ties, np.nextafter(ties, 0), np.nextafter(ties, 200), -ties[:1000]]
    )
    rounded = spark.createDataFrame(pa.table({"x": values})).select(
        "x", round_exact(F.col("x"))
    )
    assert [
        (x, result) for x, result in to_tuples(rounded) if result != round(x, 4)
    ] == []


def test_round_half_up_matches_spark_round_at_any_magnitude(spark):
    rng = np.random.default_rng(0)
    ties = (np.arange(-1000, 100_000) + 0.5) / 10_000
    mixed_magnitudes = rng.normal(size=100_000) * 10.0 ** rng.integers(-6, 20, 100_000)
    values = np.concatenate(
        [ties, np.nextafter(ties, 0), mixed_magnitudes, [math.nan, math.inf, 1.7e308]]
    )
    df = spark.createDataFrame(pa.table({"x": values}))
    assert df.where(~round_half_up(F.col("x")).eqNullSafe(F.round("x", 4))).isEmpty()


def test_native_speed_expression_matches_python_function(spark):
    edge_case_miles = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -1.0,
        0.0,
        1e-300,
        100.0,
        100.00001,
    ]
    miles = edge_case_miles + [hundredths / 100 for hundredths in range(1, 400)]
    seconds = [None, -5, 0, 1, 3600, 21600, *range(32, 3600, 32)]
    df = make_df(spark, [(m, s) for m in miles for s in seconds], SPEED_INPUT_TYPES)
    speeds = (
        df.withColumn("speed", validated_speed(F.col("miles"), F.col("seconds")))
        .toArrow()
        .to_pylist()
    )
    assert [
        row
        for row in speeds
        if row["speed"] != speed_of_row(row["miles"], row["seconds"])
    ] == []


def test_rounding_modes_differ_near_ties(spark):
    speed = unrounded_speed(F.col("miles"), F.col("seconds"))
    df = make_df(spark, [(0.01, 128), (0.01, 640), (0.23, 640)], SPEED_INPUT_TYPES)
    assert to_tuples(
        df.select(round_exact(speed), round_half_up(speed), round_scaled(speed))
    ) == [
        (0.2812, 0.2813, 0.2812),
        (0.0563, 0.0563, 0.0562),
        (1.2937, 1.2938, 1.2938),
    ]


def test_fixed_point_round_trips_through_double(spark):
    assert (
        spark.range(1_000_001)
        .where(to_fixed_point(F.col("id") / 10_000) != F.col("id"))
        .isEmpty()
    )


def test_clock_functions_use_wall_clock_time(spark):
    pre_epoch = ["1969-12-31 23:59:58.5", "1969-12-31 23:59:59"]
    iso_strings = [
        *pre_epoch,
        "2024-03-10 02:30:00.000001",
        "2023-11-05 01:30",
        "2071-08-17",
    ]
    timestamps = [dt.datetime.fromisoformat(text) for text in iso_strings]
    time_col = F.col("time")
    actual = make_df(
        spark, [(value,) for value in timestamps], {"time": "timestamp_ntz"}
    ).select(
        clock.epoch_seconds(time_col),
        clock.from_epoch_seconds(clock.epoch_seconds(time_col)),
        clock.from_epoch_micros(clock.epoch_micros(time_col)),
        clock.format_date(time_col),
        clock.hour_of_day(time_col),
        clock.day_of_week(time_col),
        clock.format_month(clock.month_number(time_col)),
    )
    assert to_tuples(actual) == [
        (
            (value - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1),
            value.replace(microsecond=0),
            value,
            f"{value:%Y-%m-%d}",
            value.hour,
            value.isoweekday() % 7 + 1,
            f"{value:%Y-%m}",
        )
        for value in timestamps
    ]


def test_wrapping_sum_equals_sum_modulo_2_pow_64(spark):
    rng = random.Random(1)
    groups = [
        [-1],
        [-1, 1],
        [2**63 - 1] * 3,
        [-(2**63)],
        [rng.randrange(-(2**63), 2**63) for _ in range(5000)],
    ]
    df = make_df(
        spark,
        [(key, h) for key, group in enumerate(groups) for h in group],
        {"key": "int", "h": "bigint"},
    )
    sums = dict(
        to_tuples(df.groupBy("key").agg(to_hex_string(wrapping_sum(F.col("h")))))
    )
    assert sums == {key: f"{sum(group) % 2**64:x}" for key, group in enumerate(groups)}
