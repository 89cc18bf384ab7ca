import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import to_multiset, final_plan, to_tuples
from tests.rows import make_df
from tripsieve.dataset import Dataset
from tripsieve.operators.components import connected_components
from tripsieve.operators.episodes import find_episodes
from tripsieve.operators.joins import filter_by_keys
from tripsieve.operators.quantiles import banded_quantile, value_counts
from tripsieve.operators.repeats import repeat_rows, count_copies
from tripsieve.operators.rules import drop_incomplete
from tripsieve.operators.running import running_totals
from tripsieve.sources import storage
from tripsieve.sources.scratch import IterationCheckpoint


def reference_episodes(rows: list[tuple]) -> Counter:
    episodes, open_episodes = [], {}
    for key, position, level in sorted(rows):
        if key in open_episodes and level < 3:
            open_episodes.pop(key)[2] = position
        elif key in open_episodes:
            open_episodes[key][3:] = open_episodes[key][3] + level, position
        elif level >= 8:
            open_episodes[key] = [key, position, None, level, position]
            episodes.append(open_episodes[key])
    return Counter(map(tuple, episodes))


@pytest.mark.parametrize("chunk_size", [1, 4, 50, 10_000])
def test_episodes_do_not_depend_on_chunk_size(spark, chunk_size):
    rng = random.Random(chunk_size)
    cases = {
        "mixed": range(10),
        "sticky": [0, 9] + [5] * 20,
        "never closed": [5, 9],
        "never opened": [0, 5],
    }
    rows = [
        (key, pos, rng.choice(levels))
        for key, levels in cases.items()
        for pos in rng.sample(range(-300, 700), 400)
    ]
    level = F.col("level")
    measures = {"total": (F.sum, level), "last": (F.max, F.col("at"))}
    df = make_df(spark, rows, {"key": "string", "at": "bigint", "level": "bigint"})
    episodes = find_episodes(
        df, ["key"], "at", level >= 8, level < 3, measures, chunk_size
    )
    assert to_multiset(episodes) == reference_episodes(rows)


def reference_connected_components(edges: list[tuple]) -> dict:
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_connected_components_merge_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = random.Random(5)
    chain_edges = [(n, n + 1) for n in range(1500)]
    random_edges = [
        (n, n + rng.randrange(1, 9)) for n in rng.sample(range(2000, 3500), 1000)
    ]
    df = make_df(spark, chain_edges + random_edges, {"a": "bigint", "b": "bigint"})
    edges = df.select(
        F.struct(F.col("a").alias("id")).alias("node"),
        F.struct(F.col("b").alias("id")).alias("other"),
    )
    labels = to_tuples(
        connected_components(edges).select(F.col("node.id").alias("node"), "root.id")
    )
    assert sorted(labels) == sorted(
        reference_connected_components(chain_edges + random_edges).items()
    )


def test_repeat_rows_spreads_copies_across_partitions(spark):
    counts = make_df(
        spark,
        [("hot", 10_001), ("once", 1), ("never", 0)],
        {"name": "string", "copies": "bigint"},
    )
    repeated = repeat_rows(counts, "copies", copies_per_piece=100)
    assert to_multiset(repeated) == {("hot",): 10_001, ("once",): 1}
    assert max(to_multiset(repeated.select(F.spark_partition_id())).values()) < 10_000


def test_count_copies_shuffles_trips_once(spark, medium_dir):
    plan = final_plan(
        count_copies(drop_incomplete(Dataset(spark, medium_dir).raw_trips)).all()
    )
    assert plan.count("partial_min(file_month") == 1
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_banded_quantiles_are_exact(spark, percent):
    rng = random.Random(percent)
    groups = {
        size: sorted(rng.choice([1.0, rng.random() * 9]) for _ in range(size))
        for size in (1, 2, 20, 21, 500)
    }
    df = make_df(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        {"key": "int", "x": "double"},
    )
    actual = banded_quantile(
        value_counts(df, ["key"], "x"), ["key"], "x", F.floor("x"), percent
    )
    assert dict(to_tuples(actual)) == {
        size: values[math.ceil(size * percent / 100) - 1]
        for size, values in groups.items()
    }


def test_running_totals_accumulate_across_batches_and_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = [
        (pos, pos - 100, pos < 40 or pos > 400)
        for pos in random.Random(6).sample(range(500), 500)
    ]
    df = make_df(spark, rows, {"at": "bigint", "amount": "bigint", "wanted": "boolean"})
    totals = running_totals(df, ["at"], ["amount"], "wanted")
    assert to_multiset(totals) == Counter(
        (pos, sum(range(-100, pos - 99)), True) for pos, _, selected in rows if selected
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_filter_by_keys_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(3000).withColumn(
        "key", F.greatest(F.col("id") - 2000, F.lit(0))
    )
    matched_df = filter_by_keys(
        skewed_df, spark.range(1).toDF("key"), ["key"], F.col("id")
    )
    partition_sizes = to_multiset(matched_df.select(F.spark_partition_id()))
    assert partition_sizes.total() == 2001 and max(partition_sizes.values()) < 1200


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = IterationCheckpoint("numbers")
    initial_df = checkpoint.keep(spark.range(3))
    initial_files = initial_df.inputFiles()
    assert sorted(
        to_tuples(checkpoint.keep(initial_df.selectExpr("id + 1 AS id")))
    ) == [(1,), (2,), (3,)]
    assert initial_files and not any(
        storage.exists(spark, file) for file in initial_files
    )
