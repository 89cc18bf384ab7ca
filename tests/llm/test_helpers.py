import subprocess
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.comparing import to_multiset, to_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, plain_words, table
from tripsieve.llm.arrays import (
    IntegerHashMap,
    RaggedArray,
    bounded_slices,
    hash_texts,
    split_words,
)
from tripsieve.llm.corpus import share
from tripsieve.llm.skew import select_most_frequent, with_group_minimum
from tripsieve.operators.joins import join_salted


def test_splits_words_on_ascii_whitespace_only():
    word_ids, vocabulary = split_words(
        pa.array(["skipped", *EDGE_CASE_TEXTS, "a\vb\fc"])[1:]
    )
    actual = [vocabulary.take(row).to_pylist() for row in word_ids.rows()]
    assert actual == [plain_words(text) for text in [*EDGE_CASE_TEXTS, "a\vb\fc"]]


def test_ragged_array_handles_empty_rows():
    ragged = RaggedArray.of_lists(pa.array([[], [1, 2], None, [3], []]))
    assert ragged.sums(ragged.values).tolist() == [0, 3, 0, 3, 0]
    assert ragged.take(np.array([3, 0, 1, 1])).to_lists().to_pylist() == [
        [3],
        [],
        [1, 2],
        [1, 2],
    ]
    assert ragged.where(ragged.values != 2).to_lists().to_pylist() == [
        [],
        [1],
        [],
        [3],
        [],
    ]


def test_bounded_slices_isolates_oversized_row():
    assert list(bounded_slices(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_integer_hash_map_matches_dict():
    keys = np.unique(np.random.default_rng(1).integers(0, 50_000, 20_000))
    reference = dict(zip(keys.tolist(), range(len(keys))))
    actual = IntegerHashMap(keys, np.arange(len(keys)), missing=-7)[np.arange(50_000)]
    assert actual.tolist() == [reference.get(key, -7) for key in range(50_000)]


def test_anagrams_and_padded_strings_have_distinct_hashes():
    assert (
        len(
            set(
                hash_texts(
                    pa.array(["", "\0", "\0\0", "ab", "ba", "ab\0", "aab", "aba"])
                ).tolist()
            )
        )
        == 8
    )


def test_group_minimum_and_salted_join_handle_skewed_key(spark):
    df = table(
        spark,
        [(0, n) for n in range(5, 305)] + [(1, 2), (1, 2), (2, None)],
        "key long, n long",
    )
    group_min_df = with_group_minimum(df, ["key"], F.col("n"), "least").select(
        "key", "least"
    )
    assert to_multiset(group_min_df) == {(0, 5): 300, (1, 2): 2, (2, None): 1}
    lookup_df = table(spark, [(0, "hot"), (2, "cold")], "key long, name string")
    joined_df = join_salted(df, lookup_df, ["key"], F.col("n"), "left")
    assert to_multiset(joined_df.select("name")) == {
        ("hot",): 300,
        (None,): 2,
        ("cold",): 1,
    }


def test_select_most_frequent_respects_per_group_budget(spark):
    counts = [("a", 100), ("a", 10), ("a", 1), ("a", 1), ("b", 2), ("b", 1)]
    selected_df = select_most_frequent(
        table(spark, counts, "part string, n long"), "n", F.lit(1), 3, by=["part"]
    )
    assert sorted(to_tuples(selected_df)) == [("a", 10), ("a", 100), ("b", 1), ("b", 2)]


def test_broadcast_model_unpickles_without_library_installed(spark, tmp_path):
    broadcast = share(spark, IntegerHashMap(np.array([5]), np.array([7]), missing=0))
    script = "import numpy, pickle, sys; print(pickle.load(open(sys.argv[1], 'rb'))[numpy.array([5])])"
    result = subprocess.run(
        [sys.executable, "-I", "-c", script, broadcast._path],
        capture_output=True,
        cwd=tmp_path,
    )
    assert result.stdout.strip() == b"[7]"
