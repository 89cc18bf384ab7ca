import json
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import to_multiset, physical_plan, records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tripsieve.llm import queries
from tripsieve.llm.bpe import BytePairEncoder
from tripsieve.llm.corpus import tokenizer_file
from tripsieve.llm.packing import PackingConfig, pack_documents
from tripsieve.llm.token_counts import with_token_counts


def reference_token_ids(name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_vectorized_bpe_matches_reference_tokenizer(name):
    rng = random.Random(3)
    fragments = [
        *"   \n\n\t\r\v\faaabehst'.,=-01",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "the",
        "ing",
    ]
    fragments += list(
        "\x00\x1c\x7f\x85\xa0\u1680\u180e\u2003\u2028\u200b\u3000\ufeff\u0301éßΣİ²漢あ—€🙂"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 40_000),
        "".join(rng.choices("abc", k=5000)),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    texts += [
        "".join(chr(rng.choice([32, rng.randrange(0xD800)])) for _ in range(20))
        for _ in range(500)
    ]
    encoder = BytePairEncoder(tokenizer_file(name))
    expected = reference_token_ids(name, texts)
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
    assert encoder.count(pa.array(texts)).to_pylist() == list(map(len, expected))
    for text, ids in zip(EDGE_CASE_TEXTS, expected):
        assert encoder.count(pa.array([text], pa.string())).to_pylist() == [len(ids)]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(tokenizer_file(queries.PACKING_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="prefix space"):
        BytePairEncoder(str(tmp_path / "other.json"))


def test_counts_tokens_for_every_row_without_shuffle(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x")]
    path = tokenizer_file(queries.COUNTING_TOKENIZER)
    counts_df = with_token_counts(
        with_conflicting_columns(table(spark, rows), "n_bytes", "n_tokens"), path
    )
    encoded = reference_token_ids(
        queries.COUNTING_TOKENIZER, (text for _, text in rows)
    )
    assert to_multiset(counts_df) == Counter(
        (*row, len((row[1] or "").encode()), len(ids))
        for row, ids in zip(rows, encoded)
    )
    assert "Exchange" not in physical_plan(counts_df)
    assert to_multiset(with_token_counts(table(spark, []), path)) == {}


def test_token_count_query_matches_reference_tokenizer(spark, small_dir):
    docs = read_rows(small_dir, "documents", "doc_id", "text")
    counts = map(
        len, reference_token_ids(queries.COUNTING_TOKENIZER, (text for _, text in docs))
    )
    expected = Counter(
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in zip(docs, counts)
    )
    assert to_multiset(queries.document_token_counts(spark, small_dir)) == expected


def check_contiguous_coverage(
    chunks: list[dict], group_key: str, offset_key: str
) -> dict[int, int]:
    """Assert that each group's chunks are contiguous from offset 0 and return the token count per group."""
    totals = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_key]):
        assert chunk[offset_key] == totals[chunk[group_key]] and chunk["length"] > 0
        totals[chunk[group_key]] += chunk["length"]
    return totals


def assert_packed(chunks: list[dict], docs: list[tuple], max_length: int) -> list[int]:
    encoded = reference_token_ids(queries.PACKING_TOKENIZER, (text for _, text in docs))
    ids_by_doc = {
        doc_id: np.array([*ids, 0], "<u4") for (doc_id, _), ids in zip(docs, encoded)
    }
    assert check_contiguous_coverage(chunks, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for chunk in chunks:
        ids = ids_by_doc[chunk["doc_id"]]
        checksum = zlib.crc32(chunk["ids"]) if "ids" in chunk else chunk["ids_crc32"]
        assert (chunk["doc_tokens"], checksum) == (
            len(ids),
            zlib.crc32(ids[chunk["start"] :][: chunk["length"]]),
        )
    sequence_lengths = list(
        check_contiguous_coverage(chunks, "sequence_id", "offset").values()
    )
    assert max(sequence_lengths) <= max_length
    return sequence_lengths


@pytest.mark.parametrize(
    ("packing", "most_short"),
    [
        (PackingConfig(64, 4, 0), 1),
        (PackingConfig(64, 1, 3), 1),
        (PackingConfig(100, 8, 2, partitions_per_merge=2), 3),
    ],
)
def test_packs_each_token_once_with_few_underfilled_sequences(
    spark, packing, most_short
):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 3000),
        *(random_text(rng, rng.randrange(30)) for _ in range(200)),
    ]
    docs = [*enumerate(texts), (None, "no id")]
    docs_df = with_conflicting_columns(
        table(spark, docs).repartition(5),
        "start",
        "length",
        "ids",
        "offset",
        "leftover",
    )
    chunks = records(
        pack_documents(docs_df, tokenizer_file(queries.PACKING_TOKENIZER), packing)
    )
    sequence_lengths = assert_packed(chunks, docs, packing.length)
    assert (
        sum(
            length < packing.length - packing.max_padding for length in sequence_lengths
        )
        <= most_short
    )


def test_packing_uses_best_fit_and_closes_fullest_window_first(spark):
    docs = [(n, " a" * (size - 1)) for n, size in enumerate([5, 7, 2, 6, 5, 4])]
    packing = PackingConfig(length=10, open_windows=2, max_padding=1)
    chunks_df = pack_documents(
        table(spark, docs).coalesce(1),
        tokenizer_file(queries.PACKING_TOKENIZER),
        packing,
    )
    assert {row["doc_id"]: row["sequence_id"] for row in records(chunks_df)} == {
        1: 0,
        2: 0,
        0: 1,
        4: 1,
        3: 2,
        5: 2,
    }


def test_packing_preserves_duplicates_and_handles_empty_input(spark):
    path = tokenizer_file(queries.PACKING_TOKENIZER)
    assert to_multiset(
        pack_documents(table(spark, [(1, "a")] * 3), path).select("doc_id", "length")
    ) == {(1, 2): 3}
    assert to_multiset(pack_documents(table(spark, []), path)) == {}


def test_packing_query_keeps_padding_below_one_percent(spark, small_dir):
    docs = read_rows(small_dir, "documents", "doc_id", "text")
    sequence_lengths = assert_packed(
        records(queries.packed_sequences(spark, small_dir)), docs, 1024
    )
    assert sum(sequence_lengths) > 0.99 * 1024 * len(sequence_lengths)
