import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import records
from tests.llm.samples import random_words
from tests.llm.test_tokens import assert_packed

COLUMNS = [
    "doc_id",
    "text",
    "lang",
    "source",
    "n_chars",
    "score",
    "toxic",
    "row_key",
    "length",
]


@pytest.fixture
def planted(tmp_path) -> list[tuple]:
    """Write synthetic tables seeded with documents for each filter stage to drop, and return the clean documents."""
    rng = random.Random(17)
    vocabularies = {
        "aa": random_words(rng, 300, "abcdefg"),
        "zz": random_words(rng, 300, "tuvwxyz"),
    }

    def make_text(doc_id: int, num_words: int = 60) -> str:
        return " ".join(
            rng.choices(vocabularies["zz" if doc_id % 2 else "aa"], k=num_words)
        )

    clean = [
        *((n, make_text(n)) for n in range(200)),
        (200, make_text(200, 20_000)),
        (None, make_text(0)),
    ]
    item = make_text(0, 25)
    docs = [
        *clean,
        (300, None),
        (301, ""),
        (302, "123 456"),
        *((n, f"{make_text(n)} grok") for n in range(400, 460)),
    ]
    docs += [
        clean[1],
        (500, clean[0][1]),
        (502, f"{clean[2][1]} abc"),
        (600, f"{make_text(0)} {item}"),
    ]
    rows = [
        dict(zip(COLUMNS, [n, text, "zz" if n and n % 2 else "aa", "s", 0, 1, 1, 1, 1]))
        for n, text in docs
    ]
    rows[3] |= {"lang": None, "source": None, "n_chars": None}
    labels = [
        {"doc_id": n, "toxic": int(n >= 400)} for n in (*range(150), *range(400, 450))
    ]
    for name, table_rows in {
        "documents": rows,
        "labels": labels,
        "benchmark": [{"item_id": 1, "text": item}],
    }.items():
        pq.write_table(pa.Table.from_pylist(table_rows), tmp_path / f"{name}.parquet")
    return clean


def test_pipeline_drops_expected_documents_per_stage_and_packs_the_rest(
    spark, tmp_path, planted, monkeypatch
):
    stage_input_ids = []

    def spy_on(stage):
        def wrapper(spark, docs, data_dir):
            assert docs.columns == COLUMNS
            stage_input_ids.append(
                {row["doc_id"] for row in records(docs.select("doc_id"))}
            )
            return stage(spark, docs, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks = records(corpus_pipeline.run(spark, str(tmp_path)))
    dropped_ids = [
        before - after for before, after in zip(stage_input_ids, stage_input_ids[1:])
    ]
    assert dropped_ids == [{300, 301, 302}, set(range(400, 460)), {500, 502}, {600}]
    assert_packed(chunks, planted, 1024)


@pytest.mark.usefixtures("planted")
def test_empty_corpus_produces_empty_output(spark, tmp_path):
    path = tmp_path / "documents.parquet"
    pq.write_table(pq.read_table(path).slice(0, 0), path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
