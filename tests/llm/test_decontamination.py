import random
import re

import pytest

from tests.comparing import to_multiset, final_plan, records, to_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_words,
    random_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tripsieve.llm import decontamination, queries
from tripsieve.llm.decontamination import (
    SpacedSeeds,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)

ITEM_SCHEMA = "item_id long, text string"


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_overlaps(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    overlaps = []
    for doc_id, doc in ((n, tokens(text)) for n, text in docs):
        for item_id, item in ((n, tokens(text)) for n, text in items):
            for offset in range(-len(item), len(doc)):
                matches = {
                    p: doc[p] == item[p - offset]
                    for p in range(max(0, offset), min(len(doc), len(item) + offset))
                }
                starts = [
                    p
                    for p in matches
                    if p + 12 in matches
                    and sum(matches[p + n] for n in range(13)) >= 11
                ]
                if starts:
                    span = range(starts[0], starts[-1] + 13)
                    overlaps.append(
                        (
                            doc_id,
                            item_id,
                            span[0],
                            span[0] - offset,
                            len(span),
                            sum(map(matches.get, span)),
                        )
                    )
                elif sum(matches.values()) == len(item) >= 8:
                    overlaps.append((doc_id, item_id, offset, 0, len(item), len(item)))
    return sorted(overlaps)


def test_overlaps_match_brute_force(spark):
    rng = random.Random(8)
    items = [
        *enumerate(
            [
                *(random_text(rng, size) for size in (12, 13, 20, 45)),
                "la " * 15,
                None,
                "",
            ]
        )
    ]
    texts = [*EDGE_CASE_TEXTS, "la " * 20]
    for _ in range(120):
        passage = tokens(items[rng.randrange(4)][1])[rng.choice([0, 0, 3]) :]
        mutated = ["other" if rng.random() < 0.15 else word for word in passage]
        words = (
            random_words(rng, rng.choice([0, 1, 30]))
            + mutated
            + random_words(rng, rng.choice([0, 9]))
        )
        texts.append(rng.choice([" ", ",\n"]).join(words).title())
    docs = list(enumerate(texts))
    overlaps = find_overlaps(
        table(spark, docs + docs[-5:]), table(spark, items + items[:2], ITEM_SCHEMA)
    )
    actual = sorted(to_tuples(overlaps.select("row_key.doc_id", *overlaps.columns[1:])))
    assert actual == brute_force_overlaps(docs, items) and len(actual) > 50
    assert not re.search("Python|Pandas|Arrow", final_plan(overlaps))


def test_short_items_require_full_exact_match(spark):
    rng = random.Random(10)
    items = {size: random_words(rng, size) for size in range(6, 13)}
    docs = []
    for size, words in items.items():
        variants = (
            words,
            ["so", *words, "it", "is"],
            words[1:],
            words[:-1],
            [*words[:-1], "other"],
        )
        docs += [
            (10 * size + n, " ".join(variant)) for n, variant in enumerate(variants)
        ]
    benchmark = table(
        spark, [(size, " ".join(words)) for size, words in items.items()], ITEM_SCHEMA
    )
    overlaps = find_overlaps(table(spark, docs), benchmark)
    expected = [
        (10 * size + start, size, start, 0, size, size)
        for size in range(8, 13)
        for start in (0, 1)
    ]
    assert (
        sorted(to_tuples(overlaps.select("row_key.doc_id", *overlaps.columns[1:])))
        == expected
    )


def test_rejects_seed_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss an item"):
        SpacedSeeds(shortest_item=6)
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))
    assert SpacedSeeds(masks=("1" * 8,), window=8, substitutions=0).window == 8


@pytest.mark.usefixtures("no_broadcasts")
def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    rng = random.Random(9)
    item = random_text(rng, 20)
    clean = [(1, "same id"), (None, "no id"), (2, None), (2, None)]
    contaminated = [
        (1, item),
        (None, item),
        (3, f"{random_text(rng, 30_000)} {item}"),
        (4, item),
        (4, item),
    ]
    columns = ("row_key", "tokens", "seed", "position", "item_id", "matches")
    docs = with_conflicting_columns(table(spark, clean + contaminated), *columns)
    benchmark = table(spark, [(None, item)], ITEM_SCHEMA)
    filtered_df = drop_contaminated(docs, benchmark)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        table(spark, clean)
    )
    expected = [(n, False, 0, 0) for n, _ in clean] + [
        (n, True, 1, 20) for n, _ in contaminated
    ]
    assert sorted(to_tuples(contamination_report(docs, benchmark)), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_skewed_item_uses_salted_joins_when_benchmark_is_not_broadcast(
    spark, monkeypatch
):
    item = random_text(random.Random(11), 20)
    captured_dfs = {}
    original_sized = decontamination.sized
    monkeypatch.setattr(
        decontamination,
        "sized",
        lambda df, label: original_sized(captured_dfs.setdefault(label, df), label),
    )
    overlaps = find_overlaps(
        table(spark, [(n, f"{n} {item}") for n in range(300)]),
        table(spark, [(7, item)], ITEM_SCHEMA),
    )
    assert sorted(
        to_tuples(overlaps.select("row_key.doc_id", "item_id", "matches"))
    ) == [(n, 7, 20) for n in range(300)]
    plan = final_plan(captured_dfs["suspects"]) + final_plan(overlaps)
    assert all(
        re.search(rf"Join \[{key}#\w+, _salt#", plan) for key in ("seed", "item")
    )


def test_empty_inputs_produce_no_overlaps(spark):
    assert to_tuples(
        drop_contaminated(table(spark, [(1, "a " * 20)]), table(spark, [], ITEM_SCHEMA))
    ) == [(1, "a " * 20)]
    assert (
        to_tuples(
            contamination_report(
                table(spark, []), table(spark, [(1, "a " * 20)], ITEM_SCHEMA)
            )
        )
        == []
    )


def test_query_flags_documents_overlapping_benchmark(spark, medium_dir):
    def extract_ngrams(text: str, size: int) -> set[tuple]:
        words = tokens(text)
        return set(zip(*(words[n:] for n in range(size))))

    def find_overlapping_ids(size: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(text, size)
                for (text,) in read_rows(medium_dir, "benchmark", "text")
            )
        )
        return {
            n
            for n, text in read_rows(medium_dir, "documents", "doc_id", "text")
            if extract_ngrams(text, size) & benchmark_ngrams
        }

    report = records(queries.benchmark_contamination(spark, medium_dir))
    assert len(report) == len(read_rows(medium_dir, "documents", "doc_id"))
    assert (
        set()
        < find_overlapping_ids(13)
        <= {row["doc_id"] for row in report if row["contaminated"]}
        <= find_overlapping_ids(4)
    )
