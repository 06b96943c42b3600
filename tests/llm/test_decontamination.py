from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from kerbline.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_benchmark_passages,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_random_words,
    substitute_words,
)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)


def matched_words(text: list[str], item: list[str]) -> int:
    """Count matched words by comparing every sliding window of the text with those of the item."""
    window_size, max_substitutions = (13, 2) if len(item) >= 13 else (len(item), 0)
    matched_positions = set()
    for text_start in range(len(text) - window_size + 1):
        for item_start in range(len(item) - window_size + 1):
            matches = [
                text_start + n
                for n in range(window_size)
                if text[text_start + n] == item[item_start + n]
            ]
            if len(matches) >= max(window_size - max_substitutions, 8):
                matched_positions.update(matches)
    return len(matched_positions)


def test_matches_brute_force_with_chunked_benchmark(spark):
    rng = random.Random(10)
    items = [rng.choices(["tic", "tac"], k=size) for size in (7, 8, 12, 13, 20, 30)]
    texts = [rng.choices(["tic", "tac"], k=rng.randint(5, 50)) for _ in range(150)]
    docs_df = create_documents_df(
        spark, [*enumerate(map(" ".join, texts)), *EDGE_CASE_DOCUMENTS]
    )
    benchmark_rows = [*enumerate(map(" ".join, items))] * 2 + [(8, None), (9, "")]
    actual = Counter()
    for row in find_benchmark_passages(
        docs_df, create_benchmark_df(spark, benchmark_rows), part_chars=150
    ).collect():
        actual[row.doc_id, row.item_id] += row.matched_words
    expected = {
        (doc_id, item_id): matched_words(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    assert actual and actual == Counter(expected)


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    item = generate_random_words(random.Random(11), 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (n, " ".join(substitute_words(item, positions)))
        for n, positions in enumerate(substitutions)
    ]
    # A clean document is retained even if it shares its id with a contaminated one.
    clean_rows = [*rows[78:], *EDGE_CASE_DOCUMENTS, (0, "something else")]
    docs_df = create_documents_df(
        spark, [*rows[:78], (None, " ".join(item)), *clean_rows]
    )
    decontaminated_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, [(None, " ".join(item))])
    )
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text").collect(), clean_rows)


def test_locates_reformatted_passage_at_end_of_long_text(spark):
    rng = random.Random(12)
    item = generate_random_words(rng, 40)
    prefix = "😀 " + " ".join(generate_random_words(rng, 60_000)) + ": "
    passage = ", ".join(item[10:30]).upper()
    docs_df = create_documents_df(spark, [(1, f"{prefix}{passage}!")])
    passages_df = find_benchmark_passages(
        docs_df, create_benchmark_df(spark, [(5, " ".join(item))])
    )
    assert passages_df.collect() == [(1, 5, len(prefix), len(prefix + passage), 20)]


def test_empty_inputs_return_no_passages(spark):
    assert find_benchmark_passages(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), create_benchmark_df(spark, [])
    ).isEmpty()
    assert find_benchmark_passages(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapConfig(masks=("1111111",))
