from __future__ import annotations

import random
import re

import pytest

from kerbline.llm.repeated_passages import MinSpanLength, remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    id_order,
    generate_random_words,
)


def brute_force_repeated_passages(rows, length: MinSpanLength) -> list[tuple]:
    """Deduplicate passages by comparing each span of sentences with all earlier spans."""
    first_doc_by_span, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        text = text or ""
        sentences = re.findall(r"\S.*?(?:(?<=[.!?…])\s+|\n\s*|\Z)", text)
        words = [tuple(sentence.lower().split()) for sentence in sentences]
        seen, removed = set(), set()
        for start in range(len(words)):
            for stop in range(start + 1, len(words) + 1):
                span = tuple(words[start:stop])
                num_words = sum(map(len, span))
                if num_words < (
                    length.words
                    if len(span) >= length.sentences
                    else length.words_if_fewer
                ):
                    continue
                if span in seen or first_doc_by_span.setdefault(span, doc_id) != doc_id:
                    removed.update(range(start, stop))
                seen.add(span)
        cleaned = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )
        cleaned = text[: len(text) - len(text.lstrip())] + cleaned
        results.append(
            (doc_id, cleaned, len(sentences), len(removed), len(text) - len(cleaned))
        )
    return results


def generate_sentence(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_random_words(rng, num_words)).capitalize() + "."


def test_matches_brute_force_on_repetitive_texts(spark):
    rng = random.Random(2)
    length = MinSpanLength(sentences=3, words=8, words_if_fewer=12)
    sentence_pool = [
        generate_sentence(rng, size) for size in (1, 1, 2, 3, 4, 5, 7, 13)
    ] + ["Déjà 😀 vu!"]

    def generate_text() -> str:
        sentences = rng.choices(sentence_pool, k=rng.randint(1, 12))
        return "".join(
            sentence + rng.choice([" ", "\n", "  "]) for sentence in sentences
        )

    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, generate_text()) for doc_id in [*range(120), 5, 5, None]),
    ]
    result_df = remove_repeated_passages(create_documents_df(spark, rows), length).drop(
        "removed"
    )
    assert_same_rows(result_df.collect(), brute_force_repeated_passages(rows, length))


def test_keeps_repeated_passage_only_in_first_document(spark):
    rng = random.Random(3)
    passage = " ".join(generate_sentence(rng, size) for size in (2, 31, 15, 3))
    contexts = {
        doc_id: (generate_sentence(rng, 9), generate_sentence(rng, 9))
        for doc_id in range(300)
    }
    rows = [
        (doc_id, f"{prefix}\n{passage} {suffix}")
        for doc_id, (prefix, suffix) in contexts.items()
    ]
    unchanged = {
        500: " ".join(generate_sentence(rng, 8) for _ in range(9_000)),
        501: "Yes. No. " * 3,
    }
    cleaned = remove_repeated_passages(
        create_documents_df(spark, [*rows, *unchanged.items()])
    ).collect()

    expected = {
        doc_id: f"{prefix}\n{suffix}" for doc_id, (prefix, suffix) in contexts.items()
    }
    assert {row.doc_id: row.text for row in cleaned} == expected | dict(
        rows[:1]
    ) | unchanged
    ((start, end),) = next(row.removed for row in cleaned if row.doc_id == 7)
    assert rows[7][1][start:end] == f"{passage} "


@pytest.mark.parametrize("sentence_words", [27, 1_000])
def test_removes_passages_not_aligned_to_sentence_boundaries(spark, sentence_words):
    rng = random.Random(4)
    length = MinSpanLength()
    rows = []
    duplicates = {}
    for original_id, size in enumerate([50] * 60 + [51, 75, 400]):
        words = enumerate(generate_random_words(rng, size), 1)
        passage = " ".join(word + "." * (i % sentence_words == 0) for i, word in words)
        for doc_id in (original_id, original_id + 100):
            prefix, suffix = (
                " ".join(generate_random_words(rng, rng.randrange(30)))
                for _ in range(2)
            )
            rows.append((doc_id, f"{prefix} {passage} {suffix}"))
        duplicates[original_id + 100] = passage

    max_remaining_words = 2 * (
        length.passage_words - length.window_words + length.fragment_words - 1
    )
    for row in remove_repeated_passages(create_documents_df(spark, rows)).collect():
        text = dict(rows)[row.doc_id]
        if row.doc_id in duplicates:
            ((start, end),), passage = row.removed, duplicates[row.doc_id]
            assert row.text == text[:start] + text[end:]
            assert text[start:end].strip() in passage
            assert (
                len(passage.split()) - len(text[start:end].split())
                <= max_remaining_words
            )
        else:
            assert row.text == text


def test_preserves_short_quotation_and_shared_sentence_prefix(spark):
    rng = random.Random(5)
    quotation = " ".join(generate_random_words(rng, 34))
    rows = []
    expected = {}
    for original_id in range(40):
        passage = " ".join(generate_sentence(rng, 20) for _ in range(3))
        for doc_id in (original_id, original_id + 100):
            unique_sentence = f"And so it was that {doc_id} {quotation} {doc_id} times."
            rows.append((doc_id, f"{passage} {unique_sentence}"))
            expected[doc_id] = (
                unique_sentence
                if doc_id > original_id
                else f"{passage} {unique_sentence}"
            )
    cleaned = remove_repeated_passages(create_documents_df(spark, rows)).collect()
    assert {row.doc_id: row.text for row in cleaned} == expected


def test_preserves_short_fragment_of_partially_removed_sentence(spark):
    rng, rows = random.Random(6), []
    for original_id in range(40):
        first, second = generate_sentence(rng, 60), " ".join(
            generate_random_words(rng, 60)
        )
        rows += [
            (n, f"{first} And so it was that {n} {second}")
            for n in (original_id, original_id + 100)
        ]
    for row in (
        remove_repeated_passages(create_documents_df(spark, rows))
        .filter("doc_id >= 100")
        .collect()
    ):
        assert row.text.startswith(f"And so it was that {row.doc_id} ")
        assert (len(row.removed), row.sentences, row.removed_sentences) == (2, 2, 1)


def test_rejects_window_longer_than_passage():
    with pytest.raises(ValueError, match="fit into a passage"):
        MinSpanLength(passage_words=30)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()
