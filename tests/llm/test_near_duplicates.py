from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from kerbline.llm import near_duplicates
from kerbline.llm.minhash import (
    SimilarityConfig,
    fewest_agreements,
    prune_candidate_pairs,
    compute_signatures,
)
from kerbline.llm.near_duplicates import SimilarityJoin
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    id_order,
    generate_random_words,
    substitute_words,
)


def build_corpus() -> list:
    rng = random.Random(9)
    base, sliding, borderline, long = (
        generate_random_words(rng, size) for size in (150, 200, 54, 40_000)
    )
    edit_positions = (rng.sample(range(150), rng.randint(1, 4)) for _ in range(90))
    texts = [
        *(
            substitute_words(base, positions, f"v{n}_")
            for n, positions in enumerate(edit_positions)
        ),
        *([base] * 60),
        [word.upper() + "\n" for word in base],
        *(sliding[start : start + 100] for start in range(0, 100, 8)),
        *(borderline, borderline[:44], borderline[11:]),
        *(long, substitute_words(long, range(0, 40_000, 100))),
        *(base[:60] + generate_random_words(rng, 60) for _ in range(40)),
    ]
    return [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_DOCUMENTS,
        (None, " ".join(borderline)),
    ]


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple((text or "").lower().split())


ROWS = build_corpus()


@pytest.fixture(scope="module")
def links() -> dict[tuple[int, int], float]:
    """Map each near-duplicate pair of row indices to its brute-force Jaccard similarity."""
    tokenized = [tokenize(text) for _, text in ROWS]
    shingles = [
        {words[i : i + 5] for i in range(max(len(words) - 4, 1))} for words in tokenized
    ]
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(range(len(shingles)), 2)
    }
    scores = {
        (a, b): n / (len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


@pytest.fixture(scope="module")
def classes(links) -> list[tuple]:
    components = [{row} for row in range(len(ROWS))]
    for a, b in links:
        merged = components[a] | components[b]
        for row in merged:
            components[row] = merged
    min_ids = [
        min((ROWS[row][0] for row in component), key=id_order)
        for component in components
    ]
    degrees = np.bincount(np.ravel(list(links)), minlength=len(ROWS))
    return [
        (ROWS[n][0], min_ids[n], len(components[n]), degrees[n])
        for n in range(len(ROWS))
    ]


@pytest.fixture(scope="module")
def join(spark) -> SimilarityJoin:
    return SimilarityJoin(create_documents_df(spark, ROWS), block_size=16)


def test_classes_and_link_counts_match_brute_force(join, classes):
    assert_same_rows(join.classes().collect(), classes)


def test_pairs_and_wordings_cover_each_link_once(join, links):
    id_by_tokens = {}
    for doc_id, text in sorted(ROWS, key=lambda row: id_order(row[0])):
        id_by_tokens.setdefault(tokenize(text), doc_id)
    canonical_ids = [id_by_tokens[tokenize(text)] for _, text in ROWS]
    expected = {
        (*sorted((canonical_ids[a], canonical_ids[b])), score)
        for (a, b), score in links.items()
    }
    assert 0.8 in links.values()
    assert_same_rows(
        join.pairs().collect(), [pair for pair in expected if pair[0] != pair[1]]
    )
    assert_same_rows(
        join.wordings().collect(), zip((doc_id for doc_id, _ in ROWS), canonical_ids)
    )


def test_representatives_keeps_one_full_row_per_class(spark, join, classes):
    deduplicated_df = join.representatives()
    assert deduplicated_df.columns == create_documents_df(spark, []).columns
    ids = [row.doc_id for row in deduplicated_df.collect()]
    assert len(ids) == round(sum(1 / size for _, _, size, _ in classes))
    assert set(ids) == {class_id for _, class_id, _, _ in classes}


def test_large_cluster_is_deduplicated_exactly_without_processing_all_tiles(
    spark, classes, monkeypatch
):
    base_text = " ".join(generate_random_words(random.Random(15), 300))
    cluster = [(doc_id, f"{base_text} {doc_id}") for doc_id in range(20_000, 20_300)]
    row_counts = []
    original_by_tile = near_duplicates._by_tile

    def spy_by_tile(df, order: str):
        row_counts.append(df.count())
        return original_by_tile(df, order)

    monkeypatch.setattr(near_duplicates, "_by_tile", spy_by_tile)
    deduplicated_df = SimilarityJoin(
        create_documents_df(spark, [*ROWS, *cluster]), block_size=4
    ).representatives()
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        20_000,
        *(row[1] for row in classes),
    }
    full_tiling_rows = len(cluster) * SimilarityConfig().bands * len(cluster) / 4
    assert len(row_counts) == 4 and sum(row_counts) < full_tiling_rows / 5


def test_empty_input_returns_no_classes(spark):
    assert SimilarityJoin(create_documents_df(spark, [])).classes().isEmpty()


@pytest.mark.parametrize("compared", [32, 96, 160])
def test_agreement_cutoff_is_where_posterior_crosses_tolerance(compared):
    config = SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= config.threshold].sum() / density.sum()

    min_matches = fewest_agreements(compared, config)
    assert posterior(min_matches - 1) < config.tolerance <= posterior(min_matches)


@pytest.mark.parametrize(("shared", "survivors"), [(80, 2_000), (40, 0)])
def test_signature_matches_are_binomial_and_dissimilar_pairs_are_pruned(
    shared, survivors
):
    universes = np.random.default_rng(0).integers(0, 2**64, (2_000, 100), np.uint64)
    size = (100 + shared) // 2
    sets = np.concatenate([universes[:, :size], universes[:, -size:]])
    signatures = compute_signatures(np.arange(4_001) * size, sets.ravel(), 160)
    matches = (signatures[:2_000] == signatures[2_000:]).sum(axis=1)
    jaccard = shared / 100
    assert matches.mean() == pytest.approx(160 * jaccard, rel=0.01)
    assert matches.var() == pytest.approx(160 * jaccard * (1 - jaccard), rel=0.1)
    left, _ = prune_candidate_pairs(
        signatures, np.arange(2_000), np.arange(2_000, 4_000), SimilarityConfig()
    )
    assert len(left) == survivors
