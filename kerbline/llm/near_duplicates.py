"""Near-duplicate detection by a self-join on the Jaccard similarity of word shingles.

1. Documents with the same word sequence are deduplicated into one distinct text (the ``wording``
   column), so exact duplicates add no further work.
2. Distinct texts that match on a signature band share an LSH bucket. Large buckets are split into
   blocks, and each pair of blocks is a *tile*, so no task holds more than two blocks of a bucket.
3. Within a tile, candidate pairs are pruned by signature. Each pair is assigned to its first
   matching band, so it is verified only once.
4. Only the remaining candidates are joined to their text, once per tile, for exact verification.

Pairs are materialised as rows only on request; otherwise a tile emits counts and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, struct

from kerbline.llm import minhash
from kerbline.llm.arrays import lengths_to_offsets, segment_ids, iter_range_pairs
from kerbline.llm.batches import (
    Batches,
    Columns,
    flatten_list_array,
    to_list_array,
    map_batches,
    split_text_batches,
    rebatch_by_group,
)
from kerbline.llm.documents import (
    IDENTITY_COLUMNS,
    NULL_ID_SENTINEL,
    select_texts_with_identity,
    select_by_identity,
    stored,
)
from kerbline.llm.minhash import SimilarityConfig
from kerbline.llm.words import all_but_space, tokenize_words
from kerbline.operators.components import connected_components
from kerbline.operators.keys import join_many_to_one, count_rows_by_key

_TILE_KEY = ["bucket", "tile"]
_DISTINCT_TEXT_COLUMNS = ["wording", "copies", *IDENTITY_COLUMNS]
_SKETCH_SCHEMA = """doc_id long, doc_key long, text_hash long,
    digest binary, shingles long, signature binary"""
_CANDIDATE_SCHEMA = """bucket long, tile long, wording long, copies long, doc_key long, text_hash long,
    seat int, others array<int>"""
_SHINGLES_PER_BLOCK = 1_000_000
_NEARBY_BLOCKS = 3
_PAIRS_PER_BATCH = 50_000


class SimilarityJoin:
    """Similarity self-join over a corpus. The constructor eagerly sketches and buckets all texts.

    Words are split on whitespace and compared case-insensitively. A text shorter than a shingle
    matches only the same word sequence; null, empty and blank texts all match each other. Null ids
    sort last. ``block_size`` is the target number of distinct texts per block of a bucket and does
    not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_size: int = 512,
    ) -> None:
        self._docs, self._similarity = docs, similarity
        sketches = map_batches(
            select_texts_with_identity(docs),
            partial(_compute_sketches, similarity=similarity),
            _SKETCH_SCHEMA,
        )
        self._sketches = stored(sketches, "sketches")
        distinct_texts = self._sketches.groupBy("digest").agg(
            expr("min(struct(doc_key, text_hash, shingles, signature)) AS first"),
            expr("count(*) AS copies"),
        )
        select_exprs = (
            "monotonically_increasing_id() AS wording",
            "digest",
            "copies",
            "first.*",
        )
        self._wordings = stored(distinct_texts.selectExpr(*select_exprs), "wordings")
        self._places = stored(
            _assign_bucket_blocks(self._wordings, similarity, block_size), "places"
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each row.

        A class is a connected component of the similarity graph, identified by its lowest id.
        ``n_links`` counts the other similar rows, including exact duplicates and repeated rows.
        """
        links = self._links(_pair_all_blocks(self._places))
        counts = links.groupBy("wording").agg(F.sum("links").alias("links"))
        members = _with_component(self._wordings, links).join(counts, "wording", "left")
        class_stats = members.groupBy("component").agg(
            expr(f"nullif(min(doc_key), {NULL_ID_SENTINEL}) AS class_id"),
            expr("sum(copies) AS class_size"),
        )
        with_class = join_many_to_one(members, class_stats, ["component"])
        return join_many_to_one(
            self._sketches.select("doc_id", "digest"), with_class, ["digest"]
        ).select(
            "doc_id",
            "class_id",
            "class_size",
            expr("coalesce(links, 0) + copies - 1 AS n_links"),
        )

    def representatives(self) -> DataFrame:
        """Return the row with the lowest id in each class, with all its columns.

        Finding components does not require every link. Each block is first compared only with its
        neighbours. In buckets too large for that to cover, texts still outside the largest
        component are then compared with all the others. A large cluster of near duplicates
        therefore takes linear rather than quadratic work.
        """
        neighbour_range = f"greatest(own - {_NEARBY_BLOCKS}, 0), least(own + {_NEARBY_BLOCKS}, blocks - 1)"
        links = self._links(
            self._places.withColumn("meets", expr(f"sequence({neighbour_range})"))
        )
        large_buckets = self._places.filter(col("blocks") > _NEARBY_BLOCKS + 1)
        if not large_buckets.isEmpty():
            reassigned = _pair_outside_largest_component(
                stored(_with_component(large_buckets, links), "crowds")
            )
            links = links.union(self._links(reassigned))
        members = _with_component(self._wordings, links)
        min_keys = members.groupBy("component").agg(
            F.min(struct(IDENTITY_COLUMNS)).alias("first")
        )
        return select_by_identity(self._docs, min_keys.select("first.*"))

    def pairs(self) -> DataFrame:
        """Return ``doc_id_a``, ``doc_id_b`` and ``jaccard`` for each similar pair of distinct texts.

        Each text is identified by its lowest id, as in ``wordings``, and the lower id comes first.
        """
        list_links = partial(_list_links, similarity=self._similarity)
        tiles = self._tiles(_pair_all_blocks(self._places))
        return map_batches(
            tiles, list_links, "a long, b long, jaccard double"
        ).selectExpr(
            f"nullif(least(a, b), {NULL_ID_SENTINEL}) AS doc_id_a",
            f"nullif(greatest(a, b), {NULL_ID_SENTINEL}) AS doc_id_b",
            "jaccard",
        )

    def wordings(self) -> DataFrame:
        """Map each row's ``doc_id`` to ``wording_id``, the lowest id with the same word sequence."""
        canonical_ids = self._wordings.selectExpr(
            "digest", f"nullif(doc_key, {NULL_ID_SENTINEL}) AS wording_id"
        )
        return join_many_to_one(self._sketches, canonical_ids, ["digest"]).select(
            "doc_id", "wording_id"
        )

    def _links(self, places: DataFrame) -> DataFrame:
        """Return each linked text's ``links`` count and component ``root`` within each tile."""
        summarise = partial(_summarise_links, similarity=self._similarity)
        schema = "wording long, root long, links long"
        return stored(map_batches(self._tiles(places), summarise, schema), "links")

    def _tiles(self, places: DataFrame) -> DataFrame:
        """Return the candidates left after pruning, joined to their texts and sorted by tile.

        Each block assignment in ``places`` is exploded into one tile per block in ``meets``.
        ``side`` is -1 or 1 in a two-block tile and 0 in a single-block tile.
        """
        tiled = (
            places.select("wording", "bucket", "own", "meets")
            .join(self._wordings, "wording")
            .withColumn("other", explode("meets"))
            .selectExpr(
                "bucket",
                "shiftleft(least(own, other), 32) + greatest(own, other) AS tile",
                "int(signum(own - other)) AS side",
                "signature",
                *_DISTINCT_TEXT_COLUMNS,
            )
        )
        prune = partial(_prune_candidates, similarity=self._similarity)
        candidates = stored(
            map_batches(_by_tile(tiled, "side"), prune, _CANDIDATE_SCHEMA), "candidates"
        )
        texts = (
            select_texts_with_identity(self._docs)
            .select(*IDENTITY_COLUMNS, "text")
            .dropDuplicates(IDENTITY_COLUMNS)
        )
        return _by_tile(candidates.join(texts, IDENTITY_COLUMNS), "seat")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each ``SimilarityJoin`` class."""
    return SimilarityJoin(docs, similarity).representatives()


def _assign_bucket_blocks(
    distinct_texts: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Assign each text to a block (``own``, out of ``blocks``) in each non-singleton LSH bucket."""
    bands = similarity.bands
    band_bytes = similarity.band_values * minhash.SIGNATURE_DTYPE.itemsize
    band_hash = f"xxhash64(substr(signature, band * {band_bytes} + 1, {band_bytes}))"
    # Encode the band in the bucket id so it can be recovered as bucket % bands.
    bucket = f"{band_hash} div {2 * bands} * {bands} + band"
    buckets = (
        f"explode(transform(sequence(0, {bands - 1}), band -> {bucket})) AS bucket"
    )
    banded = distinct_texts.selectExpr("wording", "shingles", buckets)
    blocks_needed = (
        f"greatest(count(*) / {block_size}, sum(shingles) / {_SHINGLES_PER_BLOCK})"
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(expr("count(*) AS size"), expr(f"ceil({blocks_needed}) AS blocks"))
        .filter("size > 1")
    )
    return join_many_to_one(banded, shared_buckets, ["bucket"]).selectExpr(
        "wording", "bucket", "blocks", "pmod(xxhash64(wording, bucket), blocks) AS own"
    )


def _pair_all_blocks(places: DataFrame) -> DataFrame:
    return places.withColumn("meets", expr("sequence(0, blocks - 1)"))


def _pair_outside_largest_component(places: DataFrame) -> DataFrame:
    """Reassign texts outside their bucket's largest component to separate leading blocks.

    The remaining blocks are paired only with these, since their texts are already connected.
    """
    bucket_stats = (
        count_rows_by_key(places, ["bucket", "component"])
        .groupBy("bucket")
        .agg(
            expr("max(struct(row_count, component)).component AS largest"),
            expr("1 - max(row_count) / sum(row_count) AS stray_share"),
        )
        .filter("stray_share > 0")
    )
    return (
        join_many_to_one(places, bucket_stats, ["bucket"])
        .selectExpr(
            "*", "ceil(blocks * stray_share) AS front", "component <> largest AS strays"
        )
        .selectExpr(
            "wording",
            "bucket",
            "if(strays, pmod(xxhash64(wording), front), front + own) AS own",
            "sequence(0, front - 1 + if(strays, blocks, 0)) AS meets",
        )
    )


def _with_component(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add each text's connected ``component`` in the graph defined by ``links``."""
    edges = (
        links.filter("wording <> root")
        .selectExpr("wording AS a", "root AS b")
        .distinct()
    )
    components = connected_components(edges).withColumnRenamed("vertex", "wording")
    joined = rows.join(components, "wording", "left")
    return joined.withColumn("component", coalesce("component", "wording"))


def _by_tile(rows: DataFrame, order: str) -> DataFrame:
    """Repartition by tile and sort each tile by ``order``.

    Tiles are compute-heavy for their size, so an explicit partition count prevents AQE coalescing.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, order
    )


def _compute_sketches(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    for rows in split_text_batches(batches):
        words = tokenize_words(rows["text"], all_but_space)
        offsets, hashes = minhash.hash_shingles(words, similarity.shingle_words)
        signatures = minhash.compute_signatures(offsets, hashes, similarity.values)
        word_sequences = np.split(words.hashes, words.offsets[1:-1])
        yield {name: rows[name] for name in ("doc_id", *IDENTITY_COLUMNS)} | {
            "digest": [
                blake2b(sequence, digest_size=16).digest()
                for sequence in word_sequences
            ],
            "shingles": np.diff(offsets),
            "signature": [row.tobytes() for row in signatures],
        }


def _prune_candidates(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Yield the rows that still belong to a candidate pair after pruning.

    ``seat`` is the row's index in its tile; ``others`` indexes the later rows it is paired with.
    """
    for rows, tile_offsets in rebatch_by_group(batches, _TILE_KEY):
        signatures = np.frombuffer(
            b"".join(rows["signature"].to_pylist()), minhash.SIGNATURE_DTYPE
        )
        signatures = signatures.reshape(len(rows), -1)
        band = rows["bucket"].to_numpy() % similarity.bands
        side = rows["side"].to_numpy()
        row_index = np.arange(len(rows))
        tile = segment_ids(tile_offsets)
        index_in_tile = row_index - tile_offsets[tile]
        tile_end = tile_offsets[tile + 1]
        right_block_start = (
            tile_end - np.bincount(tile, side > 0).astype(np.int64)[tile]
        )
        first_candidate = np.select(
            [side == 0, side < 0], [row_index + 1, right_block_start], tile_end
        )

        counts, is_candidate, right_indices = (
            np.zeros(len(rows), np.int64),
            np.zeros(len(rows), bool),
            [],
        )
        for pairs in iter_range_pairs(
            first_candidate, tile_end - first_candidate, _PAIRS_PER_BATCH
        ):
            left, right = minhash.prune_candidate_pairs(signatures, *pairs, similarity)
            is_first_band = (
                minhash.first_shared_band(signatures, left, right, similarity)
                == band[left]
            )
            counts += np.bincount(left[is_first_band], minlength=len(rows))
            is_candidate[right[is_first_band]] = True
            right_indices.append(index_in_tile[right[is_first_band]].astype(np.int32))
        is_candidate |= counts > 0
        yield {
            name: rows[name].filter(is_candidate)
            for name in _TILE_KEY + _DISTINCT_TEXT_COLUMNS
        } | {
            "seat": index_in_tile[is_candidate],
            "others": to_list_array(
                lengths_to_offsets(counts[is_candidate]), np.concatenate(right_indices)
            ),
        }


def _verify_candidates(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of whole tiles with each similar pair's row indices and exact Jaccard score."""
    for rows, tile_offsets in rebatch_by_group(batches, _TILE_KEY):
        shingle_sets = []
        for chunk in split_text_batches([rows]):
            words = tokenize_words(chunk["text"], all_but_space)
            offsets, hashes = minhash.hash_shingles(words, similarity.shingle_words)
            shingle_sets += map(np.unique, np.split(hashes, offsets[1:-1]))
        offsets, indices_in_tile = flatten_list_array(rows["others"])
        left = segment_ids(offsets)
        tile_prefix = segment_ids(tile_offsets) << 32
        right = np.searchsorted(
            tile_prefix + rows["seat"].to_numpy(), tile_prefix[left] + indices_in_tile
        )
        scores = np.zeros(len(left))
        for row in np.flatnonzero(np.diff(offsets)):
            pair_slice = slice(offsets[row], offsets[row + 1])
            scores[pair_slice] = minhash.jaccard(
                shingle_sets[row], [shingle_sets[other] for other in right[pair_slice]]
            )
        is_similar = scores >= similarity.threshold
        yield rows, left[is_similar], right[is_similar], scores[is_similar]


def _list_links(batches: Batches, similarity: SimilarityConfig) -> Iterator[Columns]:
    for rows, left, right, scores in _verify_candidates(batches, similarity):
        yield {
            "a": rows["doc_key"].take(left),
            "b": rows["doc_key"].take(right),
            "jaccard": scores,
        }


def _summarise_links(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Yield each linked row's count of similar documents and its component root within the tile."""
    for rows, left, right, _ in _verify_candidates(batches, similarity):
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        link_counts = np.bincount(
            src, rows["copies"].to_numpy()[dst], len(rows)
        ).astype(np.int64)
        root = np.arange(len(rows))
        while (root[left] != root[right]).any():
            np.minimum.at(root, src, root[dst])
            root = root[root]
        is_linked = link_counts > 0
        text_ids = rows["wording"].to_numpy()
        yield {
            "wording": text_ids[is_linked],
            "root": text_ids[root[is_linked]],
            "links": link_counts[is_linked],
        }
