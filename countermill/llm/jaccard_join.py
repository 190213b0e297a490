"""Join documents whose word shingles meet a Jaccard similarity threshold.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Texts that share a MinHash band are
candidate pairs. Signatures are compared incrementally, and a pair is pruned once its posterior
probability of meeting the threshold falls below a tolerance. Remaining pairs are verified exactly.

Candidate pairs are never materialized as rows. Identical texts are deduplicated first, and the rest
are partitioned into size-bounded blocks that co-locate near duplicates. Two blocks that share an
LSH bucket form a *tile*. Each pair belongs to one tile, which emits only a link count and one edge
per text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from countermill.llm.arrays import window_hashes
from countermill.llm.minhash import (
    exact_jaccard,
    prune_pairs,
    hash_shingles,
    compute_signatures,
)
from countermill.llm.tasks import (
    Columns,
    get_passthrough_columns,
    doc_id,
    map_groups,
    map_slices,
    sanitize_text,
)
from countermill.llm.words import split_lowercase_words, utf8_bytes
from countermill.operators.components import connected_components
from countermill.storage import ScratchSpace, materialize

_NODE_DDL = "struct<no_id: boolean, doc_id: long, digest: binary>"


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity threshold, LSH recall parameters and block size limits.

    With the defaults, a pair exactly at the threshold shares no band with probability 6e-5 and is
    pruned with probability about 1e-5. At a similarity of 0.85 both are below 3e-7. A lower
    threshold needs fewer values per band. The block limits never affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    values_per_band: int = 6
    tolerance: float = 1e-6
    block_texts: int = 512
    block_bytes: int = 2 * 1024 * 1024


def cluster_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each row of ``docs``.

    A cluster is a connected component of the similarity graph. Its ``class_id`` is its smallest
    document id, and that document is marked ``kept``. Null ids sort last, and ties are broken by
    text digest. ``n_links`` counts the other rows similar to this one, including identical texts
    and duplicate rows. A text shorter than a shingle forms a single shingle. A text with no words
    matches only identical texts, and null is treated as empty. Other columns are ignored.
    """
    return _assign_clusters(docs, settings).selectExpr(
        "node.doc_id", "first.doc_id AS class_id", "n_links", "node = first AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return one row for each cluster's representative document, with all columns unchanged."""
    representatives = (
        _assign_clusters(docs, settings).filter("node = first").select("node")
    )
    rows = docs.select(_node_key(), F.struct("*").alias("row")).join(
        representatives, "node", "left_semi"
    )
    return rows.dropDuplicates(["node"]).select("row.*")


def find_similar_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each similar pair of distinct texts, keyed by their smallest ids, with ``jaccard``.

    Unlike the clustering output, this grows quadratically with the size of a near-duplicate group.
    """

    def list_pairs(tile: pa.RecordBatch) -> Columns:
        tile = tile.sort_by("node")
        left, right, jaccard = _verify(tile, settings)
        return {
            "a": tile["node"].take(left),
            "b": tile["node"].take(right),
            "jaccard": jaccard,
        }

    with ScratchSpace() as scratch:
        _, distinct_texts = _compute_doc_signatures(docs, settings, scratch)
        tiles = _build_pruned_tiles(docs, distinct_texts, settings, scratch)
        pairs = map_groups(
            tiles, list_pairs, f"a {_NODE_DDL}, b {_NODE_DDL}, jaccard double"
        )
        id_exprs = "least(a, b).doc_id AS doc_id", "greatest(a, b).doc_id AS other_id"
        return materialize(pairs.selectExpr(*id_exprs, "jaccard"))


def _node_key() -> Column:
    """Build the key that identifies a document. A cluster's smallest key is its representative."""
    digest = F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")
    return F.struct(doc_id().isNull().alias("no_id"), doc_id(), digest).alias("node")


def _assign_clusters(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each row's ``node``, its cluster representative (``first``) and ``n_links``."""
    with ScratchSpace() as scratch:
        doc_signatures, distinct_texts = _compute_doc_signatures(
            docs, settings, scratch
        )
        summarise = partial(_summarise_links, settings=settings)
        tiles = _build_pruned_tiles(docs, distinct_texts, settings, scratch)
        edges = scratch.store(
            map_groups(
                tiles, summarise, f"node {_NODE_DDL}, root {_NODE_DDL}, n_links long"
            )
        )
        clusters = (
            distinct_texts.join(
                edges.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .join(
                connected_components(edges.select("node", "root"), scratch),
                "node",
                "left",
            )
            .selectExpr(
                "node.digest",
                "coalesce(component, node) AS first",
                "coalesce(n_links, 0) + n_copies - 1 AS n_links",
            )
        )
        clustered_docs = doc_signatures.select("node", "node.digest").join(
            clusters, "digest"
        )
        return materialize(clustered_docs.drop("digest"))


def _compute_doc_signatures(
    docs: DataFrame, settings: JaccardSettings, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return per-row MinHash signatures, and one row per distinct text with its row count."""

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = hash_shingles(
            split_lowercase_words(batch["text"]), settings.shingle_words
        )
        signatures = compute_signatures(
            shingles, offsets, settings.n_bands * settings.values_per_band
        )
        packed = [
            row.tobytes() if n else None for row, n in zip(signatures, np.diff(offsets))
        ]
        return {**get_passthrough_columns(batch), "signature": packed}

    docs_with_size = docs.select(_node_key(), sanitize_text()).withColumn(
        "n_bytes", F.octet_length("text")
    )
    doc_signatures = scratch.store(
        map_slices(
            docs_with_size,
            compute_batch_signatures,
            f"node {_NODE_DDL}, n_bytes int, signature binary",
        )
    )
    # The 64-bit ``route`` hash only assigns texts to tiles; a collision adds a text but drops none.
    distinct_texts = doc_signatures.groupBy(
        F.xxhash64("node.digest").alias("route"), "node.digest"
    ).agg(
        F.min("node").alias("node"),
        F.count("*").alias("n_copies"),
        F.first("n_bytes").alias("n_bytes"),
        F.first("signature").alias("signature"),
    )
    return doc_signatures, scratch.store(distinct_texts.drop("digest"))


def _build_pruned_tiles(
    docs: DataFrame,
    distinct_texts: DataFrame,
    settings: JaccardSettings,
    scratch: ScratchSpace,
) -> GroupedData:
    """Prune each tile's pairs by signature, then join in the text of the remaining candidates."""
    tile_members = distinct_texts.join(
        _assign_blocks(distinct_texts, settings, scratch), "route"
    ).selectExpr("node", "n_copies", "signature", "block", "explode(visited) AS other")
    tile = F.expr("struct(least(block, other) AS low, greatest(block, other) AS high)")
    candidates = map_groups(
        tile_members.withColumn("tile", tile).groupBy("tile"),
        partial(_prune_tile, settings=settings),
        f"tile struct<low: long, high: long>, node {_NODE_DDL}, n_copies long, partners binary",
    )
    candidates_with_text = candidates.join(
        docs.select(_node_key(), sanitize_text()), "node"
    )
    return candidates_with_text.dropDuplicates(["node", "tile"]).groupBy("tile")


def _assign_blocks(
    distinct_texts: DataFrame, settings: JaccardSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return each candidate text's ``block`` and the blocks it shares a bucket with (``visited``).

    A text's block is a partition of its largest bucket, which holds most of its near duplicates.
    """
    band_bytes = 2 * settings.values_per_band
    bands = (
        distinct_texts.filter(F.isnotnull("signature"))
        .selectExpr("*", f"explode(sequence(0, {settings.n_bands - 1})) AS band")
        .selectExpr(
            "route",
            "n_bytes",
            f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        )
    )
    shared_buckets = bands.groupBy("bucket").count().filter("count > 1")
    bucket_members = scratch.store(bands.join(shared_buckets, "bucket"))
    largest_buckets = bucket_members.groupBy("route").agg(
        F.expr("max(struct(count, bucket)).bucket AS home"),
        F.max("n_bytes").alias("n_bytes"),
        F.collect_set("bucket").alias("buckets"),
    )
    load_factor_sql = f"greatest(count(*) / {settings.block_texts}, sum(n_bytes) / {settings.block_bytes})"
    block_counts = largest_buckets.groupBy("home").agg(
        F.expr(f"ceil({load_factor_sql}) AS n_parts")
    )
    block_assignments = scratch.store(
        largest_buckets.join(block_counts, "home").selectExpr(
            "route",
            "xxhash64(home, pmod(route, n_parts)) AS block",
            "explode(buckets) AS bucket",
        )
    )
    blocks_by_bucket = block_assignments.groupBy("bucket").agg(
        F.collect_set("block").alias("blocks")
    )
    return (
        block_assignments.join(blocks_by_bucket, "bucket")
        .groupBy("route", "block")
        .agg(F.expr("array_distinct(flatten(collect_set(blocks))) AS visited"))
    )


def _prune_tile(tile: pa.RecordBatch, settings: JaccardSettings) -> Columns:
    """Return the texts still paired after pruning, each with a candidate bitmap over that set."""
    tile = tile.sort_by("node")
    packed, _ = utf8_bytes(tile["signature"])
    signatures = packed.view(np.uint16).reshape(len(tile), -1)
    bands = window_hashes(signatures.ravel(), settings.values_per_band)[
        :: settings.values_per_band
    ]
    bands = bands.reshape(len(tile), -1)
    block = tile["block"].to_numpy()
    other_block = tile["other"].to_numpy()
    low_rows = np.flatnonzero(block <= other_block)
    high_rows = np.flatnonzero(block >= other_block)
    shares_band = (bands[low_rows, None, :] == bands[None, high_rows, :]).any(axis=2)
    left, right = np.nonzero(
        np.triu(shares_band, 1) if block[0] == other_block[0] else shares_band
    )
    left, right = prune_pairs(
        signatures,
        low_rows[left],
        high_rows[right],
        settings.threshold,
        settings.tolerance,
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[left, right] = True
    paired_rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    return {
        **{name: tile[name].take(paired_rows) for name in ("tile", "node", "n_copies")},
        "partners": [
            row.tobytes()
            for row in np.packbits(adjacency[paired_rows][:, paired_rows], axis=1)
        ],
    }


def _verify(
    tile: pa.RecordBatch, settings: JaccardSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and exact Jaccard of similar pairs. Expects a tile sorted by node."""
    bitmaps, _ = utf8_bytes(tile["partners"])
    left, right = np.nonzero(np.unpackbits(bitmaps.reshape(len(tile), -1), axis=1))
    shingles = hash_shingles(
        split_lowercase_words(tile["text"]), settings.shingle_words
    )
    similarities = exact_jaccard(*shingles, left, right)
    meets_threshold = similarities >= settings.threshold
    return left[meets_threshold], right[meets_threshold], similarities[meets_threshold]


def _summarise_links(tile: pa.RecordBatch, settings: JaccardSettings) -> Columns:
    """Return each text's count of similar rows and its connected component root within the tile."""
    tile = tile.sort_by("node")
    left, right, _ = _verify(tile, settings)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    np.add.at(n_links, src, tile["n_copies"].to_numpy()[dst])
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return {"node": tile["node"], "root": tile["node"].take(roots), "n_links": n_links}
