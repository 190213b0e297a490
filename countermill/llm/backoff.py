"""Score documents with a distributed stupid-backoff n-gram model (Brants et al., 2007).

The model is a Spark table of n-gram counts, sharded by 64-bit n-gram hash. It is never broadcast
or collected. Documents are exploded into n-grams and joined to the table shard by shard, then the
per-word log scores are summed for each document.

Two optimizations limit shuffle size. N-grams are deduplicated within each *block* of documents and
packed into one row per block and shard, so even the most frequent word costs one entry per block.
Shards are processed in sequential *waves*, each releasing its shuffle files before the next starts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.llm.arrays import (
    factorize_pairs,
    lengths_to_offsets,
    offsets_to_row_indices,
    window_hashes,
    window_starts,
)
from countermill.llm.tasks import (
    Columns,
    doc_id,
    map_cogroups,
    map_groups,
    map_slices,
    sanitize_text,
)
from countermill.llm.words import hash_strings, split_lowercase_words
from countermill.storage import ScratchSpace, materialize

_MIN_SHARDS_PER_WAVE = 16


@dataclass(frozen=True)
class BackoffSettings:
    """Model ``order`` and backoff ``factor``, plus sizing options that do not affect results."""

    order: int = 3
    factor: float = 0.4
    block_bytes: int = 4 * 1024 * 1024
    words_per_shard: int = 500_000
    n_waves: int = 3


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts (``shard``, ``ngram``, ``n``) of all orders for a corpus of ``n_words``."""

    table: DataFrame
    n_words: int
    n_shards: int
    settings: BackoffSettings


def count_ngrams(
    docs: DataFrame, settings: BackoffSettings = BackoffSettings()
) -> NgramCounts:
    """Count lowercase word n-grams across all rows. N-grams never cross document boundaries."""
    with ScratchSpace() as scratch:
        return _count_block_ngrams(
            scratch.store(_build_blocks(docs, settings)), settings, min_count=1
        )


def score_documents(docs: DataFrame, counts: NgramCounts) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unknown`` and the scores for each row of ``docs``.

    A word's score is the count of its longest known n-gram divided by that n-gram's context count,
    multiplied by ``factor`` for each context word dropped. Out-of-vocabulary words back off once
    more, to ``1 / (corpus word count + 1)``. ``log10_score`` is the sum of the per-word log scores,
    and ``perplexity`` is ``10 ** (-log10_score / n_words)``. Text with no words, including null or
    empty text, has a log score of 0 and null perplexity. Null ids and duplicate rows are scored
    normally; other columns are ignored.
    """
    with ScratchSpace() as scratch:
        blocks = scratch.store(_build_blocks(docs, counts.settings))
        return _score_blocks(blocks, counts, scratch, leave_out=False)


def score_leave_one_out(
    docs: DataFrame, settings: BackoffSettings = BackoffSettings()
) -> DataFrame:
    """Score each row as in ``score_documents``, using n-gram counts from all other rows.

    Including a document's own n-grams would make every document look fluent. N-grams that occur
    once have a leave-one-out count of 0 in their only document, so they are pruned from the table.
    """
    with ScratchSpace() as scratch:
        blocks = scratch.store(_build_blocks(docs, settings))
        return _score_blocks(
            blocks,
            _count_block_ngrams(blocks, settings, min_count=2),
            scratch,
            leave_out=True,
        )


def _build_blocks(docs: DataFrame, settings: BackoffSettings) -> DataFrame:
    """Pack documents into one row per block, with dictionary-encoded words."""

    def encode_block(batch: pa.RecordBatch) -> Columns:
        words = split_lowercase_words(batch["text"])
        return {
            "doc_ids": [batch["doc_id"].to_pylist()],
            "n_words": [len(words.ids)],
            "lengths": [_compress_ints(words.counts)],
            "vocabulary": [_compress_ints(hash_strings(words.vocabulary))],
            "words": [_compress_ints(words.ids)],
        }

    schema = "doc_ids array<long>, n_words long, lengths binary, vocabulary binary, words binary"
    texts_df = docs.select(doc_id(), sanitize_text())
    blocks = map_slices(texts_df, encode_block, schema, slice_size=settings.block_bytes)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _count_block_ngrams(
    blocks: DataFrame, settings: BackoffSettings, min_count: int
) -> NgramCounts:
    def aggregate_shard_counts(pieces: pa.RecordBatch) -> Columns:
        ngrams = _decompress_column(pieces["ngrams"])
        counts = _decompress_column(pieces["counts"])
        sort_indices = np.argsort(ngrams, kind="stable")
        ngrams = ngrams[sort_indices]
        group_starts = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1]))
        totals = np.add.reduceat(counts[sort_indices].astype(np.int64), group_starts)
        meets_min_count = totals >= min_count
        return {
            "shard": pa.repeat(pieces["shard"][0], meets_min_count.sum()),
            "ngram": ngrams[group_starts[meets_min_count]].astype(np.int64),
            "n": totals[meets_min_count],
        }

    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    shards_per_wave = math.ceil(n_words / settings.words_per_shard / settings.n_waves)
    n_shards = settings.n_waves * max(shards_per_wave, _MIN_SHARDS_PER_WAVE)
    count_dfs = [
        materialize(
            map_groups(
                ngrams_df.groupBy("shard"),
                aggregate_shard_counts,
                "shard long, ngram long, n long",
            )
        )
        for _, ngrams_df in _iter_shard_waves(blocks, n_shards, settings)
    ]
    return NgramCounts(reduce(DataFrame.union, count_dfs), n_words, n_shards, settings)


def _score_blocks(
    blocks: DataFrame, counts: NgramCounts, scratch: ScratchSpace, leave_out: bool
) -> DataFrame:
    block_count_dfs = [
        scratch.store(
            map_cogroups(
                ngrams_df.drop("counts").groupBy("shard"),
                counts.table.filter(
                    F.col("shard").between(shards[0], shards[-1])
                ).groupBy("shard"),
                _lookup_counts,
                "block long, shard long, counts binary",
            )
        )
        for shards, ngrams_df in _iter_shard_waves(
            blocks, counts.n_shards, counts.settings
        )
    ]
    scores_df = map_cogroups(
        blocks.groupBy("block"),
        reduce(DataFrame.union, block_count_dfs).groupBy("block"),
        partial(
            _sum_scores,
            n_words=counts.n_words,
            settings=counts.settings,
            leave_out=leave_out,
        ),
        "doc_id long, n_words long, n_unknown long, log10_score double",
    )
    perplexity = F.expr("pow(10, try_divide(-log10_score, n_words))")
    return materialize(scores_df.withColumn("perplexity", perplexity))


def _iter_shard_waves(
    blocks: DataFrame, n_shards: int, settings: BackoffSettings
) -> Iterator[tuple[range, DataFrame]]:
    """Yield each wave's shard range and its sorted, distinct n-grams per block and shard."""
    shards_per_wave = n_shards // settings.n_waves
    for first_shard in range(0, n_shards, shards_per_wave):
        shards = range(first_shard, first_shard + shards_per_wave)
        split_batch = partial(
            _split_by_shard, shards=shards, n_shards=n_shards, order=settings.order
        )
        schema = "block long, shard long, ngrams binary, counts binary"
        yield shards, map_slices(
            blocks.drop("doc_ids"), split_batch, schema, sized_by="words"
        )


def _extract_ngrams(
    block: dict, order: int
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return a block's n-gram hashes of all orders, their end positions and document offsets."""
    hashes = _decompress_ints(block["vocabulary"])[_decompress_ints(block["words"])]
    offsets = lengths_to_offsets(_decompress_ints(block["lengths"]))
    starts = {n: window_starts(offsets, n) for n in range(1, order + 1)}
    ngrams = np.concatenate([window_hashes(hashes, n)[starts[n]] for n in starts])
    return ngrams, [starts[n] + n - 1 for n in starts], offsets


def _split_by_shard(
    batch: pa.RecordBatch, shards: range, n_shards: int, order: int
) -> Columns:
    """Range-partition each block's distinct n-grams and their counts into the given shards.

    Shards are equal-width hash ranges, so each is a contiguous slice of the sorted n-grams.
    """
    shard_width = 2**64 // n_shards + 1
    columns = {"block": [], "shard": [], "ngrams": [], "counts": []}
    for block in batch.to_pylist():
        ngrams, _, _ = _extract_ngrams(block, order)
        ngrams = ngrams[
            (ngrams >= shards.start * shard_width)
            & (ngrams < shards.stop * shard_width)
        ]
        ngrams, counts = np.unique(ngrams, return_counts=True)
        shard_runs = np.unique(
            ngrams // np.uint64(shard_width), return_index=True, return_counts=True
        )
        for shard, start, size in zip(*(column.tolist() for column in shard_runs)):
            columns["block"].append(block["block"])
            columns["shard"].append(shard)
            columns["ngrams"].append(_compress_ints(ngrams[start : start + size]))
            columns["counts"].append(_compress_ints(counts[start : start + size]))
    return columns


def _lookup_counts(pieces: pa.RecordBatch, table: pa.RecordBatch) -> Columns:
    """Left-join one shard's n-grams to the model counts, using 0 for unmatched n-grams."""
    model_ngrams = table["ngram"].to_numpy().view(np.uint64)
    sort_indices = np.argsort(model_ngrams, kind="stable")
    model_ngrams = np.append(model_ngrams[sort_indices], np.iinfo(np.uint64).max)
    model_counts = np.append(table["n"].to_numpy()[sort_indices], 0)
    packed_counts = []
    for ngrams in map(_decompress_ints, pieces["ngrams"].to_pylist()):
        indices = np.searchsorted(model_ngrams, ngrams)
        packed_counts.append(
            _compress_ints(
                np.where(model_ngrams[indices] == ngrams, model_counts[indices], 0)
            )
        )
    return {"block": pieces["block"], "shard": pieces["shard"], "counts": packed_counts}


def _sum_scores(
    blocks: pa.RecordBatch,
    answers: pa.RecordBatch,
    n_words: int,
    settings: BackoffSettings,
    leave_out: bool,
) -> Columns:
    (block,) = blocks.to_pylist()
    ngrams, ends_by_order, offsets = _extract_ngrams(block, settings.order)
    ranks = np.unique(ngrams, return_inverse=True)[1]
    model_counts = _decompress_column(answers.sort_by("shard")["counts"])
    doc_indices = offsets_to_row_indices(offsets)
    lengths = np.diff(offsets)

    context_counts = (n_words - leave_out * lengths)[doc_indices]
    ratios = 1 / (context_counts + 1)
    matched_order = np.zeros(len(doc_indices), np.int64)
    for n, ends in enumerate(ends_by_order, 1):
        current_ranks = ranks[: len(ends)]
        ranks = ranks[len(ends) :]
        counts = np.zeros(len(doc_indices), np.int64)
        counts[ends] = model_counts[current_ranks]
        if leave_out:
            in_model = counts[ends] > 0
            doc_ngram_ids = factorize_pairs(
                doc_indices[ends[in_model]], current_ranks[in_model]
            )
            counts[ends[in_model]] -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
        matched = np.flatnonzero(counts)
        ratios[matched], matched_order[matched] = (
            counts[matched] / context_counts[matched],
            n,
        )
        context_counts = np.roll(counts, 1)

    max_order = np.minimum(
        np.arange(len(doc_indices)) - offsets[doc_indices] + 1, settings.order
    )
    log_scores = np.log10(ratios) + (max_order - matched_order) * math.log10(
        settings.factor
    )
    return {
        "doc_id": block["doc_ids"],
        "n_words": lengths,
        "n_unknown": np.bincount(
            doc_indices[matched_order == 0], minlength=len(lengths)
        ),
        "log10_score": np.bincount(doc_indices, log_scores, minlength=len(lengths)),
    }


def _compress_ints(values: np.ndarray) -> bytes:
    """Downcast non-negative integers, split them into byte planes and compress with Zstandard."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def _decompress_ints(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return byte_planes.T.ravel().view(f"u{packed[0]}")


def _decompress_column(column: pa.Array) -> np.ndarray:
    return np.concatenate(
        [np.zeros(0, np.uint64), *map(_decompress_ints, column.to_pylist())]
    )
