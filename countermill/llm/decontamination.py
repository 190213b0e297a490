"""Detect benchmark questions in a corpus, even if their numbers, names or units were changed.

Both sides are split into sliding windows, in literal and template form, and joined on the window
hash. A size-capped Bloom filter drops nearly all corpus windows before the shuffle; a very large
benchmark only raises its false positive rate.

Windows that align a document with an item at the same offset must fill the item's slots
consistently: each value always maps to the same replacement, and distinct names remain distinct.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.llm.arrays import to_list_array, lengths_to_offsets, window_hashes
from countermill.llm.question_templates import (
    NAME,
    WORD,
    Tokens,
    tokenize_literal_and_template,
)
from countermill.llm.tasks import (
    DOC_KEY,
    DOC_KEY_DDL,
    Columns,
    get_passthrough_columns,
    doc_key,
    map_slices,
    sanitize_text,
)
from countermill.operators.keyed import broadcast_if_small, null_safe_join
from countermill.storage import materialize

_WINDOW_DDL = (
    "is_template boolean, window long, width long, position long, first_word long, end_word long,"
    " n_words long, kinds array<byte>, slots array<long>"
)
_FILTER_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 1 << 27


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching benchmark items against documents.

    Each window has ``window`` tokens. A shorter item forms a single window, and items with fewer
    than ``min_window`` tokens are skipped as too generic. An item matches if consistent windows
    cover at least ``min_words`` words or a ``min_coverage`` fraction of its words. An alignment
    may have at most ``max_slot_conflicts`` slot consistency violations.
    """

    window: int = 8
    min_window: int = 5
    min_words: int = 13
    min_coverage: float = 0.7
    max_slot_conflicts: int = 0


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return a ``contaminated`` flag and the match count ``n_items`` for each row of ``docs``.

    ``item_id``, ``matched_words``, ``coverage`` and ``reparameterised`` describe the item with the
    most matched words (ties go to the smallest id) and are null for clean documents. Null or empty
    documents and items never match. Duplicate rows in ``docs`` each get a result, duplicate items
    count once, null ids are treated as regular ids, and other columns are ignored.
    """
    match_details = F.struct("item_id", "matched_words", "coverage", "reparameterised")
    sort_key = F.struct(
        -F.col("matched_words"), "item_id", "coverage", "reparameterised"
    )
    matches = (
        find_benchmark_items(docs, benchmark, matching)
        .groupBy(*DOC_KEY)
        .agg(
            F.count("*").alias("n_items"),
            F.min_by(match_details, sort_key).alias("best"),
        )
    )
    return null_safe_join(docs.select(*doc_key()), matches, DOC_KEY, "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows that match no benchmark item, with all columns unchanged."""
    matched_keys = materialize(
        find_benchmark_items(docs, benchmark, matching).select(*DOC_KEY).distinct()
    )
    keyed_docs = docs.select(*doc_key(), F.struct("*").alias("row"))
    return null_safe_join(
        keyed_docs, broadcast_if_small(matched_keys), DOC_KEY, "left_anti"
    ).select("row.*")


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark`` (``item_id``, ``text``).

    ``reparameterised`` is true if template matching covered words that literal matching missed.
    """
    items = benchmark.select(F.col("item_id").cast("long"), sanitize_text())
    item_windows = materialize(
        map_slices(
            items.withColumn("item_hash", F.xxhash64("text")),
            partial(_extract_item_windows, matching=matching),
            f"item_id long, item_hash long, {_WINDOW_DDL}",
        ).distinct()
    )
    n_windows, widths = item_windows.agg(F.count("*"), F.collect_set("width")).first()
    doc_windows = map_slices(
        docs.select(*doc_key(), sanitize_text()),
        partial(
            _extract_doc_windows,
            widths=widths or [1],
            bloom=_build_bloom_filter(item_windows, n_windows),
        ),
        f"{DOC_KEY_DDL}, {_WINDOW_DDL}",
    ).selectExpr(
        *DOC_KEY,
        "is_template",
        "window",
        "position AS doc_position",
        "slots AS fillers",
    )

    pair_keys = [*DOC_KEY, "item_id", "item_hash", "n_words"]
    alignments = (
        doc_windows.join(item_windows, ["window", "is_template"])
        .groupBy(*pair_keys, "is_template", F.expr("doc_position - position"))
        .agg(
            F.expr(
                f"{_array_union_sql('sequence(first_word, end_word - 1)')} AS words"
            ),
            F.expr(
                f"{_array_union_sql('arrays_zip(kinds, slots, fillers)')} AS fillings"
            ),
        )
        .withColumn(
            "names", F.expr(f"filter(fillings, filling -> filling.kinds = {NAME})")
        )
    )
    value_conflicts = F.expr("size(fillings) - size(array_distinct(fillings.slots))")
    name_collisions = F.expr("size(names) - size(array_distinct(names.fillers))")
    return (
        alignments.filter(
            value_conflicts + name_collisions <= matching.max_slot_conflicts
        )
        .groupBy(*pair_keys)
        .agg(
            F.expr(f"size({_array_union_sql('words')}) AS matched_words"),
            F.expr(
                f"size({_array_union_sql('if(is_template, NULL, words)')}) AS literal_words"
            ),
        )
        .selectExpr(
            *DOC_KEY,
            "item_id",
            "matched_words",
            "matched_words / n_words AS coverage",
            "matched_words > literal_words AS reparameterised",
        )
        .filter(
            f"matched_words >= {matching.min_words} OR coverage >= {matching.min_coverage}"
        )
    )


def _array_union_sql(array_expr: str) -> str:
    """Build SQL for the union of a group's arrays. Here each is bounded by one item's length."""
    return f"array_distinct(flatten(collect_set({array_expr})))"


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> Broadcast:
    """Build and broadcast a Bloom filter, setting one bit per 32-bit half of each window hash."""
    n_bits = min(_FILTER_BITS_PER_WINDOW << n_windows.bit_length(), _MAX_FILTER_BITS)
    bitmasks = (
        windows.selectExpr("explode(array(window, shiftright(window, 32))) AS half")
        .groupBy(F.expr(f"shiftright(half & {n_bits - 1}, 6)").alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(half & 63))) AS bits"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, "<i8")
    bits[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bits.view(np.uint8))


def _has_bit(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bits[hashes >> 3 & len(bits) - 1] >> (hashes.astype(np.uint8) & 7) & 1 == 1


def _extract_doc_windows(
    batch: pa.RecordBatch, widths: list[int], bloom: Broadcast
) -> Columns:
    window_batches = []
    for is_template, tokens in zip(
        (False, True), tokenize_literal_and_template(batch["text"])
    ):
        for width in widths:
            hashes = window_hashes(tokens.hashes, width).view(np.int64)
            starts = np.flatnonzero(_has_bit(bloom.value, hashes))
            starts = starts[_has_bit(bloom.value, hashes[starts] >> 32)]
            window_batches.append(
                _build_window_batch(batch, tokens, is_template, width, starts, hashes)
            )
    return pa.concat_batches(window_batches)


def _extract_item_windows(batch: pa.RecordBatch, matching: MatchSettings) -> Columns:
    window_batches = []
    for is_template, tokens in zip(
        (False, True), tokenize_literal_and_template(batch["text"])
    ):
        lengths = np.diff(tokens.offsets)
        widths = np.repeat(np.minimum(lengths, matching.window), lengths)
        for width in range(
            min(matching.min_window, matching.window), matching.window + 1
        ):
            hashes = window_hashes(tokens.hashes, width).view(np.int64)
            starts = np.flatnonzero(widths == width)
            window_batches.append(
                _build_window_batch(batch, tokens, is_template, width, starts, hashes)
            )
    return pa.concat_batches(window_batches)


def _build_window_batch(
    batch: pa.RecordBatch,
    tokens: Tokens,
    is_template: bool,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per window, skipping those that span texts or are mostly placeholders."""
    rows = np.searchsorted(tokens.offsets, starts, side="right") - 1
    in_bounds = starts + width <= tokens.offsets[rows + 1]
    rows = rows[in_bounds]
    token_indices = starts[in_bounds, None] + np.arange(width)
    has_enough_words = 3 * (tokens.kinds[token_indices] == WORD).sum(axis=1) >= width
    rows = rows[has_enough_words]
    token_indices = token_indices[has_enough_words]
    starts = token_indices[:, 0]
    is_slot = tokens.kinds[token_indices] != WORD
    slot_indices = token_indices[is_slot]
    slot_offsets = lengths_to_offsets(is_slot.sum(axis=1))
    row_word_offsets = tokens.word_offsets[tokens.offsets]
    return pa.record_batch(
        {
            **get_passthrough_columns(batch, rows),
            "is_template": np.full(len(rows), is_template),
            "window": hashes[starts],
            "width": np.full(len(rows), width),
            "position": starts - tokens.offsets[rows],
            "first_word": tokens.word_offsets[starts] - row_word_offsets[rows],
            "end_word": tokens.word_offsets[starts + width] - row_word_offsets[rows],
            "n_words": np.diff(row_word_offsets)[rows],
            "kinds": to_list_array(tokens.kinds[slot_indices], slot_offsets),
            "slots": to_list_array(
                tokens.values[slot_indices].view(np.int64), slot_offsets
            ),
        }
    )
