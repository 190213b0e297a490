"""Quality rules that compare a document's histograms with those of a language.

Prose in one language uses its classes of characters and its commonest words in steady shares.
Menus, shouting, symbol noise and keyword lists do not, and the Jensen-Shannon distance shows it.
Words are runs of anything but ASCII white space.
"""

import string
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countermill.llm.arrays import (
    factorize_pairs,
    row_sums,
    offsets_to_row_indices,
    window_starts,
)
from countermill.llm.tasks import (
    Columns,
    get_passthrough_columns,
    doc_id,
    map_slices,
    sanitize_text,
)
from countermill.llm.words import (
    Words,
    alphabet_without,
    category_alphabet,
    classify_bytes,
    split_words,
    utf8_bytes,
)
from countermill.storage import materialize

_WHITE_SPACE = " \t\n\v\f\r"
_MARKUP_CHARS = "#*$%&|<>"
# Classes by Unicode category. Class 0 holds the rest, and the last class the markup symbols.
_UNICODE_CATEGORIES = ("Ll", "Lu Lt", "Lo Lm M", "N", "P", "S", "Z")
_SPACE_CLASS = len(_UNICODE_CATEGORIES)
_MARKUP_CLASS = len(_UNICODE_CATEGORIES) + 1
_N_CLASSES = _MARKUP_CLASS + 1


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep.

    A distance may exceed its limit by what sampling alone explains: ``noise_allowance`` times the
    divergence expected of a text of that length that was drawn from the reference itself.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.2
    noise_allowance: float = 1.5


@dataclass(frozen=True)
class LanguageReference:
    """A language's shares of the character classes, and of its common words and all others."""

    lang: str
    char_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


def build_language_references(
    docs: DataFrame,
    n_common_words: int = 24,
    min_words: int = 2000,
    max_languages: int = 500,
) -> list[LanguageReference]:
    """Build a reference for each ``lang`` from all of its documents, the largest language first.

    Documents whose ``lang`` is null are left out. A language needs ``min_words`` words, and the
    result holds at most ``max_languages`` references of fixed size. Each text counts once in its
    language, so that a mass of copies cannot pass for a language.
    """
    texts = docs.select(F.col("lang").cast("string"), sanitize_text()).where(
        F.isnotnull("lang")
    )
    texts = texts.withColumn("text_hash", F.xxhash64("lang", "text"))
    # Once stored, their size is known, and the texts are shuffled only if the copied ones are many.
    copied = materialize(texts.groupBy("text_hash").count().where("count > 1"))
    weighted = texts.join(copied, "text_hash", "left").selectExpr(
        "lang", "text", "1D / coalesce(count, 1) AS weight"
    )
    counts = map_slices(
        weighted, _count_bins, "lang string, kind string, bin string, n double"
    )
    totals = counts.groupBy("lang", "kind", "bin").agg(F.round(F.sum("n")).alias("n"))
    rank = F.row_number().over(
        Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "bin")
    )
    languages = (
        totals.withColumn("rank", rank)
        .where(F.col("rank") <= max(n_common_words, _N_CLASSES))
        .groupBy("lang")
        .agg(
            F.expr("max(n) FILTER (WHERE kind = 'total') AS n_words"),
            F.expr("array_sort(collect_list(struct(rank, kind, bin, n))) AS bins"),
        )
        .where(F.col("n_words") >= max(min_words, 1))
        .orderBy(F.desc("n_words"), "lang")
    )
    return [
        _build_reference(*row, n_common_words) for row in languages.take(max_languages)
    ]


def evaluate_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """One row per row of ``docs`` with its measures and the verdict ``kept``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in three-word windows that occur twice or more). ``base_failed`` marks
    a text that is too short for a histogram to mean much, or too repetitive. Others are kept if
    ``char_distance`` and ``word_distance`` to some reference are within the limits. They are given
    for the ``reference_lang`` that fits best, the earlier one on a tie, so a wrong or null ``lang``
    does no harm. Without references they are null and only ``base_failed`` decides.

    A null or empty text has counts of 0, null distances, and fails. Null ids and repeated rows are
    judged like any others, and other columns are ignored.
    """
    return map_slices(
        docs.select(doc_id(), sanitize_text()),
        partial(_evaluate_batch, references=references, rules=rules),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, base_failed boolean, kept boolean, reference_lang string,"
        " char_distance double, word_distance double",
    )


def jensen_shannon_distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The distance, from 0 to 1, of each row of counts to a distribution."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    own = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = entropy((own + shares) / 2) - (entropy(own) + entropy(shares)) / 2
    return np.sqrt(divergence.clip(0, 1))


def _evaluate_batch(
    batch: pa.RecordBatch, references: list[LanguageReference], rules: QualityRules
) -> Columns:
    words = split_words(batch["text"], alphabet_without(_WHITE_SPACE))
    chars = _char_histograms(batch["text"])
    n_words = words.counts
    n_repeat_words = _count_repeat_words(words)
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive

    bare = _normalize_words(words)
    best_excess = np.full(len(batch), np.inf if references else 0.0)
    best_lang = np.full(len(batch), None)
    best_distances = np.full((2, len(batch)), np.nan)
    for reference in references:
        places = bare.places_in(pa.array(reference.common_words, pa.string()))
        common = _histograms(places + 1, bare.offsets, len(reference.word_shares))
        by_chars = jensen_shannon_distance(chars, reference.char_shares)
        by_words = jensen_shannon_distance(common, reference.word_shares)
        excess = np.maximum(
            by_chars
            / _compute_distance_thresholds(
                chars, rules.max_char_distance, rules.noise_allowance
            ),
            by_words
            / _compute_distance_thresholds(
                common, rules.max_word_distance, rules.noise_allowance
            ),
        )
        better = (excess < best_excess) & (n_words > 0)
        best_excess[better], best_lang[better] = excess[better], reference.lang
        best_distances[:, better] = by_chars[better], by_words[better]

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    return {
        **get_passthrough_columns(batch),
        "n_words": n_words,
        "word_chars": row_sums(word_lengths, words.offsets),
        "n_symbols": chars[:, _MARKUP_CLASS],
        "n_dup_lines": _count_dup_lines(batch["text"]),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (best_excess <= 1),
        "reference_lang": best_lang,
        "char_distance": pa.array(best_distances[0], from_pandas=True),
        "word_distance": pa.array(best_distances[1], from_pandas=True),
    }


def _compute_distance_thresholds(
    counts: np.ndarray, max_distance: float, noise_allowance: float
) -> np.ndarray:
    """The limit for each histogram. A sample of n in k bins diverges by (k - 1) / (8 n) nats."""
    noise = (counts.shape[1] - 1) / (8 * np.log(2) * np.maximum(counts.sum(axis=1), 1))
    return np.sqrt(max_distance**2 + noise_allowance * noise)


def _count_repeat_words(words: Words) -> np.ndarray:
    starts = window_starts(words.offsets, 3)
    windows = offsets_to_row_indices(words.offsets)[starts]
    for step in range(3):
        windows = factorize_pairs(windows, words.ids[starts + step])
        repeated = np.bincount(windows)[windows] > 1
        starts = starts[repeated]
        windows = windows[repeated]
    covered = np.zeros(len(words.ids), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return row_sums(covered, words.offsets)


def _count_dup_lines(texts: pa.Array) -> np.ndarray:
    lines = split_words(texts, alphabet_without("\n"))
    lengths = pc.binary_length(pc.ascii_trim(lines.vocabulary, _WHITE_SPACE)).to_numpy()
    is_duplicate = lengths[lines.ids] > 0
    _, firsts = np.unique(
        factorize_pairs(offsets_to_row_indices(lines.offsets), lines.ids),
        return_index=True,
    )
    is_duplicate[firsts] = False
    return row_sums(is_duplicate, lines.offsets)


@cache
def _build_char_class_table() -> np.ndarray:
    alphabet = category_alphabet(*_UNICODE_CATEGORIES).copy()
    alphabet[list(map(ord, _WHITE_SPACE))] = _SPACE_CLASS
    alphabet[list(map(ord, _MARKUP_CHARS))] = _MARKUP_CLASS
    return alphabet


def _char_histograms(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    classes = classify_bytes(data, _build_char_class_table())
    classes[data & 0xC0 == 0x80] = (
        _N_CLASSES  # Only the first byte of a character counts.
    )
    return _histograms(classes, offsets, _N_CLASSES + 1)[:, :_N_CLASSES]


def _histograms(bins: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    cells = np.bincount(
        offsets_to_row_indices(offsets) * n_bins + bins,
        minlength=(len(offsets) - 1) * n_bins,
    )
    return cells.reshape(-1, n_bins)


def _normalize_words(words: Words) -> Words:
    """The words in lower case, without the punctuation around them."""
    return words.respelled(
        pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
    )


def _count_bins(batch: pa.RecordBatch) -> Columns:
    """Per language the weighted counts of each word, each character class and all words."""
    parts = []
    for lang in batch["lang"].unique():
        own = batch.filter(pc.equal(batch["lang"], lang))
        weights = own["weight"].to_numpy()
        words = _normalize_words(
            split_words(own["text"], alphabet_without(_WHITE_SPACE))
        )
        chars = _char_histograms(own["text"])
        for kind, bins, counts in (
            (
                "word",
                words.vocabulary,
                np.bincount(words.ids, np.repeat(weights, words.counts)),
            ),
            ("char", pa.array(map(str, range(_N_CLASSES))), weights @ chars),
            ("total", pa.array(["words"]), [weights @ words.counts]),
        ):
            labels = {
                "lang": pa.repeat(lang, len(bins)),
                "kind": pa.repeat(kind, len(bins)),
            }
            parts.append(
                pa.record_batch({**labels, "bin": bins, "n": np.asarray(counts, float)})
            )
    counts = pa.concat_batches(parts)
    counts = counts.filter(pc.not_equal(counts["bin"], ""))
    return dict(zip(counts.schema.names, counts.columns))


def _build_reference(
    lang: str, n_words: float, bins: list, n_common_words: int
) -> LanguageReference:
    chars = {int(row.bin): row.n for row in bins if row.kind == "char"}
    char_counts = np.array([chars[number] for number in range(_N_CLASSES)])
    common = {
        row.bin: row.n
        for row in bins
        if row.kind == "word" and row.rank <= n_common_words
    }
    word_counts = np.array([n_words - sum(common.values()), *common.values()])
    return LanguageReference(
        lang, char_counts / char_counts.sum(), list(common), word_counts / n_words
    )
