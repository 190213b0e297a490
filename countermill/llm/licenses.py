"""Detect license notices with an exact containment join between text blocks and templates.

A *token* is a word bigram, so matching is sensitive to word order. A block matches a template if it
contains a given fraction of the template's distinct tokens. The join uses the PPJoin filters (Xiao
et al., 2008), which produce no false negatives. With tokens sorted by ascending corpus frequency
and a minimum overlap of ``needed`` tokens, the filters are:

- prefix: the block contains one of the template's first ``size - needed + 1`` tokens;
- length: the block has at least ``needed`` tokens;
- position: both sides have at least ``needed`` tokens left, counting from their first shared token.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countermill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
)
from countermill.llm.license_templates import PHRASES, TEMPLATES
from countermill.llm.tasks import (
    DOC_KEY,
    DOC_KEY_DDL,
    Columns,
    get_passthrough_columns,
    doc_key,
    map_slices,
    sanitize_text,
)
from countermill.llm.words import Words, alphabet_without, split_words
from countermill.operators.keyed import broadcast_if_small, null_safe_join

LabelledTexts = Sequence[tuple[str, str]]

_SEPARATORS = "".join(
    chr(code_point) for code_point in range(128) if not chr(code_point).isalnum()
)


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return one row per row of ``docs`` with the licenses detected in its text.

    ``n_phrases`` counts the word positions where an exact phrase starts, ``first_word`` and
    ``last_word`` are the smallest and largest of those positions (null if there are none), and
    ``phrase_labels`` lists the labels of those phrases. ``labels`` also includes the labels of
    matching templates. ``score`` is the highest containment: 1 for an exact phrase, 0 if nothing
    matches. Null or empty text has no words and no labels. Null ids and duplicate rows are scanned
    like any others, and other columns are ignored.
    """
    matches = (
        match_templates(docs, templates, threshold)
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_set("label").alias("matched"),
            F.max("containment").alias("containment"),
        )
    )
    return null_safe_join(
        _find_phrases(docs, phrases), matches, DOC_KEY, "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_phrases",
        "first_word",
        "last_word",
        "phrase_labels",
        "array_sort(array_union(phrase_labels, coalesce(matched, array()))) AS labels",
        "if(n_phrases > 0, 1D, coalesce(containment, 0D)) AS score",
    )


def match_templates(
    docs: DataFrame, templates: LabelledTexts = TEMPLATES, threshold: float = 0.85
) -> DataFrame:
    """Return every (block, template) pair with a ``containment`` of at least ``threshold``.

    Blocks start every ``block_stride(template word count)`` words and are two strides long, so any
    passage of about the template's length fits in one block, regardless of line wrapping. Each row
    has the document key, ``block_start``, ``block_words``, the ``template`` index and its
    ``label``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    tokens = _TemplateVocabulary([text for _, text in templates])
    texts = docs.select(*doc_key(), sanitize_text())
    ranks = _rank_by_frequency(texts.select("text"), tokens)
    prefixes = _build_prefix_index(templates, tokens, ranks, threshold)
    probes = {
        row["stride"]: row["token_list"]
        for row in prefixes.group_by("stride")
        .aggregate([("token", "list")])
        .to_pylist()
    }
    blocks = map_slices(
        texts,
        partial(_split_into_blocks, tokens=tokens, ranks=ranks, probes=probes),
        f"{DOC_KEY_DDL}, stride long, block_start long, tokens array<long>",
    )
    prefix_index = broadcast_if_small(
        docs.sparkSession.createDataFrame(prefixes), prefixes.nbytes
    )
    length_filter = F.expr("size(tokens) >= needed")
    position_filter = F.expr(
        "least(size(tokens) - place, size(wanted) - wanted_place) >= needed"
    )
    return (
        blocks.select("*", F.posexplode("tokens").alias("place", "token"))
        .join(prefix_index, ["stride", "token"])
        .filter(length_filter & position_filter)
        .withColumn("shared", F.array_intersect("tokens", "wanted"))
        # The join emits a pair once per shared prefix token; deduplicate by keeping the first.
        .filter("array_min(shared) = token AND size(shared) >= needed")
        .selectExpr(
            *DOC_KEY,
            "block_start",
            "2 * stride AS block_words",
            "template",
            "label",
            "size(shared) / size(wanted) AS containment",
        )
    )


def block_stride(n_words: int) -> int:
    """Return the smallest power of two that fits a template plus 25% inserted words."""
    return 2 ** math.ceil(math.log2(1.25 * n_words))


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), alphabet_without(_SEPARATORS))


class _TemplateVocabulary:
    """The distinct tokens of all templates. Other tokens cannot contribute to containment."""

    def __init__(self, templates: Sequence[str]):
        self.words = _words(pa.array(templates, pa.string()))
        if not templates or self.words.counts.min() < 2:
            raise ValueError("give at least one template, each with two words or more")
        self.codes = np.unique(self._known_pairs(self.words)[2])

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, word position and token id of every template token occurrence."""
        rows, starts, codes = self._known_pairs(words)
        token_ids = np.searchsorted(self.codes, codes) % len(self.codes)
        found = self.codes[token_ids] == codes
        return rows[found], (starts - words.offsets[rows])[found], token_ids[found]

    def _known_pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = words.places_in(self.words.vocabulary)
        rows = offsets_to_row_indices(words.offsets)
        starts = np.flatnonzero(
            (ids[:-1] >= 0) & (ids[1:] >= 0) & (rows[:-1] == rows[1:])
        )
        return (
            rows[starts],
            starts,
            ids[starts].astype(np.int64) << 32 | ids[starts + 1],
        )


def _rank_by_frequency(texts: DataFrame, tokens: _TemplateVocabulary) -> np.ndarray:
    """Rank each token by its corpus frequency, rarest first."""

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        token_ids, counts = np.unique(
            tokens.find(_words(batch["text"]))[2], return_counts=True
        )
        return {"token": token_ids, "n": counts}

    totals = (
        map_slices(texts, count_tokens, "token long, n long").groupBy("token").sum("n")
    )
    frequencies = np.zeros(len(tokens.codes), np.int64)
    for token, total in totals.collect():
        frequencies[token] = total
    return np.argsort(np.argsort(frequencies, kind="stable"))


def _build_prefix_index(
    templates: LabelledTexts,
    tokens: _TemplateVocabulary,
    ranks: np.ndarray,
    threshold: float,
) -> pa.Table:
    """Build the inverted index, with one row per template and prefix token."""
    template_ids, _, token_ids = tokens.find(tokens.words)
    rows = []
    for template_id, (label, _) in enumerate(templates):
        template_tokens = np.unique(
            ranks[token_ids[template_ids == template_id]]
        ).tolist()
        min_overlap = math.ceil(Fraction(str(threshold)) * len(template_tokens))
        template_fields = {
            "template": template_id,
            "label": label,
            "stride": block_stride(tokens.words.counts[template_id]),
            "wanted": template_tokens,
            "needed": min_overlap,
        }
        for position, token in enumerate(
            template_tokens[: len(template_tokens) - min_overlap + 1]
        ):
            rows.append({"token": token, "wanted_place": position, **template_fields})
    return pa.Table.from_pylist(rows)


def _split_into_blocks(
    batch: pa.RecordBatch,
    tokens: _TemplateVocabulary,
    ranks: np.ndarray,
    probes: dict[int, list[int]],
) -> Columns:
    """Return the sorted token set of each block that contains a prefix token for its stride."""
    rows, positions, token_ids = tokens.find(_words(batch["text"]))
    rows = np.tile(rows, 2)
    token_ranks = np.tile(ranks[token_ids], 2)
    entries = []
    for stride, prefix_tokens in probes.items():
        block_indices = positions // stride
        starts = stride * np.concatenate(
            [block_indices, np.maximum(block_indices - 1, 0)]
        )
        block_keys = rows << 32 | starts
        mask = np.isin(block_keys, block_keys[np.isin(token_ranks, prefix_tokens)])
        strides = np.full(mask.sum(), stride)
        entries.append(
            np.column_stack([rows[mask], strides, starts[mask], token_ranks[mask]])
        )
    entries = np.unique(np.concatenate(entries), axis=0)
    block_keys, sizes = np.unique(entries[:, :3], axis=0, return_counts=True)
    return {
        **get_passthrough_columns(batch, block_keys[:, 0]),
        "stride": block_keys[:, 1],
        "block_start": block_keys[:, 2],
        "tokens": to_list_array(entries[:, 3], lengths_to_offsets(sizes)),
    }


def _find_phrases(docs: DataFrame, phrases: LabelledTexts) -> DataFrame:
    """Count the words in each text and find its exact phrase matches."""
    patterns = _words(pa.array([text for _, text in phrases], pa.string()))
    if not patterns.counts.all():
        raise ValueError("every phrase needs a word")

    def match_phrases(batch: pa.RecordBatch) -> Columns:
        words = _words(batch["text"])
        ids = words.places_in(patterns.vocabulary)
        rows = offsets_to_row_indices(words.offsets)
        is_start = np.zeros(len(ids), bool)
        labels = [set() for _ in range(len(batch))]
        for (label, _), phrase in zip(
            phrases, np.split(patterns.ids, patterns.offsets[1:-1])
        ):
            starts = np.flatnonzero(ids == phrase[0])
            starts = starts[starts + len(phrase) <= words.offsets[rows[starts] + 1]]
            starts = starts[
                (ids[starts[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
            ]
            is_start[starts] = True
            for row in np.unique(rows[starts]):
                labels[row].add(label)
        positions = np.flatnonzero(is_start) - words.offsets[rows[is_start]]
        return {
            **get_passthrough_columns(batch),
            "n_words": words.counts,
            "places": to_list_array(
                positions, lengths_to_offsets(row_sums(is_start, words.offsets))
            ),
            "phrase_labels": list(map(sorted, labels)),
        }

    schema = (
        f"{DOC_KEY_DDL}, n_words long, places array<long>, phrase_labels array<string>"
    )
    return map_slices(
        docs.select(*doc_key(), sanitize_text()), match_phrases, schema
    ).selectExpr(
        "* EXCEPT (places)",
        "bigint(size(places)) AS n_phrases",
        "array_min(places) AS first_word",
        "array_max(places) AS last_word",
    )
