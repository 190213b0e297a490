"""Remove exact and near-duplicate lines using only Spark SQL.

Each line is normalised to its lowercase words. Lines with the same words share one *form*,
identified by a 64-bit hash. Two forms match if their word-level edit distance is small enough, and
only the first occurrence in the corpus is kept from each connected component (*group*).

A prefix filter generates candidate pairs with no false negatives. Every word starts an n-gram, and
an edit changes only the n-grams that span it, so a form has a bounded number of n-grams that a
matching form lacks. With n-grams globally sorted by ascending frequency, the first n-gram shared by
two matching forms therefore lies in a known prefix of both. A *bucket* holds the forms that share
one such n-gram.

Each form is first compared with a few MinHash leaders and with the centres of its large buckets,
which clusters many near duplicates in linear time. Forms in a bucket are then compared only across
groups, which takes quadratic time when large groups share a bucket. To limit the output, a pair is
emitted only if it passes the length and parity bitmap filters. In large buckets, forms carry their
encoded strings unless they are very long, so a pair is emitted only if it is a verified match, and
is skipped if it is known to share an earlier bucket. These filters add no false negatives either.
"""

import math
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countermill.llm.tasks import DOC_KEY, doc_key, repartition_by_keys
from countermill.operators.components import connected_components
from countermill.operators.keyed import null_safe_join
from countermill.storage import ScratchSpace, materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_N_LEADERS = 4
_FORMS_PER_SALT = 128
_MAX_SALTS = 16
_CROWD = 32
_N_EARLIER_BUCKETS = 8
_PIECE_WORDS = 256
_PARITY_COLUMNS = [f"parities_{n}" for n in range(8)]
_NGRAM_SIZE = 3
# Count the n-grams of a large corpus in several passes to limit peak disk usage.
_MAX_PASSES, _GRAMS_PER_PASS = 6, 10_000_000


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold for near-duplicate lines.

    Two lines match if ``1 - word edit distance / word count of the longer line`` is at least
    ``min_edit_similarity``.
    """

    min_edit_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.min_edit_similarity <= 1:
            raise ValueError("min_edit_similarity must be above 0 and at most 1")

    @property
    def edit_share(self) -> Decimal:
        return 1 - Decimal(str(self.min_edit_similarity))

    @property
    def gram_words(self) -> int:
        """The n-gram size, small enough that the allowed edits cannot change every n-gram."""
        return max(n for n in range(1, _NGRAM_SIZE + 1) if n * self.edit_share < 1)

    @property
    def max_edits(self) -> str:
        """SQL for the maximum edit distance between lines of ``n_words`` and ``other_words``."""
        return f"int({self.edit_share}BD * greatest(n_words, other_words))"

    @property
    def max_spoiled(self) -> str:
        """SQL for how many n-grams of a line of ``n_words`` can be missing from a matching line.

        The bound also holds for longer matches: they are allowed more edits, but each extra word
        requires an insertion, which changes one fewer n-gram than other edits do.
        """
        return f"int({self.gram_words * self.edit_share}BD * n_words)"

    @property
    def min_shared(self) -> str:
        """SQL for the number of n-grams in a prefix beyond ``max_spoiled``.

        The prefix overlap of two matching lines is at least the smaller of their two values.
        """
        return f"int(ceil((n_words - {self.max_spoiled}) / 16))"


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``n_removed`` for each input row.

    Lines are split on line feeds. The first occurrence is chosen by document id (nulls last), then
    text hash, then line number. Lines with no words are always kept. Text with no lines removed is
    returned unchanged, including null or empty text. Duplicate rows are treated as the same
    document and get the same result. Other columns are ignored.
    """
    return _rewrite_texts(docs.select("doc_id", "text"), similarity).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines, keeping all columns and dropping documents that lose all their words."""
    rewritten = _rewrite_texts(docs, similarity).filter("n_removed = 0 OR keeps_words")
    return rewritten.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def get_normalized_lines(docs: DataFrame) -> DataFrame:
    """Return one row per ``form`` with ``n_words``, hashed ``words`` and ``first`` occurrence."""
    lines = (
        docs.select(*doc_key(), _text_or_empty("text"))
        .select(*DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(F.col("line").rlike(_WORD_PATTERN))
        .withColumn("words", _words(F.col("line")))
        .select(
            F.xxhash64("words").alias("form"),
            F.transform("words", lambda word: F.hash(word)).alias("words"),
            F.expr(
                "struct(doc_id IS NULL AS no_id, doc_id, text_hash, line_no) AS place"
            ),
        )
    )
    forms = lines.groupBy("form").agg(
        F.first("words").alias("words"), F.min("place").alias("first")
    )
    return forms.withColumn("n_words", F.size("words"))


def _text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias("text")


def _hint_hash_join(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting. Use on the smaller side, with one row per key."""
    return rows.hint("shuffle_hash")


def _words(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(_WORD_PATTERN), 0)


def _rewrite_texts(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    rows = docs.select(*doc_key(), F.struct("*").alias("row"))
    wordless_line_nos = F.transform(
        "lines", lambda line, line_no: F.when(~line.rlike(_WORD_PATTERN), line_no)
    )
    return (
        null_safe_join(
            rows,
            _hint_hash_join(_get_first_occurrences(docs, similarity)),
            DOC_KEY,
            "left",
        )
        .withColumn("lines", F.split(_text_or_empty("row.text"), "\n"))
        .withColumn(
            "staying",
            F.concat(F.coalesce("kept", F.array()), F.array_compact(wordless_line_nos)),
        )
        .selectExpr(
            "row",
            "doc_id",
            "kept IS NOT NULL AS keeps_words",
            "bigint(size(lines)) AS n_lines",
            "n_lines - size(staying) AS n_removed",
            "if(n_removed = 0, string(row.text),"
            r" array_join(transform(sort_array(staying), n -> lines[n]), '\n')) AS text",
        )
    )


def _get_first_occurrences(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return, per document, the line numbers that are the first occurrence of their group."""
    with ScratchSpace() as scratch:
        # The forms table with its word arrays is the largest, so release it as soon as the forms
        # that cannot match have been filtered out.
        with ScratchSpace() as step_scratch:
            # Sequential ids take far less shuffle space than hashes.
            forms = step_scratch.store(
                get_normalized_lines(docs).withColumn(
                    "form", F.monotonically_increasing_id()
                )
            )
            candidates = scratch.store(
                _filter_match_candidates(forms, similarity, step_scratch)
            )
            occurrences = scratch.store(forms.select("form", "first"))
        encoded = scratch.store(_encode_words_as_chars(candidates))

        with ScratchSpace() as step_scratch:
            pairs = _pair_with_minhash_leaders(candidates, similarity, step_scratch)
            leader_edges = scratch.store(_verify(pairs, encoded, similarity))
            clustered = _with_group(
                candidates, leader_edges.groupBy("form").agg(F.min("other"))
            )
            members = scratch.store(
                _filter_multi_group_buckets(
                    _assign_prefix_buckets(clustered, similarity, step_scratch)
                )
            )

        is_large_bucket = F.col("n_forms") > _CROWD
        large_buckets = members.filter(is_large_bucket)
        centre_edges = _verify(_pair_with_centres(large_buckets), encoded, similarity)
        groups = connected_components(leader_edges.union(centre_edges), scratch)
        large_buckets = scratch.store(
            _filter_multi_group_buckets(_reassign_groups(large_buckets, groups))
        )

        large_buckets = _with_short_encodings(large_buckets, encoded)
        members = large_buckets.unionByName(
            members.filter(~is_large_bucket), allowMissingColumns=True
        )
        pairs = _pair_across_groups(members)
        cross_group_edges = _verify(pairs, encoded, similarity)
        groups = connected_components(groups.union(cross_group_edges), scratch)

        with_groups = _with_group(occurrences, groups)
        first_lines = (
            with_groups.groupBy("group")
            .agg(F.min("first").alias("first"))
            .select("first.*")
        )
        by_document = first_lines.groupBy(*DOC_KEY)
        return materialize(by_document.agg(F.collect_list("line_no").alias("kept")))


def _hash_ngrams(
    forms: DataFrame, similarity: LineSimilarity, condition: str = "true"
) -> DataFrame:
    """Hash the n-gram starting at each ``word`` that satisfies ``condition`` into ``gram``.

    N-grams at the end of a line are shorter.
    """
    next_words = [
        F.get("words", F.col("place") + n) for n in range(1, similarity.gram_words)
    ]
    return (
        forms.select("*", F.posexplode("words").alias("place", "word"))
        .filter(condition)
        .withColumn("gram", F.xxhash64("word", *next_words))
        .drop("words", "place", "word")
    )


def _filter_match_candidates(
    forms: DataFrame, similarity: LineSimilarity, scratch: ScratchSpace
) -> DataFrame:
    """Drop forms that are too short to allow an edit or have too many unique n-grams to match."""
    forms = forms.filter(f"{similarity.edit_share}BD * (n_words + 1) >= 1").drop(
        "first"
    )
    total_ngrams = forms.agg(F.sum("n_words")).first()[0] or 1
    n_passes = min(_MAX_PASSES, math.ceil(total_ngrams / _GRAMS_PER_PASS))
    # Truncate hashes according to corpus size. Collisions only retain extra candidates.
    truncated_hash = F.shiftrightunsigned(
        "gram", max(0, 58 - total_ngrams.bit_length())
    )
    # Assign each n-gram to a pass by its first word, so the other passes can skip hashing it.
    partial_counts = [
        scratch.store(
            _hash_ngrams(forms, similarity, f"pmod(word, {n_passes}) = {pass_index}")
            .groupBy(truncated_hash)
            .agg(F.min("form").alias("form"), F.count("*").alias("n"))
            .filter("n = 1")
            .groupBy("form")
            .count()
        )
        for pass_index in range(n_passes)
    ]
    unique_counts = (
        reduce(DataFrame.union, partial_counts)
        .groupBy("form")
        .agg(F.sum("count").alias("n_own"))
    )
    with_counts = forms.join(_hint_hash_join(unique_counts), "form", "left")
    return with_counts.filter(f"coalesce(n_own, 0) <= {similarity.max_spoiled}").drop(
        "n_own"
    )


def _assign_prefix_buckets(
    forms: DataFrame, similarity: LineSimilarity, scratch: ScratchSpace
) -> DataFrame:
    """Assign each form to one bucket per prefix n-gram that also occurs in another group."""
    forms = scratch.store(forms)
    ngrams = _hash_ngrams(forms, similarity)
    shared_ngrams = scratch.store(
        ngrams.groupBy("gram")
        .agg(F.count("*").alias("n"), F.expr("min(group) != max(group) AS is_shared"))
        .filter("is_shared")
        .select("gram", "n")
    )
    # N-grams found in only one group sort first. They take up prefix positions but need no bucket.
    prefix_length = f"{similarity.max_spoiled} + min_shared - (n_words - size(grams))"
    prefixes = (
        ngrams.join(_hint_hash_join(shared_ngrams), "gram")
        .repartition("form")
        .groupBy("form")
        .agg(
            F.expr("collect_list(struct(n, gram)) AS grams"),
            F.sum("n").alias("n_copies"),
        )
        .join(_hint_hash_join(_compute_parity_bitmaps(forms)), "form")
        .withColumn("edits", F.expr(f"int({similarity.edit_share}BD * n_words)"))
        .withColumn("min_shared", F.expr(similarity.min_shared))
        .withColumn("commonness", F.expr("float(n_copies / n_words)"))
        .withColumn(
            "prefix",
            F.expr(f"slice(sort_array(grams).gram, 1, greatest({prefix_length}, 0))"),
        )
        .withColumn("buckets", F.array_distinct("prefix"))
        # An n-gram repeated within a prefix maps to only one bucket.
        .withColumn("n_repeats", F.size("prefix") - F.size("buckets"))
    )
    members = prefixes.withColumn("bucket", F.explode_outer("buckets")).filter(
        "bucket IS NOT NULL"
    )
    return scratch.store(members.drop("grams", "n_copies", "prefix", "buckets"))


def _compute_parity_bitmaps(forms: DataFrame) -> DataFrame:
    """Compute a 512-bit bitmap per ``form``, ``group`` and ``n_words``; each word flips one bit."""
    column_index = F.pmod(F.shiftright("word", 6), len(_PARITY_COLUMNS))
    bit = F.expr("shiftleft(1L, word & 63)")
    masks = {
        name: F.when(column_index == n, bit).otherwise(0)
        for n, name in enumerate(_PARITY_COLUMNS)
    }
    return (
        forms.withColumn("word", F.explode("words"))
        .groupBy("form", "group", "n_words")
        .agg(*(F.bit_xor(mask).alias(name) for name, mask in masks.items()))
    )


def _encode_words_as_chars(forms: DataFrame) -> DataFrame:
    """Encode each form as ``spelling``, one character per word, for word-level edit distance.

    Each word hash maps to one of the 2^20 supplementary code points.
    """
    code_points = F.transform(
        "words", lambda word: F.lpad(F.hex(F.pmod(word, 2**20) + 2**16), 8, "0")
    )
    encoded = F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")
    return forms.select("form", "n_words", encoded.alias("spelling"))


def _with_short_encodings(members: DataFrame, spelled: DataFrame) -> DataFrame:
    """Add the encoded ``spelling``, or null for long forms, which have too many buckets to copy to.

    Rows with an encoding also get ``earlier``: the form's few buckets that sort immediately before
    the current one.
    """
    short_forms = spelled.filter(F.col("n_words") <= _PIECE_WORDS).select(
        "form", "spelling"
    )
    window = (
        Window.partitionBy("form")
        .orderBy("bucket")
        .rowsBetween(-_N_EARLIER_BUCKETS, -1)
    )
    earlier_buckets = F.collect_list(
        F.when(F.isnotnull("spelling"), F.col("bucket"))
    ).over(window)
    return members.join(_hint_hash_join(short_forms), "form", "left").withColumn(
        "earlier", earlier_buckets
    )


def _verify(
    pairs: DataFrame, spelled: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the (``form``, ``other``) pairs that are within the maximum edit distance."""
    other_forms = spelled.toDF("other", "other_words", "other_spelling")
    max_edits = similarity.max_edits
    # The sum of per-chunk distances is an upper bound that resolves most long lines in linear time.
    chunked_distance = f"""aggregate(
        sequence(1, greatest(n_words, other_words), {_PIECE_WORDS}),
        0,
        (edits, at) -> edits + levenshtein(
            substr(spelling, at, {_PIECE_WORDS}), substr(other_spelling, at, {_PIECE_WORDS})
        )
    )"""
    is_match = f"""CASE
        WHEN abs(n_words - other_words) > {max_edits} THEN false
        WHEN n_words > {8 * _PIECE_WORDS} AND {chunked_distance} <= {max_edits} THEN true
        ELSE levenshtein(spelling, other_spelling, {max_edits}) >= 0
    END"""
    return (
        repartition_by_keys(pairs.select("form", "other"), "form")
        .distinct()
        .join(spelled, "form")
        .join(other_forms, "other")
        .filter(is_match)
        .select("form", "other")
    )


def _pair_with_minhash_leaders(
    forms: DataFrame, similarity: LineSimilarity, scratch: ScratchSpace
) -> DataFrame:
    """Pair each form with the leader (smallest form id) of each of its n-gram MinHash values."""
    minhashes = [F.min(F.xxhash64("gram", F.lit(n))) for n in range(_N_LEADERS)]
    signatures = (
        _hash_ngrams(forms, similarity)
        .groupBy("form")
        .agg(F.array(*minhashes).alias("hashes"))
    )
    entries = scratch.store(
        signatures.select("form", F.explode("hashes").alias("hash"))
    )
    leaders = entries.groupBy("hash").agg(F.min("form").alias("other"))
    return entries.join(_hint_hash_join(leaders), "hash").filter("form != other")


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple groups, adding bucket size and largest group."""
    multi_group_buckets = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, group)).group AS main_group"),
            F.expr("sum(count) AS n_forms"),
            F.expr("count(*) AS n_groups"),
        )
        .filter("n_groups > 1")
        .drop("n_groups")
    )
    return members.join(_hint_hash_join(multi_group_buckets), "bucket")


def _other_member_columns() -> list[Column]:
    """Return the aliased columns for the right side of a member self-join."""
    names = ("group", *_PARITY_COLUMNS, "edits", "min_shared", "n_repeats")
    aliases = {"form": "other", "n_words": "other_words"} | {
        n: f"other_{n}" for n in names
    }
    return [F.col(name).alias(alias) for name, alias in aliases.items()]


def _is_candidate_pair() -> Column:
    """Check that two members are in different groups and pass the length and parity filters.

    A substitution flips at most two bits, and an insertion or deletion flips one.
    """
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _PARITY_COLUMNS
    )
    length_diff = "abs(n_words - other_words)"
    return F.expr(
        "group != other_group AND"
        f" {length_diff} + greatest({length_diff}, {hamming_distance}) <= 2 * greatest(edits, other_edits)"
    )


def _pair_with_centres(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centres for the same and adjacent length bands.

    A centre is the member with the highest mean n-gram frequency. Among many near duplicates it is
    the closest to the original, so most of them match it.
    """
    centres = (
        members.groupBy("bucket", "edits")
        .agg(F.max(F.struct("commonness", *_other_member_columns())).alias("centre"))
        .selectExpr(
            "bucket", "explode(sequence(edits - 1, edits + 1)) AS edits", "centre.*"
        )
    )
    return members.join(_hint_hash_join(centres), ["bucket", "edits"]).filter(
        _is_candidate_pair()
    )


def _pair_across_groups(members: DataFrame) -> DataFrame:
    """Return the candidate pairs in each bucket that could still merge two groups.

    Every pair has a member outside the bucket's largest group. Large buckets are salted to spread
    the comparisons across tasks. Members outside the largest group are replicated once per salt,
    so the number of salts is capped. Members with encodings are verified during the join, so false
    positives are never written to disk. Such pairs are skipped if both list the same earlier
    bucket, which never happens in the first bucket they share.
    """
    n_salts = F.least(F.ceil(F.col("n_forms") / _FORMS_PER_SALT), F.lit(_MAX_SALTS))
    minority_members = members.filter("group != main_group").select(
        "bucket",
        *_other_member_columns(),
        F.col("spelling").alias("other_spelling"),
        F.col("earlier").alias("other_earlier"),
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt"),
    )
    is_candidate = F.expr("group = main_group OR form < other") & _is_candidate_pair()
    may_be_new_match = F.expr("""CASE
            WHEN spelling IS NULL OR other_spelling IS NULL THEN true
            WHEN arrays_overlap(earlier, other_earlier) THEN false
            ELSE levenshtein(spelling, other_spelling, greatest(edits, other_edits)) >= 0
        END""")
    min_buckets = (
        "least(min_shared, other_min_shared) - least(n_repeats, other_n_repeats)"
    )
    return (
        members.withColumn("salt", F.pmod(F.hash("form"), n_salts))
        .join(minority_members, ["bucket", "salt"])
        .filter(F.when(is_candidate, may_be_new_match))
        .selectExpr(
            "greatest(form, other)",
            "least(form, other)",
            f"if(spelling IS NULL OR other_spelling IS NULL, {min_buckets}, 1)",
        )
        .toDF("form", "other", "min_buckets")
        .groupBy("form", "other", "min_buckets")
        .count()
        .filter("count >= min_buckets")
    )


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = rows.join(groups.toDF("form", "group"), "form", "left")
    return joined.withColumn("group", F.coalesce("group", "form"))


def _reassign_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    return _with_group(members.drop("group", "main_group", "n_forms"), groups)
