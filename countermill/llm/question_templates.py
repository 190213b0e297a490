"""Convert texts to templates by replacing numbers, names and units with typed placeholders.

"Tom walks 3.5 km" and "Mary Ann walks twelve miles" both become ``<name> walks <number> <unit>``.
The replaced value is kept as the placeholder's *slot* value. Punctuation and case are dropped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countermill.llm.words import (
    category_alphabet,
    hash_strings,
    lookup_indices,
    split_words,
)

WORD, NUMBER, NAME, UNIT = range(4)

# English numerals.
NUMERALS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc. Plurals ending in -s also match.
UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches ft foot feet yard mile
    mg g kg milligram gram kilogram ton tonne oz ounce lb pound
    ml l milliliter liter millilitre litre cup pint quart gallon
    sec second min minute hr hour day week month year
    cent dollar euro yen rupee peso usd eur gbp
    percent degree mph kph watt volt joule calorie byte kb mb gb
""".split()

# Common English sentence and question starters, which are not treated as names when capitalized.
SENTENCE_STARTERS = """
    a after all also an and are as at before both but by calculate can compute determine did do
    does during each every explain find first for from given he her his how i if in is it its let
    my no now of on our she since so solve suppose that the their then there these they this those
    to was we were what when where which while who why will with write you your
""".split()


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts. The tokens of text i are at ``offsets[i]:offsets[i + 1]``.

    ``hashes`` are equal for placeholders of the same kind; ``values`` hash the original values.
    Token t spans the words in ``word_offsets[t]:word_offsets[t + 1]``.
    """

    hashes: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    word_offsets: np.ndarray
    offsets: np.ndarray


def tokenize_literal_and_template(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the literal tokens and the template tokens (with placeholders) of the texts.

    Words are runs of letters, of digits or of currency symbols. A name is any capitalized word not
    in ``SENTENCE_STARTERS``. A unit is a currency symbol, or one of ``UNITS`` following a number.
    Consecutive names or numbers separated by a single character are merged into one slot, which
    takes the value of the last word.
    """
    words = split_words(texts, category_alphabet("L M", "N", "Sc"))
    lowercase_vocab = pc.utf8_lower(words.vocabulary)
    values = hash_strings(lowercase_vocab)[words.ids]
    kinds = _classify_words(words.vocabulary, lowercase_vocab)[words.ids]
    prev_kinds = np.append(np.int8(WORD), kinds)
    prev_kinds[words.offsets] = WORD
    prev_kinds = prev_kinds[:-1]
    is_unit = (
        lookup_indices(
            lowercase_vocab, pa.array(UNITS + [f"{unit}s" for unit in UNITS])
        )
        >= 0
    )
    kinds[is_unit[words.ids] & (prev_kinds == NUMBER)] = UNIT

    continues_slot = (kinds != WORD) & (kinds == prev_kinds) & (words.gaps == 1)
    word_offsets = np.append(np.flatnonzero(~continues_slot), len(kinds))
    last_word_indices = word_offsets[1:] - 1
    slot_kinds = kinds[last_word_indices]
    slot_values = values[last_word_indices]
    placeholders = hash_strings(pa.array(["", "<number>", "<name>", "<unit>"]))
    hashes = np.where(slot_kinds == WORD, slot_values, placeholders[slot_kinds])
    offsets = np.searchsorted(word_offsets, words.offsets)
    return (
        Tokens(
            values,
            np.zeros_like(kinds),
            values,
            np.arange(len(values) + 1),
            words.offsets,
        ),
        Tokens(hashes, slot_kinds, slot_values, word_offsets, offsets),
    )


def _classify_words(vocabulary: pa.Array, lowercase_vocab: pa.Array) -> np.ndarray:
    """Return the context-independent token kind of each vocabulary word."""
    first_chars = pc.utf8_slice_codeunits(vocabulary, 0, 1).dictionary_encode()

    def starts_with(category: str) -> np.ndarray:
        matches = pc.match_substring_regex(first_chars.dictionary, rf"\p{{{category}}}")
        return matches.take(first_chars.indices).to_numpy(zero_copy_only=False)

    is_number = starts_with("N") | (
        lookup_indices(lowercase_vocab, pa.array(NUMERALS)) >= 0
    )
    is_name = starts_with("Lu") & (
        lookup_indices(lowercase_vocab, pa.array(SENTENCE_STARTERS)) < 0
    )
    kinds = np.select(
        [is_number, is_name, starts_with("Sc")], [NUMBER, NAME, UNIT], WORD
    )
    return kinds.astype(np.int8)
