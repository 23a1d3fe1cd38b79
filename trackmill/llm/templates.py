"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackmill.llm import arrays

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Plural forms with a trailing "s" are matched too.
UNITS = """
    mm cm km ft yd mi millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet yard mile acre hectare mg kg lb oz gram kilogram ton tonne ounce pound ml
    liter litre cup pint quart gallon sec second min minute hr hour day week month year mph kph cent
    dollar euro yen usd eur gbp percent degree celsius fahrenheit watt kw kwh volt joule calorie kb
    mb gb
""".split()
# Pronouns change when a name is substituted, and are not checked for consistency.
PRONOUNS = "he she they him her them his hers their himself herself themselves".split()
# Common sentence openers, which are not treated as names even when capitalised.
SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does each every find for
    from given how i if in is it its let no not now of on or so solve suppose that the then there
    these this those to was we were what when where which while who why will with you
""".split()

# Non-ASCII punctuation and symbols, which delimit words like their ASCII counterparts.
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"


class Tokens(NamedTuple):
    """A ragged array of tokens, each stored as the hash of its lower-cased text and its kind."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into words and numbers such as ``1,250.5``. Tag capitalised words as names."""
    content, offsets = arrays.flatten_bytes(
        pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " ")
    )
    is_digit = content - np.uint8(ord("0")) < 10
    in_number = (content == ord(".")) | (content == ord(","))
    in_number[1:-1] &= is_digit[:-2] & is_digit[2:]
    in_number[offsets[offsets < len(content)]] = in_number[offsets[offsets > 0] - 1] = (
        False
    )
    in_number |= is_digit
    is_letter = ((content | 0x20) - np.uint8(ord("a")) < 26) | (content >= 0x80)
    is_start = arrays.word_start_mask(is_letter, offsets) | arrays.word_start_mask(
        in_number, offsets
    )
    words = arrays.split_words(content, offsets, is_letter | in_number, is_start)

    vocab = _as_strings(words.vocabulary)
    vocab_lower = pc.utf8_lower(vocab)
    vocab_bytes, vocab_offsets = arrays.flatten_bytes(words.vocabulary)
    kind_by_word = {
        **dict.fromkeys(SENTENCE_STARTERS, WORD),
        **dict.fromkeys(NUMBER_WORDS, NUMBER),
        **{unit + suffix: UNIT for unit in UNITS for suffix in ("", "s")},
        **dict.fromkeys(PRONOUNS, PRONOUN),
    }
    inferred_kinds = np.select(
        [
            vocab_bytes[vocab_offsets[:-1]] <= ord("9"),
            np.asarray(pc.utf8_is_title(vocab)),
        ],
        [NUMBER, NAME],
        WORD,
    )
    known_kinds = pa.array(kind_by_word.values()).take(
        pc.index_in(vocab_lower, pa.array(kind_by_word.keys()))
    )
    kinds = pc.coalesce(known_kinds, inferred_kinds).to_numpy().astype(np.int8)
    return Tokens(
        arrays.string_hashes(vocab_lower)[words.codes], kinds[words.codes], words.bounds
    )


def windows(
    tokens: Tokens, widths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(width, starts, hashes, is_distinctive)`` for sliding windows of each width.

    Literal windows come first, followed by the templated form of those containing a placeholder.
    The literal form is robust to case changes, which can turn words into names or vice versa. A
    template is distinctive on its own only if it has at least as many plain words as placeholders.
    """
    is_placeholder = tokens.kinds != WORD
    templated = np.where(is_placeholder, tokens.kinds.astype(np.uint64), tokens.values)
    placeholder_cumsum = arrays.lengths_to_offsets(is_placeholder)
    for width in widths:
        starts = arrays.window_starts(tokens.bounds, width)
        hashes = arrays.splitmix64(arrays.window_hashes(tokens.values, width)[starts])
        yield width, starts, hashes, np.ones(len(starts), bool)
        nb_placeholders = (
            placeholder_cumsum[starts + width] - placeholder_cumsum[starts]
        )
        starts = starts[nb_placeholders > 0]
        nb_placeholders = nb_placeholders[nb_placeholders > 0]
        hashes = arrays.splitmix64(arrays.window_hashes(templated, width)[starts])
        yield width, starts, hashes, 2 * nb_placeholders <= width


def _as_strings(words: pa.Array) -> pa.Array:
    try:
        return words.cast(pa.string())
    except pa.ArrowInvalid:
        # Spark strings may contain invalid UTF-8.
        return pa.array([word.decode(errors="replace") for word in words.to_pylist()])
