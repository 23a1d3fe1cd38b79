"""Parsing of lists serialized as strings, such as ``['a', 'b']``."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lit, regexp_extract_all, replace, split

# Lists are parsed by removing these characters and then splitting on the separator.
LIST_PUNCTUATION = "[]'"
LIST_SEPARATOR = ", "

_ITEM_PATTERN = r"""(?:'[^']*'|"[^"]*")"""
_VALID_LIST_PATTERN = (
    rf"^\[ *+(?:{_ITEM_PATTERN} *+(?:, *+{_ITEM_PATTERN} *+)*+(?:, *+)?)?\]\z"
)
_QUOTED_VALUE_PATTERN = r"""(?s)(['"])(.*?)\1"""


def split_list(text: Column) -> Column:
    """Remove list punctuation and split on the separator. All joins and marts use this parsing.

    Items are not trimmed, and empty and duplicate items are kept, so ``[]`` yields one empty item
    and ``['a','b']`` yields the single item ``a,b``.
    """
    for character in LIST_PUNCTUATION:
        text = replace(text, lit(character))
    # Apostrophes were removed, so one is a safe delimiter; a single-character split needs no regex.
    return split(replace(text, lit(LIST_SEPARATOR), lit("'")), "'")


def list_items(text: Column) -> Column:
    """Return the non-empty items from :func:`split_list`."""
    return array_remove(split_list(text), "")


def is_proper_list(text: Column) -> Column:
    """Check for a bracketed, comma-separated list of quoted items; a trailing comma is allowed."""
    return text.rlike(_VALID_LIST_PATTERN)


def quoted_values(text: Column) -> Column:
    """Extract the non-empty quoted values verbatim from a well-formed list."""
    return array_remove(regexp_extract_all(text, lit(_QUOTED_VALUE_PATTERN), 2), "")
