"""Text normalization for matching titles and names."""

import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    trim,
    when,
)

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches a title suffix such as " - Remastered" or " (Live)".
_TITLE_SUFFIX_PATTERN = r"(?s)(?: - | \().*"
_SPELLING_VARIANTS = {"&": "and", "ß": "ss", "ς": "σ"}


def normalize_unicode(text: Column, form: str) -> Column:
    """Normalize ``text`` to a Unicode form such as NFC, which Spark has no built-in for.

    ASCII text is already normalized in every form, so it is not sent to the Python UDF.
    """

    @arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value and unicodedata.normalize(form, value)
                for value in texts.to_pylist()
            ],
            "string",
        )

    return coalesce(normalize(when(octet_length(text) > length(text), text)), text)


def base_title(name: Column) -> Column:
    """Normalize a title to lowercase NFC, stripping its suffix and collapsing repeated spaces."""
    title = regexp_replace(normalize_unicode(name, "NFC"), _TITLE_SUFFIX_PATTERN, "")
    return trim(regexp_replace(lower(title), " {2,}", " "))


def folded_name(name: Column) -> Column:
    """Case-fold a name and strip Latin accents, non-alphanumerics and a leading "the"."""
    lowered = lower(normalize_unicode(name, "NFKD"))
    for variant, canonical in _SPELLING_VARIANTS.items():
        lowered = replace(lowered, lit(variant), lit(canonical))
    return regexp_replace(lowered, r"^\s*the\s|[\u0300-\u036f]|[^\p{L}\p{M}\p{N}]", "")
