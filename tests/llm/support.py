"""Synthetic documents and the edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import frame

SYLLABLES = "ba de ki lo mu ne ra si to vé za ßu".split()
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "kept score labels it row row_key identity node group start length ids bucket variant spans "
    "secrets measures n_words n_bytes hash count sequence_id offset"
).split()


def random_text(seed, num_words):
    """Generate text from random synthetic words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def replace_random_words(text, num_edits, seed):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices(SYLLABLES, k=2))
    return " ".join(words)


def make_edge_case_rows():
    """Return rows with null, empty and long texts, ties, duplicates, and null or repeated ids."""
    duplicate_text = random_text("twice", 80)
    long_text = random_text("long", 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "ÀB cd Ef  日本語 😀 İK \ufeff\x00 x\x1fy <|endoftext|> it's\r\n"),
        (6, long_text),
        (7, "z" * 9_000),
        (8, "la " * 3_000),
        (9, duplicate_text),
        (9, duplicate_text),
        (10, duplicate_text),
        (11, random_text("first", 70)),
        (11, random_text("second", 70)),
        (None, duplicate_text),
        (None, None),
        (-5, long_text[5_000:5_400]),
        (2**62, random_text("last", 60)),
    ]


def make_documents_df(spark, rows, num_partitions=3):
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    docs = frame(spark, rows, "doc_id long, text string").coalesce(num_partitions)
    extra_columns = {
        name: lit(name if len(name) > 3 else None) for name in CONFLICTING_COLUMNS
    }
    return docs.withColumns(
        {name: value.cast("string") for name, value in extra_columns.items()}
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()
