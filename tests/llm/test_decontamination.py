import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.llm.support import make_documents_df, make_edge_case_rows, random_text
from tests.support import frame, collect_sorted_rows
from trackmill.llm.corpus import read_benchmark, read_documents
from trackmill.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
    match_windows,
)
from trackmill.llm.queries import benchmark_contamination
from trackmill.llm.templates import NAME, NUMBER, PRONOUN, UNIT, WORD, tokenize

# Synthetic benchmark items for testing.
QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to school every morning, and {1} walks {4} {6} more than {2} does. "
    "How many {7} do the two children walk together?"
)
ORIGINAL = QUESTION_TEMPLATE.format(
    "Ada", "Ben", "Ada", 3, 2, "miles", "miles", "miles"
)
REPARAMETERISED = QUESTION_TEMPLATE.format(
    "Émile", "Noor", "Émile", "1,200.5", "forty", *["meters"] * 3
)
INCONSISTENT = QUESTION_TEMPLATE.format(
    "Kim", "Kim", "Lee", 7, 9, "feet", "hours", "euros"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, "name the largest moon of this planet"),
    (3, "true or false"),
    (4, None),
    (None, random_text("item", 40)),
    (6, "ha " * 30),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return frame(spark, items, "item_id long, text string")


def planted(passage):
    return f"{random_text('before', 40)} {passage} {random_text('after', 40)}"


def test_tokenize_classifies_tokens():
    tokens = tokenize(
        pa.array(["The “Zoë” ran 1,250.5km; she paid two euros 3.", None, "7 OK"])
    )
    expected_kinds = [
        WORD,
        NAME,
        WORD,
        NUMBER,
        UNIT,
        PRONOUN,
        WORD,
        NUMBER,
        UNIT,
        NUMBER,
        NUMBER,
        WORD,
    ]
    assert tokens.kinds.tolist() == expected_kinds
    assert tokens.bounds.tolist() == [0, 10, 10, 12]


def test_finds_verbatim_and_reparameterised_items(spark, like_a_cluster):
    long_item = random_text("item", 40).split()
    passages = [
        ORIGINAL,
        "!!\n".join(ORIGINAL.upper().split()),
        REPARAMETERISED,
        INCONSISTENT,
        "Name the largest moon of this planet. True or false?",
        " ".join(long_item[5:18]),
        " ".join(long_item[5:17]),
        "ha " * 5_000,
    ]
    docs = make_documents_df(spark, list(enumerate(map(planted, passages))))
    matches_df = find_benchmark_items(docs, make_benchmark_df(spark))
    assert collect_sorted_rows(
        matches_df, "doc_id", "item_id", "n_changed", "coverage"
    ) == [
        (0, 1, 0, 1.0),
        (1, 1, 0, 1.0),
        (2, 1, 8, 1.0),
        (4, 2, 0, 1.0),
        (5, None, 0, 13 / 40),
        (7, 6, 0, 1.0),
    ]


def test_finds_reparameterised_items_with_many_placeholders(spark):
    # The items and their variants are synthetic test data.
    format_question = "{} has {} {u}, {} has {} {u} and {} has {} {u}. How many {u} do they have?".format
    prefix = random_text("opening", 13)
    items = [
        format_question("Tom", 3, "Ann", 5, "Bob", 7, u="kg"),
        "Add 3 kg, 4 kg and 5 kg",
        f"Sort {list(range(30))} upwards",
        "1 1 2 3 5 8 13 21 34",
        f"{prefix} {'4 ' * 4}{'Ada ' * 7}",
    ]
    passages = [
        format_question("Eva", 12, "Raj", 40, "Lou", 9, u="grams"),
        "Add 7 miles, 1 miles and 20 miles",
        f"Sort {list(range(100, 130))} upwards",
        items[3],
        f"{prefix} {'4 ' * 4}Kim Lee Raj Lou Eva Tom Ann",
        format_question("Eva", 12, "Eva", 40, "Eva", 9, u="{}").format(
            "kg", "feet", "hours", "euros"
        ),
        "Eva has 12 kg, Raj has 40 kg",
        str(list(range(200, 260))),
    ]
    docs = make_documents_df(spark, list(enumerate(map(planted, passages))))
    matches_df = find_benchmark_items(
        docs, make_benchmark_df(spark, list(enumerate(items)))
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "n_matched") == [
        (0, 0, 19),
        (1, 1, 8),
        (2, 2, 32),
        (3, 3, 9),
        (4, 4, 17),
    ]


def test_passage_shared_by_documents_and_items_is_aligned_once(spark, like_a_cluster):
    instruction = random_text("instruction", 15)
    items = [(i, f"{instruction} {random_text(i, 10)}") for i in range(500, 600)]
    rows = [(i, f"{random_text(i, i)} {instruction} stop") for i in range(200)]
    docs = make_documents_df(spark, [*rows, *rows[:50], (200, items[0][1])])
    matches = match_windows(docs, make_benchmark_df(spark, items))
    assert matches.items.count() == 2 * len(items)

    pairs_df = matches.per_document(matches.items)
    match_stats_df = pairs_df.groupBy("doc_id").agg(count("*"), F.max("n_matched"))
    assert collect_sorted_rows(match_stats_df) == [
        *((i, 100, 15) for i in range(200)),
        (200, 100, 25),
    ]


def test_edge_case_rows_are_flagged_by_text_not_id(spark):
    clean_rows = make_edge_case_rows()
    contaminated_rows = [
        (None, ORIGINAL),
        (11, REPARAMETERISED),
        *[(30, random_text(1, 20_000) + " " + ORIGINAL)] * 2,
    ]
    docs = make_documents_df(spark, clean_rows + contaminated_rows)
    benchmark_df = make_benchmark_df(spark)
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark_df)
    ) == collect_sorted_rows(make_documents_df(spark, clean_rows))
    flagged_df = flag_contaminated(docs, benchmark_df)
    assert flagged_df.count() == len(clean_rows + contaminated_rows)
    assert collect_sorted_rows(
        flagged_df.filter("contaminated"), "doc_id", "n_items", "n_reparameterised"
    ) == [
        (11, 1, 1),
        (30, 1, 0),
        (30, 1, 0),
        (None, 1, 0),
    ]


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, ORIGINAL), (2, None)], [])]
)
def test_empty_corpus_or_benchmark_drops_no_rows(spark, rows, items):
    clean_df = drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == rows


def test_flags_sample_documents_containing_benchmark_items(spark, data_root):
    def normalize(text):
        return "".join(filter(str.isalpha, text.lower()))

    data_dir = str(data_root / "sf0.01")
    items = [
        normalize(text)
        for (text,) in collect_sorted_rows(read_benchmark(spark, data_dir), "text")
    ]
    rows = collect_sorted_rows(read_documents(spark, data_dir), "doc_id", "text")
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items))) for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(
            benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
