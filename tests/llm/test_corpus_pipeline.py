import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from tests.llm.support import replace_random_words, make_edge_case_rows, random_text
from tests.support import collect_sorted_rows, write_parquet
from trackmill.llm.corpus import read_documents
from trackmill.llm.queries import PACKING_TOKENIZER
from trackmill.llm.tokenizer import resolve_tokenizer_path
from trackmill.sources.files import list_names
from trackmill.workspace import materialize, get_shared_root

BENCHMARK_TEXT = random_text("item", 25)


def write_data_dir(path, rows):
    documents = [
        (doc_id, text, text and len(text) or None, "as it was") for doc_id, text in rows
    ]
    schema = "doc_id long, text string, n_chars long, kept string"
    write_parquet(path / "documents.parquet", documents, schema)
    write_parquet(
        path / "benchmark.parquet", [(0, BENCHMARK_TEXT)], "item_id long, text string"
    )
    return str(path)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_text = random_text("clean", 300)
    other_text = random_text("other", 80)
    rows = [
        *make_edge_case_rows(),
        (20, clean_text),
        (21, replace_random_words(clean_text, 3, 0)),
        (22, f"{random_text('host', 80)} {BENCHMARK_TEXT}"),
        # Dummy password for testing.
        (23, f"{other_text} password=not.a.real.one"),
    ]
    data_dir = write_data_dir(tmp_path, rows)
    results = [read_documents(spark, data_dir)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    _, *filtered_dfs, redacted_df, packed_df = results

    assert all(df.schema == results[0].schema for df in results[:-1])
    assert [
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        for df in filtered_dfs
    ] == [
        [-5, 6, 9, 9, 10, 11, 11, 20, 21, 22, 23, 2**62, None],
        [-5, 6, 9, 11, 11, 20, 22, 23, 2**62, None],
        [-5, 6, 9, 11, 11, 20, 23, 2**62, None],
    ]
    text = f"{other_text} password=[REDACTED]"
    assert collect_sorted_rows(redacted_df.exceptAll(filtered_dfs[-1])) == [
        (23, text, len(text), "as it was")
    ]

    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    ids = np.array(
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
    )
    assert collect_sorted_rows(packed_df.filter("doc_id = 23"), "ids") == [
        (ids.tobytes(),)
    ]
    assert collect_sorted_rows(
        packed_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(redacted_df, "doc_id")


def test_pipeline_completes_when_first_stage_drops_all_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_data_dir(tmp_path, [(1, None)]))
        )
        == []
    )


def test_cli_writes_output_and_releases_intermediate_tables(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        [(1, random_text(1, 80)), (2, random_text(1, 80)), (3, random_text(3, 80))],
    )
    existing_tables = set(list_names(spark, get_shared_root(spark)))
    corpus_pipeline.main([data_dir, f"{data_dir}/packed"])

    assert collect_sorted_rows(spark.read.parquet(f"{data_dir}/packed"), "doc_id") == [
        (1,),
        (3,),
    ]
    assert read_documents(spark, data_dir).count() == 3
    new_tables = set(list_names(spark, get_shared_root(spark))) - existing_tables
    assert [name.partition("-")[0] for name in new_tables] == ["packing"]
    with pytest.raises(SystemExit):
        corpus_pipeline.main([data_dir, f"{data_dir}/packed"])
