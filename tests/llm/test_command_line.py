from tests.llm.support import random_text
from tests.support import collect_sorted_rows, write_parquet
from trackmill.llm.__main__ import main


def test_cli_writes_report(spark, tmp_path):
    rows = [(1, random_text(1, 60)), (2, None)]
    write_parquet(tmp_path / "documents.parquet", rows, "doc_id long, text string")
    main(["quality_verdicts", str(tmp_path), f"{tmp_path}/verdicts"])
    report_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert collect_sorted_rows(report_df, "doc_id", "kept") == [(1, True), (2, False)]
