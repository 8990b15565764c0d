"""In-process tests for the corpus CLI."""

from __future__ import annotations

from shelfmart.llm.__main__ import main
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, generate_text


def test_job_writes_output_as_parquet(spark, tmp_path):
    documents(spark, [(1, generate_text(99)), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["quality_verdicts", str(tmp_path), str(tmp_path / "verdicts")])
    output_df = spark.read.parquet(str(tmp_path / "verdicts"))
    assert_rows_equal(output_df.select("doc_id", "kept"), [(1, True), (2, False)])
