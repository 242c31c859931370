"""Tests for running corpus jobs from the command line."""

from starloom.llm.__main__ import main
from tests.llm.support import table
from tests.support.compare import assert_rows_equal


def test_job_writes_output(spark, tmp_path):
    pages = [(1, "http://example.net/en/"), (2, "http://example.net/de/")]
    table(spark, pages, "page_id bigint, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    main(["url-verdicts", "--data", str(tmp_path), "--output", f"{tmp_path}/verdicts"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/verdicts").select("page_id", "verdict"),
        [(1, "allow"), (2, "block")],
    )
