"""Tests that retrying failed file-writing tasks neither drops nor duplicates records."""

import random
from cartilha.llm.warc import normalise_archives, read_records, write_archives
from tests.llm import corpus
from tests.support import assert_rows

TEXTS = [corpus.random_prose(random.Random(seed)) for seed in range(20)]


def test_archives_contain_each_page_once_after_retries(
    spark, tmp_path, configure, losing_tasks
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    rows = [(page_id, None, text) for page_id, text in enumerate(TEXTS)]
    pages_df = corpus.make_dataframe(
        spark, "page_id bigint, url string, html string", rows
    ).coalesce(2)
    raw_dir = f"{tmp_path}/whole"
    normalised_dir = f"{tmp_path}/split"
    assert write_archives(pages_df, raw_dir) == len(TEXTS)
    normalise_archives(spark, raw_dir, normalised_dir)
    assert_rows(
        read_records(spark, normalised_dir).selectExpr("page_id", "string(payload)"),
        list(enumerate(TEXTS)),
    )
