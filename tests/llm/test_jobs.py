"""End-to-end tests for the jobs and the pipeline on full tables."""

import random
import zlib

import pytest
from pyspark.sql import functions as F
from cartilha.definitions import load_sql_definition
from cartilha.llm.__main__ import main
from cartilha.sources.extracts import read_extract
from tests.llm import corpus
from tests.support import assert_rows, connect, data_folder

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no documents")
    for name, schema in TABLE_SCHEMAS.items():
        corpus.make_dataframe(spark, schema, []).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_archived_pages_match_sql_definition(spark, tmp_path):
    pages_df = read_extract(spark, data_folder("sf0.001"), "pages")
    pages_df.union(
        pages_df.withColumn("page_id", F.col("page_id") + 1000)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    with connect(str(tmp_path)) as connection:
        connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view(
            "pages"
        )
        expected = connection.sql(load_sql_definition("archived_pages")).fetchall()
    output_path = f"{tmp_path}/result"
    archive_dir = tmp_path / "archives"
    main(
        [
            "archived_pages",
            "--input",
            str(tmp_path),
            "--output",
            output_path,
            "--files",
            str(archive_dir),
        ]
    )
    assert_rows(spark.read.parquet(output_path), expected)
    assert list(archive_dir.glob("*.warc.gz.index"))
