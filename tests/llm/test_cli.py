"""Tests for the LLM job CLI. The email address is synthetic."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskloom.llm import cli
from riskloom.llm.tables import read_corpus_table
from tests.llm.corpus import make_documents


def test_job_writes_output_and_does_not_overwrite_existing_directory(spark, tmp_path):
    make_documents(spark, [(1, "write to ann@example.org"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    args = ["redacted_documents", str(tmp_path), f"{tmp_path}/out"]
    cli.main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(args)
    output_df = spark.read.parquet(f"{tmp_path}/out").select(
        "doc_id", "text", "n_chars"
    )
    assert sorted(output_df.collect()) == [(1, "write to <EMAIL>", 16), (2, "", 0)]


def test_chat_examples_include_every_turn(spark, small_data, tmp_path):
    cli.main(["chat_examples", small_data, f"{tmp_path}/out"])
    n_turns = spark.read.parquet(f"{tmp_path}/out").agg(F.sum("n_turns")).first()[0]
    assert n_turns == read_corpus_table(spark, small_data, "conversations").count()
