"""Corpus table schemas and readers. Each table is a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id`` and ``embedding``, preserving the stored precision of the vectors."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
