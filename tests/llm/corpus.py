"""Synthetic text and DataFrame helpers for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.sizing import create_small_dataframe


def make_words(seed: int, count: int) -> list[str]:
    """Generate random words that are very unlikely to collide across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(5, 9)))
        for _ in range(count)
    ]


def make_text(seed: int, count: int) -> str:
    return " ".join(make_words(seed, count))


def make_documents(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Build a (doc_id, text) DataFrame, adding columns set to 'extra' to test for name collisions."""
    return with_extra_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string"),
        *extra_columns
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.coalesce(2).withColumns({name: lit("extra") for name in names})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
