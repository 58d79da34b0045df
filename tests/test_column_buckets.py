"""Tests that column-wise summaries match summaries of unpivoted data."""

from riskloom.operators import summaries
from riskloom.operators.preprocessing import scaling_statistics
from tests.helpers import assert_same_rows, get_physical_plan


def test_column_summaries_match_long_format_without_unpivoting(spark):
    df = spark.range(1000, numPartitions=3).selectExpr(
        "IF(id % 7 = 0, NULL, pow(id - 400, 3)) AS skewed",
        "id % 3 AS tied",
        "0D AS constant",
        "double(NULL) AS empty",
    )
    expected_df = summaries.summarize(
        summaries.unpivot_columns(df, df.columns), ["column_name"], summaries.QUARTILES
    )
    assert_same_rows(
        summaries.summarize_columns(df, df.columns, summaries.QUARTILES), expected_df
    )
    assert "Expand" not in get_physical_plan(scaling_statistics(df, df.columns))
