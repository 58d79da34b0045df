"""Streaming results match batch results regardless of arrival order, restarts and replays."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.plans import streams, streams_sql
from riskloom.sizing import create_small_dataframe
from riskloom.sources.tables import SCHEMAS
from riskloom.streaming.upsert import UpsertTable
from tests.helpers import assert_same_rows, run_sql

STREAMS = {
    streams.score_applicant_stream: ("form_messages", streams_sql.MESSAGE_DECISIONS),
    streams.feature_table_upsert_stream: (
        "sheet_rows",
        streams_sql.CURRENT_FEATURE_TABLE,
    ),
    streams.latest_decision_stream: ("applications", streams_sql.LATEST_DECISIONS),
    streams.daily_risk_band_stream: ("applications", streams_sql.DAILY_RISK_BANDS),
    streams.running_metrics_stream: ("holdout_scores", streams_sql.RUNNING_METRICS),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_batch_with_out_of_order_duplicate_and_replayed_input(
    spark, small_data, tmp_path, job
):
    source, reference_sql = STREAMS[job]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    (input_dir / f"{source}.parquet").mkdir(parents=True)
    for name in (name for name in SCHEMAS if name.startswith("saved_")):
        pq.write_table(
            pq.read_table(f"{small_data}/{name}.parquet"), input_dir / f"{name}.parquet"
        )

    source_table = pq.read_table(f"{small_data}/{source}.parquet")
    order = np.random.default_rng(8).permutation(len(source_table))
    for batch_id, row_indices in enumerate(np.array_split(np.r_[order, order[:40]], 3)):
        pq.write_table(
            source_table.take(row_indices),
            input_dir / f"{source}.parquet" / f"{batch_id}.parquet",
        )
        result_df = job(spark, str(input_dir), str(output_dir))
        if batch_id == 1:
            # Simulate a crash after writing this batch but before committing it to the checkpoint.
            for commit_file in output_dir.glob("streams/*/checkpoint/commits/*1*"):
                commit_file.unlink()
    assert_same_rows(result_df, run_sql(reference_sql, small_data))


def test_snapshots_keep_latest_row_and_reads_ignore_uncommitted_batches(
    spark, tmp_path
):
    batches = [
        [("a", 5), ("b", 1), ("b", 2)],
        [("a", 3), ("c", 1)],
        [("b", 7)],
        [("c", 0), ("d", 4)],
    ]
    batches = [
        create_small_dataframe(spark, rows, "key string, version int")
        for rows in batches
    ]
    table = UpsertTable(
        str(tmp_path), batches[0].schema, ["key"], ["version"], batches_per_snapshot=2
    )
    assert table.read(spark).isEmpty()
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(batches[batch_id], batch_id)
    assert dict(table.read(spark).collect()) == {"a": 5, "b": 7, "c": 1, "d": 4}
    assert {
        path.split("/")[-2].lstrip("0") for path in table.read(spark).inputFiles()
    } == {"2-snapshot", "3-changes"}

    next(tmp_path.glob("*3-changes/_SUCCESS")).unlink()
    assert dict(table.read(spark).collect()) == {"a": 5, "b": 7, "c": 1}
