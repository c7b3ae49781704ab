"""Tests that streaming jobs match batch results regardless of arrival order and across restarts."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seqgrid.jobs import streams
from seqgrid.sources.commits import CommitLog
from seqgrid.streaming.live import maintain_decisions
from tests.awkward_tables import START
from tests.support import assert_same_rows, task_log, write_parquet_rows, write_tables

STREAMED_TABLES = {
    "stream_first_write_wins": "grid_claims",
    "stream_first_run": "grid_claims",
    "stream_session_outcome": "events",
    "stream_capped_toggle": "cell_events",
    "stream_mark_game_results": "cell_events",
    "stream_minesweeper_results": "cell_events",
    "stream_visit_rounds": "page_actions",
    "stream_click_activity": "cell_events",
    "stream_idle_sessions": "cell_events",
}


def test_late_claim_retracts_alert_and_new_claim_raises_it_again(spark, tmp_path):
    def process_batch(batch_id, *claims):
        rows = [(1, seq, 0, c, label, None, START) for seq, c, label in claims]
        write_parquet_rows(
            tmp_path / "in" / "grid_claims.parquet" / f"{batch_id}.parquet",
            "grid_claims",
            rows,
        )
        return streams.stream_first_run(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    assert_same_rows(
        process_batch(0, (10, 0, 0), (11, 1, 0), (12, 2, 0), (13, 3, 0)),
        [(1, 0, 13, 0, 3)],
    )
    assert_same_rows(process_batch(1, (5, 0, 1)), [])
    assert_same_rows(process_batch(2, (14, 4, 0), (10, 0, 0)), [(1, 0, 14, 0, 4)])


def test_single_file_source_reads_appended_rows_and_rejects_truncation(spark, tmp_path):
    claims = [
        (1, seq, 0, c, 0, None, START)
        for seq, c in [(5, 0), (6, 1), (7, 2), (1, 0), (8, 3), (9, 4)]
    ]

    def run_stream(n_claims):
        data_dir = write_tables(tmp_path / "in", grid_claims=claims[:n_claims])
        return streams.stream_first_write_wins(
            spark, data_dir, str(tmp_path / "out")
        ).select("c", "seq")

    assert_same_rows(run_stream(3), [(0, 5), (1, 6), (2, 7)])
    assert_same_rows(run_stream(6), [(0, 1), (1, 6), (2, 7), (3, 8), (4, 9)])
    with pytest.raises(ValueError, match="lost rows"):
        run_stream(5)


def test_rows_scanned_by_small_batch_stay_bounded_as_history_grows(spark, tmp_path):
    def make_large_batch(version):
        return spark.range(0, 10_000, 1, 1).selectExpr(
            f"id * 100 + {version} AS key", f"{version}L AS seq"
        )

    def compute_decisions(history_df, _):
        return (
            history_df.groupBy("key")
            .agg(F.max("seq").alias("decided_at"))
            .filter("decided_at = 999")
        )

    small_batch_df = spark.range(0, 10**6, 400_000, 1).selectExpr(
        "id AS key", "999L AS seq"
    )
    schema = StructType.fromDDL("key long, decided_at long")
    history_log = CommitLog(
        spark, str(tmp_path / "history"), small_batch_df.schema, "key"
    )
    rows_scanned = []
    for version in range(33):
        if version not in (3, 32):
            history_log.commit(version, make_large_batch(version))
            continue
        history_log.commit(version, small_batch_df)
        sink = maintain_decisions(
            small_batch_df,
            ["key"],
            "seq",
            "decided_at",
            schema,
            compute_decisions,
            str(tmp_path),
        )
        with task_log(spark, tmp_path / f"events-{version}") as tasks:
            sink.apply_batch(
                small_batch_df.withColumn("key", F.col("key") + version), version
            )
        rows_scanned.append(sum(task.rows_scanned for task in tasks))

    assert sink.read().count() == 6
    assert 0 < rows_scanned[0] < 10_000 and rows_scanned[1] < 1.5 * rows_scanned[0]


def test_deduplicates_late_events_without_state_store(spark, tmp_path):
    data_dir = tmp_path / "in"
    clicks = [
        (1, n, 7, START + timedelta(minutes=n), START + timedelta(days=n), "left", 0, 0)
        for n in range(3)
    ]
    for batch_id, batch in enumerate([clicks[:1] * 2, clicks[1:], clicks]):
        write_parquet_rows(
            data_dir / "cell_events.parquet" / f"{batch_id}.parquet",
            "cell_events",
            batch,
        )
    sessions_df = streams.stream_idle_sessions(
        spark, str(data_dir), str(tmp_path / "out")
    )

    assert_same_rows(sessions_df, [(7, START, START + timedelta(minutes=2), 3)])
    assert not list(tmp_path.glob("out/*/checkpoint/state"))
