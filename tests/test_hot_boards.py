"""Check that clicks for a skewed board key are distributed across tasks, even with auto broadcast joins disabled."""

from datetime import timedelta

import pytest

from seqgrid.jobs.catalog import all_jobs
from seqgrid.plans.slices import SLICE_ROWS_SETTING
from seqgrid.sources.streams import BACKLOG_BATCHES_SETTING
from tests.awkward_tables import START
from tests.support import settings, task_log, write_parquet_rows

HOT_CLICKS = 32_000
N_FILES = 8

# Cluster thresholds scaled down to the size of the test data.
SMALL_CLUSTER_SETTINGS = {
    SLICE_ROWS_SETTING: "1000",
    BACKLOG_BATCHES_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def write_clicks(data_dir, name, board_ids_and_seqs):
    """Write repeated clicks on one cell: left clicks for even board IDs (gravity), right for odd (minesweeper)."""
    clicks = [
        (
            board_id,
            seq,
            None,
            START + timedelta(seconds=seq),
            START,
            ("left", "right")[board_id % 2],
            0,
            0,
        )
        for board_id, seq in board_ids_and_seqs
    ]
    write_parquet_rows(
        data_dir / "cell_events.parquet" / f"{name}.parquet", "cell_events", clicks
    )


@pytest.mark.parametrize(
    "name",
    [
        "click_verdict_shares",
        "minesweeper_click_verdicts",
        "stream_capped_toggle",
        "stream_mark_game_results",
    ],
)
def test_skewed_board_is_distributed_across_tasks(spark, tmp_path, name):
    data_dir = tmp_path / "in"
    static_tables = {
        "board_configs": [(0, "gravity", 8, 10, 4, 0), (1, "minesweeper", 9, 9, 0, 10)],
        "boards": [
            (board_id, board_id % 2, None, None, START) for board_id in range(100)
        ],
        "mine_draws": [],
    }
    for table, rows in static_tables.items():
        write_parquet_rows(data_dir / f"{table}.parquet", table, rows)
    clicks = [
        (board_id, seq)
        for board_id in range(100)
        for seq in range(HOT_CLICKS if board_id < 2 else 20)
    ]
    for n in range(N_FILES):
        write_clicks(data_dir, n, clicks[n::N_FILES])

    with settings(spark, SMALL_CLUSTER_SETTINGS), task_log(
        spark, tmp_path / "events"
    ) as tasks:
        job_dirs = [str(data_dir)]
        if name.startswith("stream"):
            job_dirs.append(str(tmp_path / "out"))
            all_jobs()[name](spark, *job_dirs)
            write_clicks(data_dir, "later", [(0, HOT_CLICKS), (1, HOT_CLICKS)])
        all_jobs()[name](spark, *job_dirs).write.format("noop").mode("overwrite").save()
    assert 0 < max(task.rows_shuffled for task in tasks) < 0.6 * HOT_CLICKS
