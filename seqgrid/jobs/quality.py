"""Data quality jobs for the event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.functions.scalars import null_as_false
from seqgrid.games.boards import BOARD_KEY, LEFT, MINESWEEPER, RIGHT, n_cells, on_board
from seqgrid.plans.running import order_within_groups, min_after, previous_row
from seqgrid.plans.shapes import null_safe_join
from seqgrid.sources.boards import read_boards
from seqgrid.sources.tables import publish_table, read_table


def event_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate clicks against their boards, write the clean and quarantined rows, and return daily counts.

    Clicks are deduplicated and written with their status and duplicate count. The output is
    partitioned into ``lane=clean`` and ``lane=quarantine``, then by the day received.
    """
    raw = read_table(spark, data_dir, "cell_events")
    clicks = raw.groupBy(*raw.columns).agg((F.count("*") - 1).alias("n_repeats"))
    boards = read_table(spark, data_dir, "boards").select("board_id", "config_id")
    boards = boards.join(
        read_table(spark, data_dir, "board_configs"), "config_id", "left"
    )
    r, c = F.col("r"), F.col("c")
    status = (
        F.when(F.col("config_id").isNull(), "unknown_board")
        .when(F.col("game").isNull(), "unknown_config")
        .when(~null_as_false(F.col("button").isin(LEFT, RIGHT)), "bad_button")
        .when(r.isNull() | c.isNull(), "no_cell")
        .when(~on_board(r, c), "off_board")
        .otherwise("ok")
    )
    validated = clicks.join(boards, "board_id", "left").select(
        *clicks.columns,
        status.alias("status"),
        F.when(status == "ok", "clean").otherwise("quarantine").alias("lane"),
        F.col("received_at").cast("date").alias("day"),
    )
    published = publish_table(
        validated, output_dir, "validated_clicks", ["lane", "day"]
    )
    return published.groupBy("day", "status").agg(
        F.count("*").alias("n_events"),
        F.sum("n_repeats").alias("n_repeats"),
        F.count_distinct("board_id").alias("n_boards"),
    )


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each board's missing, duplicate and late clicks, and how often its timestamps go backwards."""
    clicks = read_table(spark, data_dir, "cell_events").select(
        *BOARD_KEY, "seq", "ts", "received_at"
    )
    window_exprs = {
        "before": previous_row("seq", "ts"),
        "next_arrival": min_after(F.col("received_at")),
    }
    gap_size = F.greatest(
        F.col("seq") - F.greatest("before.seq", F.lit(0)) - 1, F.lit(0)
    )
    metrics = {
        "n_missing": F.sum(gap_size),
        "longest_gap": F.max(gap_size),
        "n_late": F.count_if(F.col("received_at") > F.col("next_arrival")),
        "n_clock_back": F.count_if(F.col("ts") < F.col("before.ts")),
    }
    return (
        order_within_groups(clicks, BOARD_KEY, "seq")
        .with_running(**window_exprs)
        .rows.groupBy(*BOARD_KEY)
        .agg(
            F.count("*").alias("n_events"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
        .join(clicks.groupBy(*BOARD_KEY).count(), "board_id")
        .select(
            *BOARD_KEY,
            "n_events",
            (F.col("count") - F.col("n_events")).alias("n_repeats"),
            *metrics,
        )
    )


def mine_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each minesweeper board's mine count. Too many mines make it unwinnable; too few cause an early win."""
    boards = read_boards(spark, data_dir, [MINESWEEPER]).select(
        *BOARD_KEY, "mine_count", n_cells().alias("n_cells")
    )
    draws = (
        read_table(spark, data_dir, "mine_draws")
        .groupBy(*BOARD_KEY, "cell_offset")
        .count()
    )
    is_in_bounds = null_as_false(F.col("cell_offset").between(0, F.col("n_cells") - 1))
    metrics = {
        "n_mines": F.count_if(is_in_bounds),
        "n_unusable": F.count_if(~is_in_bounds),
        "n_repeats": F.sum(F.col("count") - 1),
    }
    mine_counts = (
        null_safe_join(draws, boards, BOARD_KEY, "inner")
        .groupBy(*BOARD_KEY)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    count_diff = F.col("n_mines") - F.col("mine_count")
    status = (
        F.when(count_diff < 0, "too_few")
        .when(count_diff > 0, "too_many")
        .otherwise("ok")
        .alias("status")
    )
    audited = boards.join(mine_counts, "board_id", "left").fillna(0, list(metrics))
    return audited.select(*BOARD_KEY, status, "mine_count", *metrics)
