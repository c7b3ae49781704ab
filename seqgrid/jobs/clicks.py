"""Raw click log jobs that do not depend on game rules: heat maps, sampling, timing and player behavior."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqgrid.functions.scalars import distinct_sketch, null_as_false
from seqgrid.functions.times import midnight, seconds_between, whole_units
from seqgrid.games.boards import BOARD_KEY, LEFT, n_cells, filter_in_bounds_clicks
from seqgrid.operators import grids, masks, sessions
from seqgrid.operators.sequences import drop_repeats, tally_distinct
from seqgrid.plans.running import order_within_groups, last_non_null, previous_row
from seqgrid.plans.shapes import null_safe_join
from seqgrid.plans.slices import find_split_points
from seqgrid.sources.boards import read_boards
from seqgrid.sources.tables import publish_table, read_table

LOG_START = date(2025, 3, 3)
HOURS_PER_DAY = 24
SAMPLE_SIZE = 10
BURST_GAP_SECONDS = 1
BURST_MIN_CLICKS = 3
MIN_PATH_SUPPORT_DIVISOR = 200
DAYS_PER_WEEK = 7

# Accuracy for percentile_approx; the relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def bin_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a day-by-hour heat map of click and board counts for each button."""
    start = midnight(LOG_START)
    clicks = read_table(spark, data_dir, "cell_events").filter(F.col("ts") >= start)
    click_counts = tally_distinct(
        clicks,
        ["button", whole_units(start, F.col("ts"), "hour").alias("hour"), "board_id"],
        "seq",
    )
    aggregates = [
        F.sum("n").alias("n_events"),
        F.count_distinct("board_id").alias("n_boards"),
    ]
    return grids.bin_to_grid(
        click_counts, ["button"], F.col("hour"), HOURS_PER_DAY, aggregates
    )


def pivot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot click counts to one row per player and day, with one column per hour."""
    cell_key = [
        "player_id",
        F.col("ts").cast("date").alias("r"),
        F.hour("ts").alias("c"),
    ]
    click_counts = tally_distinct(
        read_table(spark, data_dir, "cell_events"), [*cell_key, "board_id"], "seq"
    )
    pivoted = grids.pivot_grid(
        click_counts,
        ["player_id"],
        F.sum("n"),
        HOURS_PER_DAY,
        fill=0,
        column_name="h{:02}".format,
    )
    return pivoted.withColumnRenamed("r", "day")


def densify_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks on every cell of every board, filling unclicked cells with 0."""
    cell_key = [*BOARD_KEY, "r", "c"]
    clicks = drop_repeats(
        read_table(spark, data_dir, "cell_events").select(*cell_key, "seq"),
        BOARD_KEY,
        "seq",
    )
    click_counts = clicks.groupBy(*cell_key).agg(F.count("*").alias("n_clicks"))
    boards = read_boards(spark, data_dir).select(*BOARD_KEY, "height", "width")
    dense_grid = grids.densify_grid(
        click_counts, BOARD_KEY, F.col("height"), F.col("width"), "n_clicks", 0, boards
    )
    return dense_grid.select(*cell_key, "n_clicks")


def click_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a left-click heat map per configuration, mark above-average cells and count marked neighbors."""
    left_clicks = read_table(spark, data_dir, "cell_events").filter(
        F.col("button") == LEFT
    )
    click_counts = (
        tally_distinct(left_clicks, [*BOARD_KEY, "r", "c"], "seq")
        .join(read_table(spark, data_dir, "boards"), "board_id")
        .groupBy("config_id", "r", "c")
        .agg(F.sum("n").alias("n_clicks"))
    )
    configs = read_table(spark, data_dir, "board_configs")
    dense_grid = grids.densify_grid(
        click_counts,
        ["config_id"],
        F.col("height"),
        F.col("width"),
        "n_clicks",
        0,
        configs,
    )
    is_hot = F.col("n_clicks") * n_cells() > F.sum("n_clicks").over(
        Window.partitionBy("config_id")
    )
    heat_map = dense_grid.select(
        "config_id", "r", "c", "n_clicks", is_hot.alias("is_hot")
    )
    return grids.neighbor_count(
        heat_map, ["config_id"], F.col("is_hot"), "n_hot_neighbors"
    )


def sample_exact(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Draw a reproducible sample of ten distinct clicks per player."""
    click_key = [*BOARD_KEY, "seq"]
    clicks = read_table(spark, data_dir, "cell_events").select("player_id", *click_key)
    click_counts = tally_distinct(clicks, ["player_id", *BOARD_KEY], "seq")
    group_sizes = click_counts.groupBy("player_id").agg(F.sum("n").alias("group_size"))
    sampled = masks.sample_exact(
        drop_repeats(clicks, BOARD_KEY, "seq"),
        ["player_id"],
        click_key,
        SAMPLE_SIZE,
        seed,
    )
    return null_safe_join(sampled, group_sizes, ["player_id"]).select(
        "player_id", "draw_no", "group_size", *click_key
    )


def sessionize_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's clicks, starting a new session whenever the game changes."""
    order_by = ["ts", "board_id", "seq"]
    clicks = read_table(spark, data_dir, "cell_events").select("player_id", *order_by)
    with_game = clicks.join(
        read_boards(spark, data_dir).select("board_id", "game"), "board_id", "left"
    )
    split_points = find_split_points(clicks, ["player_id"], order_by)
    sessionized = sessions.sessionize_on_change(
        with_game, ["player_id"], order_by, "game", cuts=split_points
    )
    return sessionized.groupBy("player_id", "session_no", "game").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("n_events"),
        F.count_distinct("board_id").alias("n_boards"),
    )


def repeat_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more identical clicks, which suggest frustration or a stuck button."""
    click_columns = ["button", "r", "c"]
    clicks = read_table(spark, data_dir, "cell_events").select(
        *BOARD_KEY, "seq", "ts", *click_columns
    )
    previous = F.col("before")
    is_repeat = (
        (previous.r == F.col("r"))
        & (previous.c == F.col("c"))
        & (previous.button == F.col("button"))
    )
    continues_burst = is_repeat & seconds_between(previous.ts, F.col("ts")).between(
        0, BURST_GAP_SECONDS
    )
    return (
        order_within_groups(clicks, BOARD_KEY, "seq")
        .with_running(before=previous_row("ts", *click_columns))
        .with_columns(continues=null_as_false(continues_burst))
        .with_running(
            start_seq=last_non_null(F.when(~F.col("continues"), F.col("seq")))
        )
        .rows.filter("continues")
        .groupBy(*BOARD_KEY, "start_seq", *click_columns)
        .agg(F.max("seq").alias("end_seq"), (F.count("*") + 1).alias("n_clicks"))
        .filter(F.col("n_clicks") >= BURST_MIN_CLICKS)
        .select(*BOARD_KEY, "start_seq", "end_seq", *click_columns, "n_clicks")
    )


def approx_think_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time between clicks, per game and device."""
    clicks = read_table(spark, data_dir, "cell_events").select(*BOARD_KEY, "seq", "ts")
    with_previous = (
        order_within_groups(clicks, BOARD_KEY, "seq")
        .with_running(before=previous_row("ts"))
        .rows
    )
    gaps = with_previous.select(
        *BOARD_KEY, seconds_between(F.col("before.ts"), F.col("ts")).alias("gap")
    ).filter("gap >= 0")
    devices = read_table(spark, data_dir, "players").select("player_id", "device")
    boards = read_boards(spark, data_dir).join(devices, "player_id", "left")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("gap", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        gaps.join(boards, "board_id")
        .groupBy("game", "device")
        .agg(
            F.count("*").alias("n_gaps"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def approx_frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movement patterns over three consecutive left clicks with at least 0.5% support per game.

    Board sizes bound the number of distinct patterns, so counts are exact and no sketch is needed.
    """
    r, c = F.col("r"), F.col("c")
    clicks = (
        read_table(spark, data_dir, "cell_events")
        .filter(F.col("button") == LEFT)
        .select(*BOARD_KEY, "seq", r, c)
    )
    in_bounds_clicks = filter_in_bounds_clicks(
        clicks, read_boards(spark, data_dir), "game"
    )
    paths = (
        order_within_groups(
            in_bounds_clicks,
            BOARD_KEY,
            "seq",
            cuts=find_split_points(clicks, BOARD_KEY, "seq"),
        )
        .with_running(second=previous_row("r", "c"))
        .with_running(first=previous_row("second.r", "second.c"))
        .rows.filter(F.col("first.r").isNotNull())
    )
    first, second = F.col("first"), F.col("second")
    deltas = {
        "dr1": second.r - first.r,
        "dc1": second.c - first.c,
        "dr2": r - second.r,
        "dc2": c - second.c,
    }
    return (
        paths.withColumns(deltas)
        .groupBy("game", *deltas)
        .agg(F.count("*").alias("n_estimate"))
        .withColumn("n_paths", F.sum("n_estimate").over(Window.partitionBy("game")))
        .filter(F.col("n_estimate") * MIN_PATH_SUPPORT_DIVISOR >= F.col("n_paths"))
        .select("game", *deltas, "n_paths", "n_estimate")
    )


def approx_active_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and trailing seven-day active players per game from one stored HLL sketch per game and day."""
    clicks = read_table(spark, data_dir, "cell_events").filter(
        F.col("player_id").isNotNull()
    )
    player_activity = clicks.select(
        "board_id", "player_id", F.col("ts").cast("date").alias("day")
    ).distinct()
    daily_sketches = (
        player_activity.join(
            read_boards(spark, data_dir).select("board_id", "game"), "board_id"
        )
        .groupBy("game", "day")
        .agg(distinct_sketch("player_id").alias("players"))
    )
    stored_sketches = publish_table(daily_sketches, output_dir, "daily_player_sketches")

    is_same_day = F.col("days_later") == 0
    return (
        stored_sketches.withColumn(
            "days_later", F.explode(F.lit(list(range(DAYS_PER_WEEK))))
        )
        .groupBy("game", F.date_add("day", "days_later").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("players"))).alias(
                "players_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players_week"),
        )
        .filter(F.col("players_day").isNotNull())
    )
