"""Jobs that aggregate game results into configuration summaries, player metrics and rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqgrid.functions.times import week_start
from seqgrid.games.boards import BOARD_KEY, MINESWEEPER, TWO_SEAT_GAMES
from seqgrid.games.minesweeper import play_minesweeper
from seqgrid.games.results import owner_won
from seqgrid.games.two_seat import first_seat_won
from seqgrid.operators.ratings import fit_strengths
from seqgrid.plans.running import running_count, order_within_groups, previous_row
from seqgrid.plans.scratch import materialize
from seqgrid.plans.slices import find_split_points
from seqgrid.sources.boards import (
    read_all_games,
    read_boards,
    read_clicks,
    read_boards_with_mines,
    read_two_player_games,
)
from seqgrid.sources.tables import read_table

OUTCOMES = ("win", "draw", "loss", "open")
LEADERBOARD_SIZE = 10
ACTIVITY_LOGS = (
    "cell_events",
    "page_actions",
    "offline_uploads",
    "saved_boards",
    "grid_claims",
)


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outcomes, game length and first-player win share per configuration, per game and overall."""
    outcome = F.col("outcome")
    metrics = {
        "n_boards": F.count("*"),
        **{f"n_{name}": F.count_if(outcome == name) for name in OUTCOMES},
        "decided_steps": F.sum(F.when(outcome != "open", F.col("steps"))),
        "first_seat_wins": F.count_if(first_seat_won()),
        "seat_wins": F.count("winner"),
    }
    grouped_games = read_all_games(spark, data_dir).groupBy("game", "config_id")
    per_config = materialize(
        grouped_games.agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics]
    subtotals = per_config.groupingSets(
        [["game", "config_id"], ["game"]], "game", "config_id"
    ).agg(*totals)
    # Unlike a rollup, a global aggregation returns a row even when there are no boards.
    summary = subtotals.unionByName(per_config.agg(*totals), allowMissingColumns=True)

    scope = (
        F.when(F.col("game").isNull(), "all")
        .when(F.col("config_id").isNull(), "game")
        .otherwise("config")
    )
    return summary.select(
        scope.alias("scope"),
        *("game", "config_id", "n_boards", *(f"n_{name}" for name in OUTCOMES)),
        F.try_divide("decided_steps", F.col("n_boards") - F.col("n_open")).alias(
            "avg_steps"
        ),
        F.try_divide("first_seat_wins", "seat_wins").alias("first_seat_share"),
    )


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each signup cohort, using activity from all logs.

    ``n_continued`` counts active players who were also active in the previous week. Starting from
    its signup week, a cohort has a row for every week in which any account is active.
    """
    week, cohort = F.col("week"), F.col("cohort")
    accounts = read_table(spark, data_dir, "players").withColumn(
        "cohort", week_start(F.col("joined_at"))
    )
    activity_dfs = (
        read_table(spark, data_dir, log).select("player_id", "received_at")
        for log in ACTIVITY_LOGS
    )
    active_weeks = (
        reduce(DataFrame.union, activity_dfs)
        .select("player_id", week_start(F.col("received_at")).alias("week"))
        .distinct()
        .groupBy("player_id")
        .agg(F.collect_list(week).alias("weeks"))
    )
    counts = materialize(
        accounts.join(active_weeks, "player_id")
        .withColumn("week", F.explode("weeks"))
        .groupBy(cohort, week)
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(F.array_contains("weeks", week - 7)).alias("n_continued"),
        )
    )
    observed_weeks = counts.select(F.collect_set(week)).scalar()
    cohorts = (
        accounts.groupBy(cohort)
        .agg(F.count("*").alias("n_players"))
        .withColumn("week", observed_weeks)
    )
    return (
        cohorts.withColumn("week", F.explode(week))
        .filter(week >= cohort)
        .join(counts, ["cohort", "week"], "left")
        .fillna(0, ["n_active", "n_continued"])
        .withColumn("retention", F.col("n_active") / F.col("n_players"))
    )


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest and current win streak per game. Open boards do not break a streak."""
    keys = ["player_id", "game"]
    order_by = ["opened_at", "board_id"]
    is_signed_in = F.col("player_id").isNotNull()
    finished = read_all_games(spark, data_dir).filter(
        is_signed_in & (F.col("outcome") != "open")
    )
    splits = find_split_points(
        read_boards(spark, data_dir).filter(is_signed_in), keys, order_by
    )
    ordered = order_within_groups(
        finished.select(*keys, *order_by, owner_won().alias("won")),
        keys,
        order_by,
        cuts=splits,
        drop_repeats=False,
    )
    streaks = (
        ordered.with_running(setbacks=running_count(~F.col("won")))
        .rows.groupBy(*keys, "setbacks")
        .agg(F.count("*").alias("n_boards"), F.count_if("won").alias("n_won"))
    )
    return streaks.groupBy(*keys).agg(
        F.sum("n_boards").alias("n_decided"),
        F.sum("n_won").alias("n_won"),
        F.max("n_won").alias("longest_streak"),
        F.max_by("n_won", "setbacks").alias("current_streak"),
    )


def best_time_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten fastest minesweeper winners per configuration, excluding boards whose timestamps go backwards."""
    clicks, splits = read_clicks(spark, data_dir, [MINESWEEPER])
    ordered = order_within_groups(
        clicks.select(*BOARD_KEY, "seq", "ts"), BOARD_KEY, "seq", cuts=splits
    )
    lagged = ordered.with_running(before=previous_row("ts"))
    invalid_boards = (
        lagged.rows.filter(F.col("ts") < F.col("before.ts"))
        .select(*BOARD_KEY)
        .distinct()
    )
    boards = read_boards_with_mines(spark, data_dir).filter(
        F.col("player_id").isNotNull()
    )
    wins = play_minesweeper(clicks, boards, splits).filter(F.col("outcome") == "win")

    ranked = (
        wins.join(invalid_boards, "board_id", "left_anti")
        .groupBy("config_id", "player_id")
        .agg(F.min(F.struct("seconds", "opened_at", "board_id")).alias("best"))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("config_id").orderBy("best")),
        )
        .filter(F.col("place") <= LEADERBOARD_SIZE)
    )
    leaderboard = ranked.join(
        read_table(spark, data_dir, "players"), "player_id", "left"
    )
    return leaderboard.select(
        "config_id",
        F.col("place").cast("long"),
        "player_id",
        "handle",
        "best.board_id",
        "best.seconds",
    )


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate players from their finished two-player games, adjusting for opponent strength."""
    games = read_two_player_games(spark, data_dir, TWO_SEAT_GAMES)
    rated_games = games.filter(
        (F.col("outcome") != "open") & (F.col("player_id") != F.col("opponent_id"))
    )
    score = F.when(F.col("outcome") == "draw", 0.5).otherwise(
        first_seat_won().cast("double")
    )
    return fit_strengths(rated_games, "player_id", "opponent_id", score)
