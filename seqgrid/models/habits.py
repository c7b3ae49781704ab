"""Click behavior models: play style clustering, bot detection and cheat detection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.scalars import null_as_false, share
from seqgrid.functions.times import seconds_between
from seqgrid.games.boards import BOARD_KEY, RIGHT
from seqgrid.models.logistic import fit_logistic_regression
from seqgrid.plans.running import running_count, order_within_groups, previous_row
from seqgrid.plans.scratch import materialize
from seqgrid.plans.slices import SplitPoints

STYLE_FEATURES = ("fast_share", "flag_share", "repeat_share")

_NUM_FOLDS = 3
_PLAYERS_PER_TASK = 1_000_000
# Added to each gap to avoid log(0) when timestamps are equal.
_GAP_FLOOR_SECONDS = 0.05
# Weight of the timing z-score relative to the luck z-score, as timing is the weaker cheating signal.
_TIMING_WEIGHT = 0.5


def with_click_gaps(clicks: DataFrame, cuts: SplitPoints | None = None) -> DataFrame:
    """Compare each deduplicated click with the previous click on the same board.

    Adds ``gap`` in seconds (null for the first click), ``log_gap`` for non-negative gaps, and
    ``is_same_cell``.
    """
    columns = [*BOARD_KEY, "seq", "player_id", "ts", "button", "r", "c"]
    ordered = order_within_groups(clicks.select(*columns), BOARD_KEY, "seq", cuts=cuts)
    lagged = ordered.with_running(before=previous_row("ts", "r", "c"))
    gap = seconds_between(F.col("before.ts"), F.col("ts"))
    return lagged.rows.select(
        *columns,
        gap.alias("gap"),
        F.when(gap >= 0, F.log(gap + _GAP_FLOOR_SECONDS)).alias("log_gap"),
        null_as_false(
            (F.col("r") == F.col("before.r")) & (F.col("c") == F.col("before.c"))
        ).alias("is_same_cell"),
    )


def cluster_play_styles(paced: DataFrame, n_styles: int, min_pairs: int) -> DataFrame:
    """Cluster players by their standardized rates of fast clicks, flag clicks and same-cell clicks."""
    players = materialize(
        paced.dropna(subset=["player_id", "gap"])
        .groupBy("player_id")
        .agg(
            F.count("*").alias("n_pairs"),
            share(F.col("gap") < 1).alias("fast_share"),
            share(F.col("button") == RIGHT).alias("flag_share"),
            share(F.col("is_same_cell")).alias("repeat_share"),
        )
        .filter(F.col("n_pairs") >= min_pairs)
        .drop("n_pairs")
    )
    return players.withColumn("style", _fit_kmeans(players, STYLE_FEATURES, n_styles))


def predict_bot_probability(
    paced: DataFrame, players: DataFrame, min_events: int
) -> DataFrame:
    """Predict ``p_bot`` for each active account, training on accounts with a ``reviewed_bot`` label.

    Bots click at regular intervals and rarely click the same cell twice. Accounts are assigned to
    folds by a hash of their behavioral features and scored out-of-fold, so a score depends on
    neither the account's own label nor its id.
    """
    cell_change_log_gap = F.when(~F.col("is_same_cell"), F.col("log_gap"))
    features = {
        "mean_log_gap": F.avg("log_gap"),
        "log_gap_spread": F.stddev_pop("log_gap"),
        "moving_gap_spread": F.stddev_pop(cell_change_log_gap),
        "fast_share": share(F.col("gap") < 1),
        "flag_share": share(F.col("button") == RIGHT),
        "repeat_share": share(F.col("is_same_cell")),
    }
    accounts = materialize(
        paced.groupBy("player_id")
        .agg(
            F.count("*").alias("n_events"),
            *(F.round(value, 6).alias(name) for name, value in features.items()),
        )
        .filter(F.col("n_events") >= min_events)
        .fillna(0.0, list(features))
        .join(players.select("player_id", "reviewed_bot"), "player_id")
    )
    fold = F.pmod(F.xxhash64("n_events", "fast_share"), _NUM_FOLDS)
    labeled = accounts.filter(F.col("reviewed_bot").isNotNull())
    fold_probabilities = [
        fit_logistic_regression(
            labeled.filter(fold != n), list(features), "reviewed_bot", penalty=0.01
        )
        for n in range(_NUM_FOLDS)
    ]
    return accounts.select(
        "player_id",
        "n_events",
        "reviewed_bot",
        F.array(*fold_probabilities)[fold].alias("p_bot"),
    )


def rank_suspects(reveals: DataFrame, paced: DataFrame) -> DataFrame:
    """Rank players with at least one guess by the evidence that they know the mine locations.

    ``reveals`` is the output of ``classify_reveals``, and ``paced`` holds the click for each reveal.
    ``luck_z`` measures how far a player's mine hits fall below the population baseline for guesses
    with the same configuration, actual mine count and number of adjacent hints. ``haste_z`` measures
    how much less the player slows down for a guess than others do. ``score`` combines both into a
    weighted z-score, ``rank`` orders players by descending score, and ``n_guesses`` is the sample
    size.
    """
    cell_key = [*BOARD_KEY, "r", "c"]
    timed_reveals = reveals.withColumn("n_mines", F.size("mines")).join(
        paced.select(*cell_key, "log_gap"), cell_key, "left"
    )
    stratum_key = ["config_id", "n_mines", "is_guess", "n_hints"]
    aggregations = {
        "n": F.count("*"),
        "hits": F.count_if("is_hit"),
        "n_timed": F.count("log_gap"),
        "pause": F.sum("log_gap"),
        "pause_squared": F.sum(F.col("log_gap") ** 2),
    }
    player_stats = materialize(
        timed_reveals.groupBy("player_id", *stratum_key).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
    )
    mean_log_gap = F.try_divide(F.sum("pause"), F.sum("n_timed"))
    baselines = player_stats.groupBy(*stratum_key).agg(
        (F.sum("hits") / F.sum("n")).alias("risk"),
        mean_log_gap.alias("usual_pause"),
        (
            F.try_divide(F.sum("pause_squared"), F.sum("n_timed")) - mean_log_gap**2
        ).alias("pause_variance"),
    )

    is_guess = F.col("is_guess")
    n = F.col("n")
    risk = F.col("risk")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value))

    def estimate_gap_residual(condition: Column) -> tuple[Column, Column]:
        n_timed = sum_if(condition, F.col("n_timed"))
        mean = F.try_divide(
            sum_if(condition, F.col("pause") - F.col("n_timed") * F.col("usual_pause")),
            n_timed,
        )
        return mean, F.try_divide(
            sum_if(condition, F.col("n_timed") * F.col("pause_variance")), n_timed**2
        )

    expected_hits = sum_if(is_guess, n * risk)
    (guess_residual, guess_variance), (safe_residual, safe_variance) = (
        estimate_gap_residual(is_guess),
        estimate_gap_residual(~is_guess),
    )
    scored = (
        player_stats.filter(F.col("player_id").isNotNull())
        .join(baselines, stratum_key)
        .groupBy("player_id")
        .agg(
            sum_if(is_guess, n).alias("n_guesses"),
            F.sum("hits").alias("n_hits"),
            F.round(expected_hits, 6).alias("expected_hits"),
            _z_score(
                expected_hits - F.sum("hits"), sum_if(is_guess, n * risk * (1 - risk))
            ).alias("luck_z"),
            _z_score(
                safe_residual - guess_residual, guess_variance + safe_variance
            ).alias("haste_z"),
        )
        .filter(F.col("n_guesses") > 0)
        .withColumn(
            "score",
            (F.col("luck_z") + _TIMING_WEIGHT * F.col("haste_z"))
            / math.hypot(1, _TIMING_WEIGHT),
        )
    )
    ranking_input = materialize(scored).withColumns(
        {"_all": F.lit(0), "_innocence": -F.col("score")}
    )
    ranked = order_within_groups(
        ranking_input, "_all", ["_innocence", "player_id"], drop_repeats=False
    )
    return ranked.with_running(rank=running_count(F.lit(True))).rows.select(
        "rank", *scored.columns
    )


def _z_score(difference: Column, variance: Column) -> Column:
    return F.when(
        variance > 1e-12, F.round(difference / F.sqrt(variance), 6)
    ).otherwise(0.0)


def _fit_kmeans(players: DataFrame, features: Sequence[str], k: int) -> Column:
    """Fit k-means on the standardized features and return an expression for the nearest centroid's index."""
    moments = (
        F.struct(F.round(F.avg(name), 9), F.round(F.stddev_pop(name), 9))
        for name in features
    )
    n_players, *feature_stats = players.agg(F.count("*"), *moments).first()
    if not n_players:
        return F.lit(0).cast("long")
    scaled_features = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, feature_stats)
    ]

    # Initialization samples rows by position, so fix the partitioning and sort order for reproducibility.
    n_partitions = math.ceil(n_players / _PLAYERS_PER_TASK)
    partitioned = players.repartition(n_partitions, "player_id").sortWithinPartitions(
        "player_id"
    )
    model = KMeans(k=k, seed=0, maxIter=100, tol=1e-3).fit(
        partitioned.select(array_to_vector(F.array(*scaled_features)).alias("features"))
    )
    centers = sorted(center.round(9).tolist() for center in model.clusterCenters())
    distances = F.array(
        *(
            sum((x - coord) ** 2 for x, coord in zip(scaled_features, center))
            for center in centers
        )
    )
    return F.array_position(distances, F.array_min(distances)) - 1
