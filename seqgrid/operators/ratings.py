"""Fit Bradley-Terry strengths to the results of two-player games.

The fit state has one row per player, identified by a numeric ``node`` id. ``rating`` is the log
strength, ``surplus`` is the log-likelihood gradient (actual minus expected points), and ``slope`` is the
curvature (the negative derivative of ``surplus`` with respect to ``rating``). Only a few aggregates
are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from seqgrid.operators.graphs import connected_components
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import null_safe_join
from seqgrid.plans.slices import get_slice_rows

_MAX_NEWTON_STEPS = 100
_MAX_SOLVER_ITERATIONS = 500
# Upper bound on the relative residual when solving for a Newton step.
_MAX_RELATIVE_RESIDUAL = 0.1
# A step that changes no rating by more than this always increases the likelihood.
_SAFE_STEP_SIZE = 0.5
# Players connected by pairings with at least this many games form a cluster (the ``circle`` column).
_CLUSTER_MIN_GAMES = 100


@dataclass(frozen=True)
class _FitState:
    """Goodness of fit for a set of ratings. ``gap`` is the largest estimated remaining rating update."""

    links: DataFrame
    nodes: DataFrame
    log_likelihood: float
    gap: float


def fit_strengths(
    games: DataFrame,
    player_col: str,
    opponent_col: str,
    score: Column,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Fit strengths for players on both sides so that each player's expected points equal their actual points.

    ``score`` is the result for the player in ``player_col``, from 0 to 1. A player of strength ``a`` has an
    expected score of ``a / (a + b)`` against one of strength ``b``. As a prior, every player gets two draws
    against strength 1, which keeps the ratings finite and unique. Returns the player column, ``n_games``,
    ``points`` and ``strength``.

    Newton steps, each solved by conjugate gradients, update all players at once until every estimated update
    is below ``tolerance``. Pairings are shuffled only for these few steps, not for every solver iteration.
    """
    pairings = materialize(
        _aggregate_pairings(games, player_col, opponent_col, score.cast("double"))
    )
    rows_per_task = get_slice_rows(games.sparkSession)
    player_totals = pairings.groupBy("player").agg(
        F.sum("n_games").alias("n_games"),
        F.sum("points").alias("points"),
        F.ceil(F.count("*") / rows_per_task).alias("n_slices"),
    )
    players = materialize(
        player_totals.withColumns(
            {"node": F.monotonically_increasing_id(), "rating": F.lit(0.0)}
        )
    )
    n_pairings, max_games = (
        pairings.agg(F.count("*"), F.max("n_games")).fillna(0).first()
    )
    if max_games >= _CLUSTER_MIN_GAMES:
        players = materialize(
            null_safe_join(players, _cluster_players(pairings), ["player"])
        )
    if n_pairings:
        # Use at least two partitions, because a join would reshuffle a single partition.
        n_partitions = max(
            2,
            games.sparkSession.sparkContext.defaultParallelism,
            n_pairings // rows_per_task + 1,
        )
        players = _fit_until_converged(pairings, players, tolerance, n_partitions)
    return players.select(
        F.col("player").alias(player_col),
        "n_games",
        "points",
        F.exp("rating").alias("strength"),
    )


def _aggregate_pairings(
    games: DataFrame, player_col: str, opponent_col: str, score: Column
) -> DataFrame:
    def build_side(own_col: str, other_col: str, points: Column) -> Column:
        return F.struct(
            F.col(own_col).alias("player"),
            F.col(other_col).alias("opponent"),
            points.alias("points"),
        )

    sides = games.select(
        F.inline(
            F.array(
                build_side(player_col, opponent_col, score),
                build_side(opponent_col, player_col, 1 - score),
            )
        )
    )
    return sides.groupBy("player", "opponent").agg(
        F.count("*").alias("n_games"), F.sum("points").alias("points")
    )


def _cluster_players(pairings: DataFrame) -> DataFrame:
    frequent_pairings = pairings.filter(F.col("n_games") >= _CLUSTER_MIN_GAMES)
    edges = frequent_pairings.select(
        F.col("player").alias("a"), F.col("opponent").alias("b")
    )
    return connected_components(edges, keys=[]).toDF("player", "circle")


def _fit_until_converged(
    pairings: DataFrame, players: DataFrame, tolerance: float, n_partitions: int
) -> DataFrame:
    """Take Newton steps until the ratings converge, tightening the solver tolerance near the optimum."""
    fit = _evaluate_fit(pairings, players)
    for _ in range(_MAX_NEWTON_STEPS):
        if fit.gap < tolerance:
            return players
        rtol = max(
            min(_MAX_RELATIVE_RESIDUAL, fit.gap),
            _MAX_RELATIVE_RESIDUAL * tolerance / fit.gap,
        )
        players, fit = _backtracking_line_search(
            pairings, players, _solve_newton_step(fit, rtol, n_partitions), fit
        )
    raise RuntimeError(
        f"the ratings still change by {fit.gap} after {_MAX_NEWTON_STEPS} steps"
    )


def _evaluate_fit(pairings: DataFrame, players: DataFrame) -> _FitState:
    """Compute the gradient and curvature for every pairing and every player at the current ratings."""
    cluster_cols = ["circle"] if "circle" in players.columns else []
    ratings = players.select(
        "player", "node", "rating", "n_slices", *cluster_cols
    ).hint("merge")
    opponent_ratings = ratings.toDF(
        "opponent", *(f"opponent_{name}" for name in ratings.columns[1:])
    )
    rated_pairings = null_safe_join(
        null_safe_join(pairings, ratings, ["player"]), opponent_ratings, ["opponent"]
    )
    edges = materialize(
        rated_pairings.select(
            *("node", "opponent_node"),
            F.pmod(F.xxhash64("node"), "opponent_n_slices").alias("slice"),
            *_likelihood_terms(
                F.col("n_games"),
                F.col("points"),
                F.col("rating") - F.col("opponent_rating"),
            ),
            *(
                [(F.col("circle") == F.col("opponent_circle")).alias("is_within")]
                if cluster_cols
                else []
            ),
        )
    )
    prior_terms = players.select(
        "node",
        "n_slices",
        *cluster_cols,
        *_likelihood_terms(F.lit(2), F.lit(1.0), F.col("rating")),
    )
    aggs = [
        F.sum(name).alias(name)
        for name in ("n_slices", "surplus", "slope", "log_likelihood")
    ]
    if cluster_cols:
        external_curvature = F.when(F.col("is_within"), 0.0).otherwise(F.col("slope"))
        aggs += [
            F.max("circle").alias("circle"),
            F.sum(external_curvature).alias("outer_slope"),
        ]
    nodes, (log_likelihood, max_update) = _apply_preconditioner(
        edges.unionByName(prior_terms, allowMissingColumns=True)
        .groupBy("node")
        .agg(*aggs),
        ["surplus"],
        ["sum(log_likelihood)", "max(abs(for_surplus))"],
    )
    return _FitState(edges, nodes.drop("log_likelihood"), log_likelihood, max_update)


def _likelihood_terms(
    n_games: Column, points: Column, rating_diff: Column
) -> list[Column]:
    """Return one pairing's gradient, curvature and log-likelihood. ``rating_diff`` is player minus opponent."""
    p_win = _logistic(rating_diff)
    p_loss = _logistic(-rating_diff)
    return [
        (points * p_loss - (n_games - points) * p_win).alias("surplus"),
        (n_games * p_win * p_loss).alias("slope"),
        (
            points
            * (F.least(rating_diff, F.lit(0.0)) - F.log1p(F.exp(-F.abs(rating_diff))))
        ).alias("log_likelihood"),
    ]


def _solve_newton_step(fit: _FitState, rtol: float, n_partitions: int) -> DataFrame:
    """Solve the Newton system to a relative residual of ``rtol`` and return each node's update as ``move``.

    The edges are partitioned by opponent and cached, so conjugate gradient iterations do not reshuffle them.
    """
    edges = fit.links.select("node", "opponent_node", "slice", "slope")
    edges = edges.repartition(n_partitions, "opponent_node", "slice").persist()
    products = (
        "surplus * for_surplus",
        "direction * effect",
        "effect * for_surplus",
        "effect * for_effect",
    )
    metrics = [f"sum({product})" for product in products]
    static_cols = [
        name for name in fit.nodes.columns if name not in ("surplus", "for_surplus")
    ]
    state = fit.nodes.selectExpr(
        *static_cols, "surplus", "for_surplus AS direction", "0D AS move"
    )
    threshold = None
    try:
        # Populate the cache first: Spark only uses its partitioning once it is materialized.
        edges.count()
        for _ in range(_MAX_SOLVER_ITERATIONS):
            with_product = _with_hessian_product(state, edges).coalesce(n_partitions)
            state, (residual_sq, curvature, cross_term, product_sq) = (
                _apply_preconditioner(with_product, ["surplus", "effect"], metrics)
            )
            threshold, step_size = (
                threshold or residual_sq * rtol**2,
                residual_sq / curvature,
            )
            next_residual_sq = (
                residual_sq - 2 * step_size * cross_term + step_size**2 * product_sq
            )
            state = state.selectExpr(
                *static_cols,
                f"surplus - {step_size}D * effect AS surplus",
                f"for_surplus - {step_size}D * for_effect + {next_residual_sq / residual_sq}D * direction AS direction",
                f"move + {step_size}D * direction AS move",
            )
            if next_residual_sq <= threshold:
                break
    finally:
        edges.unpersist()
    return state.select("node", "move")


def _with_hessian_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``effect``, the Hessian of the negative log-likelihood multiplied by the ``direction`` vector.

    To handle skew, the edges to a player with too many opponents for one task are salted by ``slice``,
    and that player's direction is replicated to every slice.
    """
    directions = state.selectExpr(
        "node AS opponent_node",
        "explode(sequence(0, n_slices - 1)) AS slice",
        "direction",
    )
    joined = edges.join(directions.hint("shuffle_hash"), ["opponent_node", "slice"])
    diagonal_terms = state.selectExpr("*", "slope * direction AS effect")
    terms = diagonal_terms.unionByName(
        joined.selectExpr("node", "-slope * direction AS effect"),
        allowMissingColumns=True,
    )
    passthrough_aggs = (
        F.expr(f"max({name}) AS {name}") for name in state.columns if name != "node"
    )
    return terms.groupBy("node").agg(*passthrough_aggs, F.expr("sum(effect) AS effect"))


def _apply_preconditioner(
    nodes: DataFrame, columns: list[str], metrics: list[str]
) -> tuple[DataFrame, list[float]]:
    """Add a preconditioned ``for_<name>`` for each of ``columns``, materialize ``nodes`` and compute ``metrics``.

    Each new column approximates the rating update corresponding to the source column's points. Frequent
    opponents have tightly coupled ratings, so each cluster also gets a shared correction. Only games
    outside the cluster and the two prior draws contribute to that correction.
    """
    jacobi_exprs = [f"{name} / slope AS for_{name}" for name in columns]
    if "circle" not in nodes.columns:
        materialized, values = _materialize_with_metrics(
            nodes.selectExpr("*", *jacobi_exprs),
            metrics,
            *(f"for_{name}" for name in columns),
        )
        return materialized.selectExpr("*", *jacobi_exprs), values
    nodes = materialize(nodes)
    clustered = nodes.filter("circle IS NOT NULL")
    unclustered = nodes.filter("circle IS NULL")
    corrections = (
        F.expr(f"sum({name}) / sum(outer_slope) AS {name}_shift") for name in columns
    )
    corrected = null_safe_join(
        clustered, clustered.groupBy("circle").agg(*corrections), ["circle"]
    ).selectExpr(
        *nodes.columns,
        *(f"{name} / slope + {name}_shift AS for_{name}" for name in columns),
    )
    return _materialize_with_metrics(
        corrected.unionByName(unclustered.selectExpr("*", *jacobi_exprs)), metrics
    )


def _backtracking_line_search(
    pairings: DataFrame, players: DataFrame, updates: DataFrame, fit: _FitState
) -> tuple[DataFrame, _FitState]:
    """Update the ratings, halving the step while it exceeds ``_SAFE_STEP_SIZE`` and decreases the likelihood."""
    with_updates = players.join(updates.hint("merge"), "node")
    step_size = 1.0
    while True:
        candidate = with_updates.withColumn(
            "rating", F.col("rating") + step_size * F.col("move")
        )
        updated_players, (max_update,) = _materialize_with_metrics(
            candidate, ["max(abs(move))"], "move"
        )
        updated_fit = _evaluate_fit(pairings, updated_players)
        if not (
            step_size * max_update > _SAFE_STEP_SIZE
            and updated_fit.log_likelihood < fit.log_likelihood
        ):
            return updated_players, updated_fit
        step_size /= 2


def _materialize_with_metrics(
    df: DataFrame, metrics: list[str], *drop_cols: str
) -> tuple[DataFrame, list[float]]:
    """Materialize ``df`` without ``drop_cols``, computing the aggregate expressions ``metrics`` in the same pass."""
    observation = Observation()
    named_metrics = {f"figure_{i}": metric for i, metric in enumerate(metrics)}
    observed = df.observe(
        observation,
        *(F.expr(f"{metric} AS {name}") for name, metric in named_metrics.items()),
    )
    materialized = materialize(observed.drop(*drop_cols))
    values = observation.get
    return materialized, [values[name] for name in named_metrics]


def _logistic(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))
