"""Check that approximate jobs match the exact results within their stated tolerances."""

import math
from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqgrid.jobs.clicks import approx_active_players, approx_think_time
from seqgrid.jobs.definitions import sql_definition
from seqgrid.jobs.players import player_strength
from seqgrid.jobs.saves import similar_saved_boards
from seqgrid.jobs.two_seat import approx_distinct_positions
from seqgrid.operators import fit_strengths, similar_sets, similarity
from seqgrid.plans.slices import SLICE_ROWS_SETTING
from tests.support import played_boards, run_query, settings, task_log


def approx_count(true_count):
    return pytest.approx(true_count, rel=0.05, abs=2)


def all_similar_pairs(sets, threshold):
    pairs = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    }
    return {(*pair, jaccard) for pair, jaccard in pairs.items() if jaccard >= threshold}


def assert_high_recall_no_false_positives(actual, expected):
    assert len(actual) == len(set(actual)) >= math.floor(0.95 * len(expected)) > 0
    assert set(actual) <= expected


def assert_ratings_fit_games(games, ratings):
    strengths = {row[0]: row.strength for row in ratings}
    results = defaultdict(list)
    for a, b, score in games:
        results[a].append((b, score))
        results[b].append((a, 1 - score))
    assert set(results) == set(strengths)
    for player, n_games, points, strength in ratings:
        assert (n_games, points) == (
            len(results[player]),
            sum(score for _, score in results[player]),
        )
        expected = 2 * strength / (strength + 1) + sum(
            strength / (strength + strengths[opponent])
            for opponent, _ in results[player]
        )
        assert expected == pytest.approx(points + 1, rel=1e-7)


def test_active_players(spark, data_dir):
    sql = """
        WITH seen AS (
            SELECT DISTINCT game, ts::DATE AS day, e.player_id
            FROM cell_events e JOIN boards USING (board_id) JOIN board_configs USING (config_id)
            WHERE e.player_id IS NOT NULL
        )
        SELECT a.game, a.day, count(DISTINCT a.player_id), count(DISTINCT b.player_id)
        FROM seen a JOIN seen b ON a.game = b.game AND a.day - b.day BETWEEN 0 AND 6
        GROUP BY ALL
    """
    expected = {
        row[:2]: approx_count(row[2:]) for row in run_query(data_dir, sql).fetchall()
    }
    assert {
        row[:2]: row[2:] for row in approx_active_players(spark, data_dir).collect()
    } == expected


def test_think_time(spark, data_dir):
    sql = """
        SELECT game, device, list(gap / 1e6)
        FROM (
            SELECT board_id, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY board_id ORDER BY seq) AS gap
            FROM (SELECT DISTINCT * FROM cell_events)
        ) JOIN boards USING (board_id) JOIN board_configs USING (config_id) LEFT JOIN players USING (player_id)
        WHERE gap >= 0
        GROUP BY ALL
    """
    groups = {row[:2]: np.array(row[2]) for row in run_query(data_dir, sql).fetchall()}
    for row in approx_think_time(spark, data_dir).collect():
        gaps = groups.pop(row[:2])
        assert row.n_gaps == len(gaps)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert (
                np.mean(gaps < estimate) - 0.005
                <= quantile
                <= np.mean(gaps <= estimate) + 0.005
            )
    assert not groups


def test_distinct_positions(spark, data_dir):
    configs = dict(
        run_query(data_dir, "SELECT board_id, config_id FROM boards").fetchall()
    )
    positions_by_step = defaultdict(list)
    for board_id, board in played_boards(data_dir).items():
        for step in range(1, len(board.pieces) + 1):
            positions_by_step[configs[board_id], step].append(
                frozenset(list(board.pieces.items())[:step])
            )
    expected = {
        key: (len(positions), approx_count(len(set(positions))))
        for key, positions in positions_by_step.items()
    }
    assert {
        row[:2]: row[2:] for row in approx_distinct_positions(spark, data_dir).collect()
    } == expected


def test_similar_saves(spark, data_dir):
    configs = dict(
        run_query(data_dir, "SELECT save_id, config_id FROM saved_boards").fetchall()
    )
    pieces = defaultdict(set)
    for save_id, r, c, label in sorted(
        run_query(data_dir, sql_definition("explode_cells"))
        .filter("label IS NOT NULL")
        .fetchall()
    ):
        pieces[save_id].add((configs[save_id], r, c, label))
    first_saves = {
        frozenset(position): save_id for save_id, position in reversed(pieces.items())
    }
    expected = all_similar_pairs(
        {save_id: position for position, save_id in first_saves.items()}, 0.8
    )
    assert_high_recall_no_false_positives(
        similar_saved_boards(spark, data_dir).drop("config_id").collect(), expected
    )


def test_splitting_large_buckets_into_blocks_preserves_recall(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_SETS_PER_BLOCK", 7)
    rng = Random(0)
    sets = {n: set(range(14)) | set(rng.sample(range(14, 60), 2)) for n in range(150)}
    df = spark.createDataFrame(
        [(None, n, list(items)) for n, items in sets.items()],
        "key long, n long, items array<long>",
    )
    actual = similar_sets(df, ["key"], "n", "items", 0.8).drop("key").collect()
    assert_high_recall_no_false_positives(actual, all_similar_pairs(sets, 0.8))


def test_similar_pairs_are_independent_of_other_keys(spark):
    def find_pairs(n_other_sets):
        base_df = spark.range(400).selectExpr(
            "0L AS key", "id", "sequence(id div 2 * 20, id div 2 * 20 + 7 + id % 2 * 2)"
        )
        other_df = spark.range(400, 400 + n_other_sets).selectExpr(
            "1L", "id", "array(id)"
        )
        sets_df = base_df.union(other_df).toDF("key", "n", "items")
        return sorted(
            similar_sets(sets_df, ["key"], "n", "items", 0.8, miss_rate=0.3).collect()
        )

    baseline = find_pairs(0)
    assert 100 < len(baseline) < 200 and find_pairs(30_000) == baseline


def test_player_strengths_satisfy_bradley_terry_equations(spark, awkward_dir):
    boards = played_boards(awkward_dir)
    matchups = run_query(
        awkward_dir,
        "SELECT board_id, player_id, opponent_id FROM boards WHERE player_id <> opponent_id",
    )
    games = [
        (
            a,
            b,
            (
                0.5
                if board.outcome == "draw"
                else float(board.winner == board.first_label)
            ),
        )
        for board_id, a, b in matchups.fetchall()
        if (board := boards.get(board_id))
        and board.game != "minesweeper"
        and board.outcome != "open"
    ]
    assert_ratings_fit_games(games, player_strength(spark, awkward_dir).collect())


def test_fit_strengths_handles_skewed_player_key(spark, tiny_slices):
    games = [(0, opponent, opponent % 3 / 2) for opponent in range(1, 60)]
    df = spark.createDataFrame(games, "a long, b long, score double")
    assert_ratings_fit_games(
        games, fit_strengths(df, "a", "b", F.col("score")).collect()
    )


def test_fit_strengths_converges_with_heavily_repeated_matchups(spark):
    games = [(1, 2, 1.0), (1, 2, 0.5), (2, 1, 1.0), (3, 4, 1.0)] * 5000 + [
        (1, 5, 1.0),
        (2, 5, 1.0),
        (5, 3, 0.5),
    ]
    df = spark.createDataFrame(games, "a long, b long, score double")
    ratings = fit_strengths(df, "a", "b", F.col("score")).collect()
    assert_ratings_fit_games(games, ratings)

    # Summing the equations of players 1 and 2 cancels their head-to-head games, so the rest must fit on their own.
    strengths = {row.a: row.strength for row in ratings}
    expected = sum(
        2 * strengths[n] / (strengths[n] + 1)
        + strengths[n] / (strengths[n] + strengths[5])
        for n in (1, 2)
    )
    assert expected == pytest.approx(4, rel=1e-7)


def test_fit_strengths_does_not_shuffle_matchups_every_iteration(spark, tmp_path):
    rng = Random(0)
    games = [(a, b, rng.choice([0.0, 0.5, 1.0])) for a, b in combinations(range(80), 2)]
    df = spark.createDataFrame(games, "a long, b long, score double")
    with settings(spark, {SLICE_ROWS_SETTING: "2000"}), task_log(
        spark, tmp_path / "events"
    ) as tasks:
        ratings = fit_strengths(df, "a", "b", F.col("score")).collect()
    assert_ratings_fit_games(games, ratings)
    n_matchups = 2 * len(games)
    assert 0 < sum(task.rows_shuffled for task in tasks) < 40 * n_matchups
