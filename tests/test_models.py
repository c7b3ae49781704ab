"""Test model quality on held-out rows of the largest sample, and behaviour with little training data."""

from datetime import date, datetime, timedelta
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqgrid.games.mine_logic import classify_reveals
from seqgrid.jobs import models
from seqgrid.models import habits
from seqgrid.models.mine_risk import propagate_constraints
from seqgrid.sources.boards import read_minesweeper_games
from seqgrid.sources.tables import read_table
from tests.plain_games import Board
from tests.support import (
    area_under_roc,
    assert_same_rows,
    played_boards,
    run_query,
    write_tables,
)

BEFORE_ALL_BOARDS = date(2000, 1, 1)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_win_probability_beats_chance_and_is_calibrated(spark, large_dir):
    rows = models.win_probability_model(spark, large_dir).collect()
    assert area_under_roc((row.first_won, row.p_first_win) for row in rows) >= 0.65
    assert abs(np.mean([row.p_first_win - row.first_won for row in rows])) <= 0.04


def test_win_probability_defaults_to_half_without_training_data(spark, awkward_dir):
    boards = played_boards(awkward_dir).items()
    expected = [
        (n, b.winner == 1, 0.5)
        for n, b in boards
        if b.game == "gravity" and b.outcome != "open" and b.steps > 6
    ]
    assert_same_rows(
        models.win_probability_model(spark, awkward_dir, BEFORE_ALL_BOARDS), expected
    )


def test_next_move_meets_accuracy_threshold(job_rows, sample_dir):
    rows = job_rows("next_move_model", sample_dir)
    assert np.mean([row.predicted_c == row.actual_c for row in rows]) >= 0.25


def test_next_move_defaults_to_first_open_column_without_training_data(
    spark, awkward_dir
):
    expected = []
    for board_id, board in played_boards(awkward_dir).items():
        moves = list(board.pieces) if board.game == "gravity" else []
        for n, (_, actual_c) in enumerate(moves):
            expected.append(
                (
                    board_id,
                    n + 1,
                    actual_c,
                    min(c for c in range(board.width) if (0, c) not in moves[:n]),
                )
            )
    assert_same_rows(
        models.next_move_model(spark, awkward_dir, BEFORE_ALL_BOARDS), expected
    )


def test_mine_risk_ranks_cells_adjacent_to_first_ten_hints(job_rows, sample_dir):
    sql = """
        SELECT board_id, list((r, c) ORDER BY seq) FROM cell_events JOIN boards USING (board_id)
        WHERE button = 'left' AND opened_at >= '2025-03-24' GROUP BY board_id
    """
    expected = []
    for board_id, clicked in run_query(sample_dir, sql).fetchall():
        board = played_boards(sample_dir)[board_id]
        revealed = [
            cell
            for cell in dict.fromkeys(clicked)
            if board.has(*cell) and cell not in board.mines
        ][:10]
        if board.game == "minesweeper" and len(revealed) == 10:
            frontier = set().union(*map(board.neighbors, revealed)) - set(revealed)
            expected += [(board_id, *cell, cell in board.mines) for cell in frontier]

    rows = job_rows("mine_risk_model", sample_dir)
    assert_same_rows((row[:4] for row in rows), expected)
    assert area_under_roc((row.is_mine, row.p_mine) for row in rows) >= 0.9


def test_bot_model_meets_auc_threshold(spark, large_dir):
    rows = models.bot_player_model(spark, large_dir).collect()
    sql = """
        SELECT player_id, count(DISTINCT (board_id, seq)) AS n, reviewed_bot
        FROM players JOIN cell_events USING (player_id) GROUP BY ALL HAVING n >= 20
    """
    assert_same_rows((row[:3] for row in rows), run_query(large_dir, sql).fetchall())
    assert (
        area_under_roc(
            (row.reviewed_bot, row.p_bot)
            for row in rows
            if row.reviewed_bot is not None
        )
        >= 0.88
    )


def test_player_label_does_not_leak_into_own_bot_score(spark, sample_dir):
    clicks = habits.with_click_gaps(read_table(spark, sample_dir, "cell_events"))
    players = read_table(spark, sample_dir, "players")
    before = (
        habits.predict_bot_probability(clicks, players, 20)
        .filter("reviewed_bot")
        .orderBy("player_id")
        .first()
    )
    is_target = F.col("player_id") == before.player_id
    relabelled = players.withColumn("reviewed_bot", F.col("reviewed_bot") & ~is_target)
    after = (
        habits.predict_bot_probability(clicks, relabelled, 20).filter(is_target).first()
    )
    assert (after.reviewed_bot, after.p_bot) == (False, before.p_bot)


def test_play_style_features_match_sql_and_clusters_are_compact(spark, sample_dir):
    sql = """
        SELECT player_id,
            avg((ts - before.ts < INTERVAL 1 SECOND)::INT),
            avg((button IS NOT DISTINCT FROM 'right')::INT),
            avg(((r = before.r AND c = before.c) IS TRUE)::INT)
        FROM (
            SELECT *, lag({ts: ts, r: r, c: c}) OVER (PARTITION BY board_id ORDER BY seq) AS before
            FROM (SELECT DISTINCT * FROM cell_events)
        )
        WHERE before IS NOT NULL AND player_id IS NOT NULL GROUP BY player_id HAVING count(*) >= 20
    """
    rows = models.play_style_clusters(spark, sample_dir).collect()
    assert_same_rows((row[:4] for row in rows), run_query(sample_dir, sql).fetchall())
    assert_same_rows(models.play_style_clusters(spark, sample_dir), rows)

    features = np.array([row[1:4] for row in rows])
    styles = np.array([row.style for row in rows])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([scaled[styles == style].mean(axis=0) for style in range(4)])
    assert (
        np.mean(
            ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == styles
        )
        >= 0.98
    )
    assert ((scaled - centroids[styles]) ** 2).sum() <= 0.6 * (scaled**2).sum()


def test_unusual_play_ranks_cheater_first(spark, tmp_path):
    rng = Random(0)
    start = datetime(2025, 3, 3)
    cheater_id = 7
    boards, draws, clicks = [], [], []
    for board_id in range(200):
        player, board = board_id % 20, Board("minesweeper", 6, 6, 0, 8)
        offsets = rng.sample(range(36), 8)
        board.hide_mines(offsets)
        cells = [
            cell
            for cell in rng.sample(board.cells, 6)
            if player != cheater_id or cell not in board.mines
        ]
        boards.append((board_id, 1, player, None, start))
        draws += [(board_id, offset) for offset in offsets]
        for seq, cell in enumerate(cells):
            clicks.append(
                (
                    board_id,
                    seq,
                    player,
                    start + timedelta(seconds=2 * seq + rng.random()),
                    start,
                    "left",
                    *cell,
                )
            )
    configs = [(1, "minesweeper", 6, 6, 0, 8)]
    data_dir = write_tables(
        tmp_path,
        board_configs=configs,
        boards=boards,
        mine_draws=draws,
        cell_events=clicks,
    )

    ranking = models.unusual_play_detection(spark, data_dir).orderBy("rank").collect()
    assert [row.rank for row in ranking] == list(range(1, 21))
    assert (ranking[0].player_id, ranking[0].n_hits) == (cheater_id, 0) and ranking[
        0
    ].luck_z > 2.5


def test_unusual_play_counts_guesses_per_player_across_all_boards(spark, awkward_dir):
    reveals = classify_reveals(read_minesweeper_games(spark, awkward_dir))
    guess_counts = (
        reveals.filter("is_guess AND player_id IS NOT NULL")
        .groupBy("player_id")
        .count()
    )
    assert not reveals.filter(F.size("mines") != F.col("mine_count")).isEmpty()
    assert_same_rows(
        models.unusual_play_detection(spark, awkward_dir).select(
            "player_id", "n_guesses"
        ),
        guess_counts,
    )


def test_unusual_play_uses_gap_of_revealing_click_and_ranks_single_guess(
    spark, tmp_path, monkeypatch
):
    start = datetime(2025, 3, 3)
    presses = [("right", 0), ("left", 1), ("right", 2), ("left", 60)]
    clicks = [
        (1, n, 7, start + timedelta(seconds=sec), start, button, 0, 0)
        for n, (button, sec) in enumerate(presses)
    ]
    tables = {
        "board_configs": [(1, "minesweeper", 2, 2, 0, 1)],
        "boards": [(1, 1, 7, None, start)],
    }
    data_dir = write_tables(tmp_path, **tables, mine_draws=[(1, 3)], cell_events=clicks)
    rank_suspects = Mock(wraps=habits.rank_suspects)
    monkeypatch.setattr(habits, "rank_suspects", rank_suspects)

    ranking = models.unusual_play_detection(spark, data_dir)
    assert_same_rows(ranking.select("rank", "player_id", "n_guesses"), [(1, 7, 1)])
    assert_same_rows(rank_suspects.call_args.args[1].select("seq", "gap"), [(3, 58.0)])


def test_constraint_propagation_resolves_entire_hint_chain(spark):
    chain = [(1, [cell, cell + 1]) for cell in reversed(range(9))] + [
        (1, [0]),
        (1, [20, 21]),
    ]
    hints = spark.createDataFrame(
        [(chain,)], "hints array<struct<lacking: long, cells: array<long>>>"
    )
    assert_same_rows(
        hints.select(propagate_constraints(F.col("hints"))),
        [(([(1, [20, 21])], [0, 2, 4, 6, 8]),)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "win_probability_model",
        "next_move_model",
        "mine_risk_model",
        "bot_player_model",
        "unusual_play_detection",
    ],
)
def test_model_output_is_deterministic(spark, job_rows, sample_dir, name):
    assert_same_rows(
        getattr(models, name)(spark, sample_dir), job_rows(name, sample_dir)
    )
