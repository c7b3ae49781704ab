import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from seqgrid.games.mine_logic import classify_reveals
from seqgrid.games.mine_odds import _resampling_factors, compute_class_probabilities
from seqgrid.games.minesweeper import sample_mines
from seqgrid.jobs import minesweeper as jobs
from seqgrid.sources.boards import read_minesweeper_games
from tests.plain_games import Board, find_connected_regions
from tests.support import assert_same_rows, played_boards, run_query


def minesweeper_boards(data_dir):
    return {
        board_id: board
        for board_id, board in played_boards(data_dir).items()
        if board.game == "minesweeper"
    }


def apply_deduction_rules(board, safe, found):
    """Apply both deduction rules once and return the newly deduced safe cells and mines."""
    new_safe, new_mines = set(), set()
    for cell in safe:
        unknown = board.neighbors(cell) - safe - found
        mines_left = board.hint(cell) - len(board.neighbors(cell) & found)
        if mines_left == 0:
            new_safe |= unknown
        elif mines_left == len(unknown):
            new_mines |= unknown
    return new_safe, new_mines


def test_game_results_match_sequential_replay(spark, data_dir):
    boards = minesweeper_boards(data_dir).items()
    expected = [
        (n, b.outcome, b.steps, b.mine_count - len(b.flags), b.end_seq, b.seconds)
        for n, b in boards
    ]
    assert_same_rows(jobs.minesweeper_game_results(spark, data_dir), expected)


def test_each_board_gets_configured_number_of_distinct_mines(spark, data_dir):
    layouts = defaultdict(list)
    for row in sorted(jobs.deal_mine_boards(spark, data_dir).collect()):
        layouts[row.board_id].append(row.cell_offset)
        assert row.mine_no == len(layouts[row.board_id])
        assert (row.r, row.c) == divmod(
            row.cell_offset, row.width
        ) and 0 <= row.r < row.height
    for board_id, board in minesweeper_boards(data_dir).items():
        assert (
            layouts[board_id] == sorted(set(layouts[board_id]))
            and len(layouts[board_id]) == board.mine_count
        )


def test_mine_sampling_is_uniform_and_depends_only_on_seed_and_board(spark):
    boards = spark.range(3000).selectExpr(
        "id AS board_id", "2L AS height", "3L AS width", "2L AS mine_count"
    )
    sampled = sorted(sample_mines(boards, seed=1).collect())
    layouts = Counter(
        (a.cell_offset, b.cell_offset) for a, b in zip(sampled[::2], sampled[1::2])
    )
    assert len(layouts) == 15 and all(150 < n < 250 for n in layouts.values())
    assert_same_rows(
        sample_mines(boards.filter("board_id < 50").repartition(3), seed=1),
        sampled[:100],
    )
    assert sorted(sample_mines(boards, seed=2).collect()) != sampled


def test_openings_match_reference_flood_fill(spark, data_dir):
    expected = []
    for board_id, board in minesweeper_boards(data_dir).items():
        safe = set(board.cells) - board.mines
        zeros = {cell for cell in safe if board.hint(cell) == 0}
        sizes = list(map(len, find_connected_regions(zeros)))
        isolated = sum(not board.neighbors(cell) & zeros for cell in safe - zeros)
        expected.append(
            (
                board_id,
                len(sizes),
                max(sizes, default=0),
                isolated,
                len(sizes) + isolated,
            )
        )
    assert_same_rows(jobs.mine_board_openings(spark, data_dir), expected)


def test_deduction_closure_matches_iterative_reference(spark, data_dir):
    boards = minesweeper_boards(data_dir)
    starts = {}
    expected = []
    left_clicks = run_query(
        data_dir,
        "SELECT board_id, r, c FROM cell_events WHERE button = 'left' ORDER BY seq",
    )
    for board_id, *cell in left_clicks.fetchall():
        if board_id in boards and boards[board_id].has(*cell):
            starts.setdefault(board_id, tuple(cell))
    for board_id, start in starts.items():
        board = boards[board_id]
        safe, found = {start} - board.mines, set()
        while any(deduced := apply_deduction_rules(board, safe, found)):
            safe = safe | deduced[0]
            found = found | deduced[1]
        status = (
            "mine"
            if not safe
            else "solved" if safe | board.mines == set(board.cells) else "stuck"
        )
        expected.append((board_id, status, len(safe), len(found)))
    assert_same_rows(jobs.mine_deduction_closure(spark, data_dir), expected)


def test_reveal_is_a_guess_unless_hints_prove_it_safe(spark, awkward_dir):
    cells = {
        (n, seq): (r, c)
        for n, seq, r, c in run_query(
            awkward_dir, "SELECT board_id, seq, r, c FROM cell_events"
        ).fetchall()
    }
    expected = []
    for board_id, board in minesweeper_boards(awkward_dir).items():
        hits = [cells[board_id, board.end_seq]] if board.outcome == "loss" else []
        for n, cell in enumerate(board.revealed + hits):
            revealed = set(board.revealed[:n])
            proved_safe, _ = apply_deduction_rules(
                board, revealed, found=apply_deduction_rules(board, revealed, set())[1]
            )
            expected.append(
                (
                    board_id,
                    *cell,
                    cell not in proved_safe,
                    len(board.neighbors(cell) & revealed),
                    cell in hits,
                )
            )
    reveals = classify_reveals(read_minesweeper_games(spark, awkward_dir))
    assert_same_rows(
        reveals.select("board_id", "r", "c", "is_guess", "n_hints", "is_hit"), expected
    )


def test_probabilities_match_brute_force_enumeration(spark, awkward_dir):
    expected = {}
    for board_id, board in minesweeper_boards(awkward_dir).items():
        if board.outcome == "open" and len(board.mines) == board.mine_count:
            covered = set(board.cells) - set(board.revealed)
            layouts = [
                layout
                for layout in map(set, combinations(covered, board.mine_count))
                if all(
                    len(layout & board.neighbors(cell)) == board.hint(cell)
                    for cell in board.revealed
                )
            ]
            expected |= {
                (board_id, *cell): np.mean([cell in layout for layout in layouts])
                for cell in covered
            }
    probabilities = {
        row[:3]: row.p_mine
        for row in jobs.mine_probabilities(spark, awkward_dir).collect()
    }
    assert probabilities == pytest.approx(expected)


def test_large_board_probabilities_sum_to_mine_count_and_allow_actual_layout(
    spark, sample_dir
):
    boards = minesweeper_boards(sample_dir)
    totals = Counter()
    for board_id, r, c, p_mine in jobs.mine_probabilities(spark, sample_dir).collect():
        totals[board_id] += p_mine
        assert 0 < p_mine <= 1 if (r, c) in boards[board_id].mines else 0 <= p_mine < 1
    assert totals and dict(totals) == pytest.approx(
        {board_id: boards[board_id].mine_count for board_id in totals}
    )


def test_probabilities_for_many_overlapping_hints_are_accurate_in_bounded_memory():
    rng = Random(0)
    board = Board("minesweeper", 30, 16, 0, 99)
    revealed = [(r, c) for r, c in board.cells if r % 2 and c % 2]
    covered = [cell for cell in board.cells if cell not in revealed]
    board.mines = set(rng.sample(covered, board.mine_count))
    classes = Counter(
        tuple(n for n, hint in enumerate(revealed) if hint in board.neighbors(cell))
        for cell in covered
    )
    problem = (
        list(map(list, classes)),
        list(classes.values()),
        list(map(board.hint, revealed)),
        board.mine_count,
    )

    tracemalloc.start()
    estimated = compute_class_probabilities(*problem)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    exact = compute_class_probabilities(*problem, particles=10**9)
    assert peak_bytes < 250e6 and estimated == pytest.approx(exact, abs=0.02)

    mines_per_class = {
        hints: p_mine * classes[hints] for hints, p_mine in zip(classes, exact)
    }
    assert sum(mines_per_class.values()) == pytest.approx(board.mine_count)
    for n, cell in enumerate(revealed):
        assert sum(
            mines for hints, mines in mines_per_class.items() if n in hints
        ) == pytest.approx(board.hint(cell))


def test_resampling_keeps_high_weight_states_and_is_unbiased():
    rng = np.random.default_rng(0)
    weights = np.array([50, 20, 4, 3, 2, 1]) / 80
    factors = np.array([_resampling_factors(weights, 4, rng) for _ in range(3000)])
    assert (np.count_nonzero(factors, axis=1) == 4).all() and (
        factors[:, :2] == 1
    ).all()
    assert factors.mean(axis=0) == pytest.approx(np.ones(6), abs=0.1)
