from collections import defaultdict
from functools import cache
from itertools import permutations

from seqgrid.games.boards import TWO_SEAT_GAMES
from seqgrid.games.page_rule import announced_step, find_undetected_wins
from seqgrid.games.puzzles import find_forced_wins
from seqgrid.games.two_seat import play_two_seat
from seqgrid.jobs import two_seat as jobs
from seqgrid.sources.boards import read_two_player_games
from tests.plain_games import count_in_direction, run_lengths
from tests.support import assert_same_rows, played_boards, run_query, task_log

SMALL = ("tictactoe", 3, 3, 3)
LARGE = ("gravity", 8, 10, 4)
GAME_RESULT_SCHEMA = "config_id long, game string, height long, width long, run_length long, spots array<long>, steps long"

# Each pair of digits is the row and column of a click. The expected result is (outcome, winner, steps).
TRACED_GAMES = {
    "row": (SMALL, "00 10 01 11 02", ("win", 0, 5)),
    "column": (SMALL, "00 01 10 11 22 21", ("win", 1, 6)),
    "diagonal, middle last": (SMALL, "00 01 22 02 11", ("win", 0, 5)),
    "other diagonal": (SMALL, "02 00 11 01 20", ("win", 0, 5)),
    "full without a line": (SMALL, "00 01 02 11 10 12 21 20 22", ("draw", None, 9)),
    "won on the last cell": (SMALL, "00 01 02 10 11 12 21 20 22", ("win", 0, 9)),
    "taken cell and click after the end": (
        SMALL,
        "00 00 10 01 11 02 12",
        ("win", 0, 5),
    ),
    "vertical": (LARGE, "70 71 60 61 50 51 40", ("win", 1, 7)),
    "horizontal": (LARGE, "70 60 71 61 72 62 73", ("win", 1, 7)),
    "rising": (LARGE, "70 71 61 72 62 73 52 63 53 79 43", ("win", 1, 11)),
    "falling": (LARGE, "79 78 68 77 67 76 57 66 56 70 46", ("win", 1, 11)),
    "five in a row": (
        LARGE,
        "70 60 71 61 73 63 74 64 72 50 79 40 69 30",
        ("win", 1, 9),
    ),
    "a piece does not fall or wait": (LARGE, "60 00 70", ("open", None, 1)),
    "rows do not wrap": (LARGE, "70 78 71 79 68 75 69", ("open", None, 7)),
    "no clicks": (LARGE, "", ("open", None, 0)),
}


def two_player_boards(data_dir):
    return {
        board_id: board
        for board_id, board in played_boards(data_dir).items()
        if board.game in TWO_SEAT_GAMES
    }


def test_results_match_hand_traced_games(spark):
    boards_df = spark.createDataFrame(
        [(name, *config) for name, (config, _, _) in TRACED_GAMES.items()],
        "board_id string, game string, height long, width long, run_length long",
    )
    clicks_df = spark.createDataFrame(
        [
            (name, seq, "left", int(r), int(c))
            for name, (_, cells, _) in TRACED_GAMES.items()
            for seq, (r, c) in enumerate(cells.split())
        ],
        "board_id string, seq long, button string, r long, c long",
    )
    games_df = play_two_seat(clicks_df, boards_df)
    expected = [(name, *result) for name, (_, _, result) in TRACED_GAMES.items()]
    assert_same_rows(
        games_df.select("board_id", "outcome", "winner", "steps"), expected
    )
    assert_same_rows(
        find_undetected_wins(games_df), [("five in a row", 1, 9, 7, 2, 2, 2)]
    )

    page_results_df = play_two_seat(
        clicks_df, boards_df, win_rule=announced_step
    ).select("board_id", "outcome", "winner", "steps")
    assert set(map(tuple, page_results_df.collect())) - set(expected) == {
        ("five in a row", "win", 2, 14)
    }


def test_results_match_sequential_replay(spark, data_dir):
    games_df = read_two_player_games(spark, data_dir, TWO_SEAT_GAMES).select(
        *jobs.RESULT_COLUMNS
    )
    boards = two_player_boards(data_dir).items()
    assert_same_rows(
        games_df,
        [(board_id, b.outcome, b.winner, b.steps, b.end_seq) for board_id, b in boards],
    )


def test_missed_wins_match_brute_force_search(spark, data_dir):
    expected = []
    for board_id, board in two_player_boards(data_dir).items():
        pieces = {}
        for step, (move, label) in enumerate(board.pieces.items(), 1):
            playable = [cell for cell in board.cells if board.is_playable(pieces, cell)]
            wins, threats = (
                [
                    cell
                    for cell in playable
                    if max(run_lengths(pieces, cell, player)) >= board.run_length
                ]
                for player in (label, 2 * board.first_label + 1 - label)
            )
            if (wins or threats) and move not in (wins or threats):
                expected.append(
                    (
                        board_id,
                        step,
                        label,
                        "missed_win" if wins else "missed_block",
                        len(wins or threats),
                    )
                )
            pieces[move] = label
    assert_same_rows(jobs.missed_wins(spark, data_dir), expected)


def test_only_puzzle_positions_are_shuffled(spark, tmp_path):
    move_sequences = permutations([0, 1, 2, 4, 5, 6, 8, 9, 10], 5)
    games_df = spark.createDataFrame(
        [(1, *SMALL, list(moves), 5) for moves in move_sequences], GAME_RESULT_SCHEMA
    )
    with task_log(spark, tmp_path / "events") as tasks:
        puzzles = find_forced_wins(games_df.coalesce(2)).collect()
    assert 0 < sum(task.rows_shuffled for task in tasks) <= 2 * len(puzzles)


def test_puzzles_count_duplicate_games_and_skip_degenerate_games(spark):
    winning_moves = [0, 1, 5, 10, 4]
    missed_win_moves = [5, 10, 0, 1, 9]
    games = [
        *[(1, *SMALL, winning_moves, 5)] * 2,
        (1, *SMALL, missed_win_moves, 5),
        (None, *SMALL, missed_win_moves, 5),
        (1, *SMALL, winning_moves[:4], 4),
        (1, *SMALL, [], 0),
        (1, *SMALL, None, None),
        (2, "tictactoe", 1, 1, 1, [0], 1),
        (3, "gravity", 4, 1, 2, [6, 4, 2, 0], 4),
        (4, "gravity", 1, 3, 2, [1], 1),
    ]
    expected = [
        (1, "01..0...1", 0, [3, 6], 3, 2),
        (None, "01..0...1", 0, [3, 6], 1, 0),
        (4, "...", 1, [1], 1, 1),
    ]
    assert_same_rows(
        find_forced_wins(spark.createDataFrame(games, GAME_RESULT_SCHEMA)), expected
    )


def row_run_extents(board, pieces, move):
    return [
        min(board.run_length - 1, count_in_direction(pieces, move, pieces[move], 0, dc))
        for dc in (-1, 1)
    ]


def page_reports_win(board, pieces, move):
    (left, right), required_extent = (
        row_run_extents(board, pieces, move),
        board.run_length - 1,
    )
    return (
        required_extent in (right, left + right)
        or max(run_lengths(pieces, move, pieces[move])[1:]) > required_extent
    )


def test_undetected_wins_match_reference_run_extents(spark, data_dir):
    expected = []
    for board_id, board in two_player_boards(data_dir).items():
        if board.game == "gravity" and board.outcome == "win":
            move = list(board.pieces)[-1]
            if not page_reports_win(board, board.pieces, move):
                expected.append(
                    (
                        board_id,
                        board.winner,
                        board.steps,
                        *move,
                        *row_run_extents(board, board.pieces, move),
                    )
                )
    assert_same_rows(jobs.overlong_run_audit(spark, data_dir), expected)


def test_page_results_match_replay_continuing_after_undetected_win(spark, data_dir):
    sql = "SELECT board_id, list((seq, r, c) ORDER BY seq) FROM cell_events WHERE button = 'left' GROUP BY board_id"
    clicks_by_board = dict(run_query(data_dir, sql).fetchall())
    expected = []
    for board_id, board in played_boards(data_dir).items():
        if board.game == "gravity":
            pieces = {}
            outcome = "open"
            winner = None
            end_seq = None
            for seq, r, c in clicks_by_board.get(board_id, []):
                if (
                    outcome == "open"
                    and board.has(r, c)
                    and board.is_playable(pieces, (r, c))
                ):
                    pieces[r, c] = 1 + len(pieces) % 2
                    if page_reports_win(board, pieces, (r, c)):
                        outcome = "win"
                        winner = pieces[r, c]
                        end_seq = seq
                    elif len(pieces) == len(board.cells):
                        outcome, end_seq = "draw", seq
            expected.append((board_id, outcome, winner, len(pieces), end_seq))
    assert_same_rows(jobs.gravity_page_results(spark, data_dir), expected)


def test_position_values_match_reference_minimax(spark, data_dir):
    successors, terminal_scores = defaultdict(set), {}
    for board in two_player_boards(data_dir).values():
        if board.game == "tictactoe" and board.outcome != "open":
            board_states = (
                dict(list(board.pieces.items())[:n]) for n in range(board.steps + 1)
            )
            positions = [
                "".join(str(pieces.get(cell, ".")) for cell in board.cells)
                for pieces in board_states
            ]
            for position, next_position in zip(positions, positions[1:]):
                successors[position].add(next_position)
            terminal_scores[positions[-1]] = {0: 1, 1: -1, None: 0}[board.winner]

    @cache
    def score(position):
        select_best = max if position.count("0") == position.count("1") else min
        return (
            terminal_scores[position]
            if position in terminal_scores
            else select_best(map(score, successors[position]))
        )

    expected = [
        (position, len(successors[position]), score(position))
        for position in {*successors, *terminal_scores}
    ]
    assert_same_rows(jobs.position_values(spark, data_dir).drop("config_id"), expected)
