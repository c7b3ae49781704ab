"""Row-by-row Python reference implementations of the jobs. Each is named after the job it verifies."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict, namedtuple
from datetime import datetime, timedelta
from functools import cache
from itertools import groupby, pairwise, product
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tests.plain_games import Board, run_lengths
from tests.support import played_boards

PAGE_SIZES = {
    "gravity": (8, 10, 4, 0),
    "tictactoe": (3, 3, 3, 0),
    "minesweeper": (9, 9, 0, 10),
}
KINDS = ("left", "right", "load", "tab", "restart", "blur", "focus")
TWO_SEAT = ("gravity", "tictactoe")
MINESWEEPER = ("minesweeper",)
EPOCH = datetime(1970, 1, 1)
SECOND = timedelta(seconds=1)

Round = namedtuple("Round", "visit_id number opener rows board")

EXPECTED = {}


def expected(function):
    EXPECTED[function.__name__] = function
    return function


@cache
def table(data_dir, name):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def distinct(data_dir, name, *key_columns):
    """Return the table's rows, deduplicated and sorted by the key columns."""
    rows = {
        tuple(getattr(row, column) for column in key_columns): row
        for row in table(data_dir, name)
    }
    return [rows[key] for key in sorted(rows)]


def clicks_by_board(data_dir):
    return group_rows(
        distinct(data_dir, "cell_events", "board_id", "seq"),
        lambda click: click.board_id,
    )


def load_configs(data_dir):
    rows = table(data_dir, "board_configs")
    return {
        row.config_id: Board(
            row.game, row.height, row.width, row.run_length, row.mine_count
        )
        for row in rows
    }


def load_played_games(data_dir, game_names=TWO_SEAT + MINESWEEPER):
    """Return (board row, replayed board) pairs for the given game types."""
    pairs = (
        (row, played_boards(data_dir).get(row.board_id))
        for row in table(data_dir, "boards")
    )
    return [(row, board) for row, board in pairs if board and board.game in game_names]


def monday(ts):
    return ts.date() - timedelta(days=ts.weekday())


def ratio(numerator, denominator):
    return numerator / denominator if denominator else None


def outcome_counts(boards):
    counts = Counter(
        board.outcome if board.winner is None else board.winner - board.first_label
        for board in boards
    )
    return len(boards), counts[0], counts[1], counts["draw"], counts["open"]


def serialize_position(board, pieces):
    return "".join(str(pieces.get(cell, ".")) for cell in board.cells)


def replay_rounds(actions, has_page_flaw=False):
    rounds = []
    for row in sorted(actions, key=lambda row: (row.visit_id, row.seq)):
        if not rounds or rounds[-1].visit_id != row.visit_id:
            rounds.append(
                Round(
                    row.visit_id,
                    0,
                    None,
                    [],
                    Board("gravity", *PAGE_SIZES["gravity"], has_page_flaw),
                )
            )
        game = (
            row.tab
            if row.kind == "tab" and row.tab in PAGE_SIZES
            else rounds[-1].board.game
        )
        if row.kind == "restart" or game != rounds[-1].board.game:
            board = Board(game, *PAGE_SIZES[game], has_page_flaw)
            board.hide_mines(row.mine_offsets or [])
            rounds.append(Round(row.visit_id, rounds[-1].number + 1, row, [], board))
        rounds[-1].rows.append(row)
        rounds[-1].board.click(row.seq, row.kind, row.r, row.c, row.ts)
    return [game_round for game_round in rounds if game_round.rows]


def page_rounds(data_dir, has_page_flaw=False):
    """Pair each round in the page log with the next round of the same visit, or None if it is the last."""
    rounds = replay_rounds(
        distinct(data_dir, "page_actions", "visit_id", "seq"), has_page_flaw
    )
    return [
        pair
        for group in group_rows(rounds, lambda rnd: rnd.visit_id).values()
        for pair in pairwise([*group, None])
    ]


def round_result(board):
    if board.game == "minesweeper" and not board.mines:
        return board.game, "unknown", None, None
    return board.game, board.outcome, board.winner, board.steps


def parse_action(element):
    def long_or_none(value):
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    if not isinstance(element, dict):
        return None
    seq, millis, r, c = (
        long_or_none(element.get(name)) for name in ("seq", "t", "r", "c")
    )
    kind, tab = (
        element[name] if isinstance(element.get(name), str) else None
        for name in ("kind", "tab")
    )
    kind = (kind or "").strip(" ").lower()
    if (
        seq is None
        or millis is None
        or not 0 <= millis < 253_402_300_800_000
        or kind not in KINDS
    ):
        return None
    mines = (
        list(map(long_or_none, element["mines"]))
        if isinstance(element.get("mines"), list)
        else None
    )
    return dict(
        seq=seq,
        ts=EPOCH + timedelta(milliseconds=millis),
        kind=kind,
        tab=tab,
        r=r,
        c=c,
        mine_offsets=mines,
    )


def uploaded_actions(data_dir):
    for upload in distinct(data_dir, "offline_uploads", "received_at", "upload_id"):
        try:
            elements = json.loads(upload.body)["actions"]
        except (TypeError, ValueError, KeyError):
            elements = None
        for pos, element in (
            enumerate(elements) if isinstance(elements, list) else [(-1, None)]
        ):
            yield upload, pos, parse_action(element)


def merged_log(data_dir):
    rows = table(data_dir, "page_actions")
    merged = {
        (row.visit_id, row.seq): SimpleNamespace(**vars(row), origin="page")
        for row in rows
    }
    for upload, _, action in uploaded_actions(data_dir):
        if action:
            row = SimpleNamespace(**vars(upload), **action, origin="upload")
            merged.setdefault((row.visit_id, row.seq), row)
    return merged.values()


def claims_by_cell(data_dir):
    claims = distinct(data_dir, "grid_claims", "grid_id", "seq")
    valid_claims = (
        claim for claim in claims if None not in (claim.r, claim.c, claim.label)
    )
    return group_rows(valid_claims, lambda claim: (claim.grid_id, claim.r, claim.c))


def saved_pieces(save):
    cells = (
        ((r, c), label)
        for r, row in enumerate(save.matrix or [])
        for c, label in enumerate(row or [])
    )
    return {cell: label for cell, label in cells if label is not None}


def save_status(save, board):
    pieces = saved_pieces(save)
    if not board or board.game not in TWO_SEAT:
        return "bad_config"
    piece_counts = Counter(label - board.first_label for label in pieces.values())
    violations = {
        "bad_shape": [len(row or []) for row in save.matrix or []]
        != [board.width] * board.height,
        "bad_label": not set(piece_counts) <= {0, 1},
        "floating": not all(
            board.is_playable(pieces.keys() - {cell}, cell) for cell in pieces
        ),
        "bad_balance": piece_counts[0] - piece_counts[1] not in (0, 1),
        "bad_counters": save.counters
        != {"steps": len(pieces), "turn": board.first_label + len(pieces) % 2},
    }
    return next(
        (status for status, is_violated in violations.items() if is_violated), "ok"
    )


@expected
def move_verdicts(data_dir):
    return [
        (row.board_id, *verdict)
        for row, board in load_played_games(data_dir, TWO_SEAT)
        for verdict in board.verdicts
    ]


@expected
def click_verdict_shares(data_dir):
    config_by_board = {row.board_id: row.config_id for row in table(data_dir, "boards")}
    for config_id, clicks in group_rows(
        move_verdicts(data_dir), lambda click: config_by_board[click[0]]
    ).items():
        for verdict, group in group_rows(clicks, lambda click: click[4]).items():
            yield config_id, verdict, len({click[0] for click in group}), len(
                group
            ), len(group) / len(clicks)


@expected
def mark_game_final_boards(data_dir):
    for row, board in load_played_games(data_dir, TWO_SEAT):
        yield row.board_id, board.game, board.matrix(
            board.pieces
        ), board.steps, board.first_label + board.steps % 2


@expected
def opening_book(data_dir):
    boards_by_opening = defaultdict(list)
    for row, board in load_played_games(data_dir, TWO_SEAT):
        moves = [f"{r}:{c}" for r, c in board.pieces]
        for depth in range(1, min(4, len(moves)) + 1):
            boards_by_opening[row.config_id, " ".join(moves[:depth]), depth].append(
                board
            )
    return [
        (*opening, *outcome_counts(boards))
        for opening, boards in boards_by_opening.items()
    ]


@expected
def duplicate_games(data_dir):
    def dedup_key(game):
        row, board = game
        return row.config_id, frozenset(
            [
                tuple(board.pieces),
                tuple((r, board.width - 1 - c) for r, c in board.pieces),
            ]
        )

    for games in group_rows(
        (
            game
            for game in load_played_games(data_dir, TWO_SEAT)
            if game[1].outcome != "open"
        ),
        dedup_key,
    ).values():
        _, first_board_id = min((row.opened_at, row.board_id) for row, _ in games)
        yield from (
            (row.board_id, first_board_id, len(games), board.steps)
            for row, board in games
            if len(games) > 1
        )


@expected
def position_frequencies(data_dir):
    boards_by_position = defaultdict(list)
    for row, board in load_played_games(data_dir, ["tictactoe"]):
        for n in range(1, board.steps + 1):
            grid = np.reshape(
                list(serialize_position(board, dict(list(board.pieces.items())[:n]))),
                (board.height, -1),
            )
            symmetries = (
                "".join(np.rot90(matrix, k).flat)
                for matrix in (grid, grid.T)
                for k in range(4)
            )
            boards_by_position[row.config_id, min(symmetries), n].append(board)
    return [
        (*position, *outcome_counts(boards))
        for position, boards in boards_by_position.items()
    ]


@expected
def forced_win_puzzles(data_dir):
    def get_legal_moves(board, pieces):
        return [cell for cell in board.cells if board.is_playable(pieces, cell)]

    def can_win(board, pieces, label):
        return any(
            board.wins(pieces, cell, label) for cell in get_legal_moves(board, pieces)
        )

    def is_forced_loss(board, pieces, label, winner):
        next_states = [
            {**pieces, cell: label} for cell in get_legal_moves(board, pieces)
        ]
        return (
            next_states
            and not can_win(board, pieces, label)
            and all(can_win(board, state, winner) for state in next_states)
        )

    attempts = defaultdict(list)
    for row, board in load_played_games(data_dir, TWO_SEAT):
        pieces = {}
        for move, label in board.pieces.items():
            opponent = 2 * board.first_label + 1 - label
            solutions = [
                cell
                for cell in get_legal_moves(board, pieces)
                if is_forced_loss(board, {**pieces, cell: label}, opponent, label)
            ]
            if solutions and not can_win(board, pieces, label):
                offsets = tuple(r * board.width + c for r, c in solutions)
                attempts[
                    row.config_id, serialize_position(board, pieces), label, offsets
                ].append(move in solutions)
            pieces[move] = label
    return [
        (*puzzle, len(solved_flags), sum(solved_flags))
        for puzzle, solved_flags in attempts.items()
    ]


@expected
def minesweeper_click_verdicts(data_dir):
    return [
        (row.board_id, *verdict)
        for row, board in load_played_games(data_dir, MINESWEEPER)
        for verdict in board.verdicts
    ]


@expected
def minesweeper_final_display(data_dir):
    for row, board in load_played_games(data_dir, MINESWEEPER):
        for cell in board.cells:
            yield row.board_id, *cell, board.status(cell), (
                board.hint(cell) if cell in board.revealed else None
            )


@expected
def mine_hint_grid(data_dir):
    for row, board in load_played_games(data_dir, MINESWEEPER):
        yield from (
            (row.board_id, *cell, cell in board.mines, board.hint(cell))
            for cell in board.cells
        )


@expected
def mine_draw_uniformity(data_dir):
    valid_games = (
        (row, board)
        for row, board in load_played_games(data_dir, MINESWEEPER)
        if len(board.mines) == board.mine_count
    )
    for config_id, games in group_rows(
        valid_games, lambda game: game[0].config_id
    ).items():
        cells, n = games[0][1].cells, len(games)
        p = games[0][1].mine_count / len(cells)
        for cell in cells:
            n_mines = sum(cell in board.mines for _, board in games)
            yield config_id, *cell, n, n_mines, n * p, ratio(
                n_mines - n * p, math.sqrt(n * p * (1 - p))
            )


@expected
def mine_layout_audit(data_dir):
    draws = group_rows(table(data_dir, "mine_draws"), lambda draw: draw.board_id)
    for row, board in load_played_games(data_dir, MINESWEEPER):
        offsets = [draw.cell_offset for draw in draws[row.board_id]]
        n_mines = len(board.mines)
        status = (
            "too_few"
            if n_mines < board.mine_count
            else "too_many" if n_mines > board.mine_count else "ok"
        )
        yield row.board_id, status, board.mine_count, n_mines, len(
            set(offsets)
        ) - n_mines, len(offsets) - len(set(offsets))


@expected
def flag_accuracy(data_dir):
    finished_games = (
        game
        for game in load_played_games(data_dir, MINESWEEPER)
        if game[1].outcome != "open"
    )
    for player, games in group_rows(
        finished_games, lambda game: game[0].player_id
    ).items():
        n_correct, n_flags, n_mines = map(
            sum,
            zip(
                *(
                    (len(b.flags & b.mines), len(b.flags), len(b.mines))
                    for _, b in games
                )
            ),
        )
        yield player, len(
            games
        ), n_correct, n_flags - n_correct, n_mines - n_correct, ratio(
            n_correct, n_flags
        ), ratio(
            n_correct, n_mines
        )


@expected
def first_click_losses(data_dir):
    started_games = (
        (row, board)
        for row, board in load_played_games(data_dir, MINESWEEPER)
        if board.revealed or board.outcome == "loss"
    )
    for config_id, games in group_rows(
        started_games, lambda game: game[0].config_id
    ).items():
        n_lost = sum(not board.revealed for _, board in games)
        sample_board = games[0][1]
        yield config_id, len(games), n_lost, n_lost / len(
            games
        ), sample_board.mine_count / len(sample_board.cells)


@expected
def outcome_summary(data_dir):
    rollup_groups = defaultdict(list, {("all", None, None): []})
    for row, board in load_played_games(data_dir):
        for key in (
            ("all", None, None),
            ("game", board.game, None),
            ("config", board.game, row.config_id),
        ):
            rollup_groups[key].append(board)
    for key, boards in rollup_groups.items():
        counts = (
            sum(board.outcome == name for board in boards)
            for name in ("win", "draw", "loss", "open")
        )
        steps = [board.steps for board in boards if board.outcome != "open"]
        _, n_first_wins, n_second_wins, *_ = outcome_counts(boards)
        yield *key, len(boards), *counts, ratio(sum(steps), len(steps)), ratio(
            n_first_wins, n_first_wins + n_second_wins
        )


@expected
def win_streaks(data_dir):
    finished_games = [
        (row, board)
        for row, board in load_played_games(data_dir)
        if board.outcome != "open" and row.player_id is not None
    ]
    finished_games.sort(key=lambda game: (game[0].opened_at, game[0].board_id))
    for key, games in group_rows(
        finished_games, lambda game: (game[0].player_id, game[1].game)
    ).items():
        win_history = "".join(
            "w" if b.outcome == "win" and b.winner in (None, b.first_label) else "-"
            for _, b in games
        )
        streaks = list(map(len, win_history.split("-")))
        yield *key, len(games), sum(streaks), max(streaks), streaks[-1]


@expected
def best_time_leaderboard(data_dir):
    clicks = clicks_by_board(data_dir)
    handles = {row.player_id: row.handle for row in table(data_dir, "players")}
    leaderboards = defaultdict(dict)
    for row, board in sorted(
        load_played_games(data_dir, MINESWEEPER),
        key=lambda g: (g[1].seconds, g[0].opened_at, g[0].board_id),
    ):
        has_monotonic_ts = all(
            prev.ts <= curr.ts for prev, curr in pairwise(clicks[row.board_id])
        )
        if board.outcome == "win" and row.player_id is not None and has_monotonic_ts:
            leaderboards[row.config_id].setdefault(
                row.player_id, (handles.get(row.player_id), row.board_id, board.seconds)
            )
    for config_id, best_by_player in leaderboards.items():
        yield from (
            (config_id, rank, player, *best_by_player[player])
            for rank, player in zip(range(1, 11), best_by_player)
        )


@expected
def player_retention(data_dir):
    cohorts = {
        row.player_id: monday(row.joined_at) for row in table(data_dir, "players")
    }
    log_tables = (
        "cell_events",
        "page_actions",
        "offline_uploads",
        "saved_boards",
        "grid_claims",
    )
    weekly_activity = {
        (row.player_id, monday(row.received_at))
        for name in log_tables
        for row in table(data_dir, name)
    }
    weeks = {week for player, week in weekly_activity if player in cohorts}
    for (cohort, members), week in product(
        group_rows(cohorts, cohorts.get).items(), weeks
    ):
        active_players = [
            player for player in members if (player, week) in weekly_activity
        ]
        n_retained = sum(
            (player, week - timedelta(weeks=1)) in weekly_activity
            for player in active_players
        )
        if week >= cohort:
            yield cohort, week, len(members), len(active_players), n_retained, len(
                active_players
            ) / len(members)


@expected
def visit_rounds(data_dir):
    for (visit_id, round_no, start_action, rows, board), _ in page_rounds(data_dir):
        counts = len(rows), sum(row.kind in ("left", "right") for row in rows)
        yield visit_id, round_no, board.game, (
            start_action.kind if start_action else "start"
        ), rows[0].seq, rows[-1].seq, *counts


@expected
def visit_round_results(data_dir):
    return [
        (rnd.visit_id, rnd.number, *round_result(rnd.board))
        for rnd, _ in page_rounds(data_dir)
    ]


@expected
def visit_round_displays(data_dir):
    for (visit_id, round_no, _, _, board), _ in page_rounds(
        data_dir, has_page_flaw=True
    ):
        cell_texts = {cell: str(label) for cell, label in board.pieces.items()}
        if board.game == "minesweeper":
            cell_texts = {
                cell: board.status(cell)
                for cell in board.cells
                if board.status(cell) != "covered"
            }
            cell_texts |= {cell: str(board.hint(cell)) for cell in board.revealed}
        yield visit_id, round_no, *round_result(board), (
            None if "unknown" in round_result(board) else board.matrix(cell_texts)
        )


@expected
def visit_round_times(data_dir):
    for (visit_id, round_no, _, rows, board), next_round in page_rounds(data_dir):
        start = next(
            (row for row in rows if row.kind == "left" and board.has(row.r, row.c)),
            None,
        )
        stop = next(
            (row for row in rows if row.seq == board.end_seq),
            next_round.opener if next_round else rows[-1],
        )
        timer = (
            (start.seq, stop.seq, max(0, (stop.ts - start.ts) // SECOND))
            if start
            else (None, None, 0)
        )
        display_values = (
            (*timer, board.mine_count - len(board.flags)) if board.mines else [None] * 4
        )
        if board.game == "minesweeper":
            yield visit_id, round_no, round_result(board)[1], *display_values


@expected
def game_switch_matrix(data_dir):
    for result, pairs in group_rows(
        page_rounds(data_dir), lambda pair: round_result(pair[0].board)[:2]
    ).items():
        transition_counts = Counter(
            next_round.board.game if next_round else "exit" for _, next_round in pairs
        )
        yield from (
            (*result, next_game, n, n / len(pairs))
            for next_game, n in transition_counts.items()
        )


@expected
def upload_ingest(data_dir):
    for upload, pos, action in uploaded_actions(data_dir):
        status = "ok" if action else "bad_body" if pos < 0 else "bad_action"
        fields = map((action or {}).get, ("seq", "ts", "kind", "tab", "r", "c"))
        yield upload.upload_id, pos, upload.visit_id, status, *fields


@expected
def upload_merge(data_dir):
    for row in merged_log(data_dir):
        yield row.visit_id, row.seq, row.origin, row.player_id, row.ts, row.kind, row.tab, row.r, row.c


@expected
def upload_round_changes(data_dir):
    old, new = (
        {
            (rnd.visit_id, rnd.opener and rnd.opener.seq): round_result(rnd.board)
            for rnd in replay_rounds(log)
        }
        for log in (
            distinct(data_dir, "page_actions", "visit_id", "seq"),
            merged_log(data_dir),
        )
    )
    for key in {key for key, _ in old.items() ^ new.items()}:
        change_type = (
            "added" if key not in old else "removed" if key not in new else "changed"
        )
        yield *key, change_type, *old.get(key, [None] * 4), *new.get(key, [None] * 4)


@expected
def click_hotspots(data_dir):
    clicks = clicks_by_board(data_dir)
    counts = Counter()
    for row, _ in load_played_games(data_dir):
        counts.update(
            (row.config_id, click.r, click.c)
            for click in clicks[row.board_id]
            if click.button == "left"
        )
    for config_id, board in load_configs(data_dir).items():
        cell_counts = {(r, c): counts[config_id, r, c] for r, c in board.cells}
        hotspots = {
            cell
            for cell, n in cell_counts.items()
            if n * len(cell_counts) > sum(cell_counts.values())
        }
        yield from (
            (
                config_id,
                *cell,
                n,
                cell in hotspots,
                len(board.neighbors(cell) & hotspots),
            )
            for cell, n in cell_counts.items()
        )


@expected
def approx_frequent_paths(data_dir):
    clicks = clicks_by_board(data_dir)
    path_counts = defaultdict(Counter)
    for row, board in load_played_games(data_dir):
        cells = [
            (click.r, click.c)
            for click in clicks[row.board_id]
            if click.button == "left" and board.has(click.r, click.c)
        ]
        deltas = [
            (curr[0] - prev[0], curr[1] - prev[1]) for prev, curr in pairwise(cells)
        ]
        path_counts[board.game].update(
            first + second for first, second in pairwise(deltas)
        )
    for game, counts in path_counts.items():
        total = counts.total()
        yield from (
            (game, *path, total, n) for path, n in counts.items() if 200 * n >= total
        )


@expected
def repeat_click_bursts(data_dir):
    def click_key(click):
        return click.board_id, click.button, click.r, click.c

    runs = []
    for click in distinct(data_dir, "cell_events", "board_id", "seq"):
        is_repeat = (
            runs
            and click_key(click) == click_key(runs[-1][-1])
            and None not in click_key(click)
        )
        if is_repeat and timedelta(0) <= click.ts - runs[-1][-1].ts <= SECOND:
            runs[-1].append(click)
        else:
            runs.append([click])
    return [
        (run[0].board_id, run[0].seq, run[-1].seq, *click_key(run[0])[1:], len(run))
        for run in runs
        if len(run) >= 3
    ]


@expected
def event_validation(data_dir):
    known_board_ids = {row.board_id for row in table(data_dir, "boards")}
    boards = played_boards(data_dir)

    def validate_click(click):
        if click.board_id not in boards:
            return (
                "unknown_config"
                if click.board_id in known_board_ids
                else "unknown_board"
            )
        if click.button not in ("left", "right"):
            return "bad_button"
        if None in (click.r, click.c):
            return "no_cell"
        return "ok" if boards[click.board_id].has(click.r, click.c) else "off_board"

    for key, clicks in group_rows(
        table(data_dir, "cell_events"),
        lambda row: (row.received_at.date(), validate_click(row)),
    ).items():
        n_events = len({(click.board_id, click.seq) for click in clicks})
        yield *key, n_events, len(clicks) - n_events, len(
            {click.board_id for click in clicks}
        )


@expected
def delivery_gaps(data_dir):
    delivery_counts = Counter(
        click.board_id for click in table(data_dir, "cell_events")
    )
    for board_id, clicks in clicks_by_board(data_dir).items():
        gaps = [
            curr - prev - 1
            for prev, curr in pairwise([0, *(click.seq for click in clicks)])
        ]
        n_late = sum(
            any(click.received_at > later.received_at for later in clicks[n:])
            for n, click in enumerate(clicks)
        )
        n_ts_regressions = sum(curr.ts < prev.ts for prev, curr in pairwise(clicks))
        yield board_id, len(clicks), delivery_counts[board_id] - len(clicks), sum(
            gaps
        ), max(gaps), n_late, n_ts_regressions


@expected
def saved_board_audit(data_dir):
    boards = load_configs(data_dir)
    for save in distinct(data_dir, "saved_boards", "save_id"):
        yield save.save_id, save_status(save, boards.get(save.config_id)), len(
            saved_pieces(save)
        )


@expected
def saved_board_results(data_dir):
    for save in distinct(data_dir, "saved_boards", "save_id"):
        board, pieces = load_configs(data_dir).get(save.config_id), saved_pieces(save)
        if save_status(save, board) == "ok":
            winners = {
                label
                for cell, label in pieces.items()
                if max(run_lengths(pieces, cell, label)) >= board.run_length
            }
            default_outcome = "draw" if len(pieces) == len(board.cells) else "open"
            outcome = (
                "impossible"
                if save.counters["turn"] in winners
                else "win" if winners else default_outcome
            )
            yield save.save_id, board.game, outcome, (
                winners.pop() if outcome == "win" else None
            )


@expected
def claims_merge(data_dir):
    for cell, claims in claims_by_cell(data_dir).items():
        weeks = {monday(claim.received_at) for claim in claims}
        winning_seqs = {
            min(claim.seq for claim in claims if monday(claim.received_at) <= week)
            for week in weeks
        }
        yield *cell, claims[0].seq, claims[0].label, len(claims), len(winning_seqs) - 1


@expected
def saved_board_upsert(data_dir):
    saves = (
        save
        for save in distinct(data_dir, "saved_boards", "saved_at", "save_id")
        if save.player_id is not None
    )
    for slot_key, (*older, latest) in group_rows(
        saves, lambda save: (save.player_id, save.slot_name)
    ).items():
        yield *slot_key, latest.save_id, latest.config_id, latest.saved_at, latest.matrix, len(
            older
        ) + 1


@expected
def results_upsert(data_dir):
    for board_id, clicks in clicks_by_board(data_dir).items():
        if board := played_boards(data_dir).get(board_id):
            last_load_week = monday(max(click.received_at for click in clicks))
            yield board_id, board.game, board.outcome, board.winner, board.steps, last_load_week


@expected
def stream_first_write_wins(data_dir):
    return [
        (*cell, claims[0].seq, claims[0].label, claims[0].player_id)
        for cell, claims in claims_by_cell(data_dir).items()
    ]


@expected
def stream_mark_game_results(data_dir):
    finished_games = (
        (row, board)
        for row, board in load_played_games(data_dir, TWO_SEAT)
        if board.outcome != "open"
    )
    return [
        (row.board_id, b.game, b.outcome, b.winner, b.steps, b.end_seq)
        for row, b in finished_games
    ]


@expected
def stream_minesweeper_results(data_dir):
    for row, b in load_played_games(data_dir, MINESWEEPER):
        if b.outcome != "open":
            yield row.board_id, b.outcome, b.steps, b.mine_count - len(
                b.flags
            ), b.end_seq, b.seconds


@expected
def stream_capped_toggle(data_dir):
    clicks = clicks_by_board(data_dir)
    for row, board in load_played_games(data_dir, MINESWEEPER):
        active_cells = set()
        for click in clicks[row.board_id]:
            if click.button == "right" and board.has(*(cell := (click.r, click.c))):
                action = (
                    "off"
                    if cell in active_cells
                    else "on" if len(active_cells) < board.mine_count else "rejected"
                )
                active_cells ^= set() if action == "rejected" else {cell}
                yield row.board_id, click.seq, *cell, action, len(
                    active_cells
                ), board.mine_count - len(active_cells)


@expected
def stream_session_outcome(data_dir):
    outcome_by_event_type = {"purchase": "success", "error": "failure"}
    for user, rows in group_rows(
        table(data_dir, "events"), lambda row: row.user_id
    ).items():
        sessions = [[]]
        for _, event_type in sorted(
            {(row.event_id, row.event_type or "") for row in rows}
        ):
            if event_type == "signup":
                sessions.append([])
            else:
                sessions[-1].append(event_type)
        for session_no, event_types in enumerate(sessions):
            terminal_events = [
                (event_type, n)
                for n, event_type in enumerate(event_types, 1)
                if event_type in outcome_by_event_type or n == 3
            ]
            yield from (
                (
                    user,
                    session_no,
                    outcome_by_event_type.get(event_type, "exhausted"),
                    n,
                )
                for event_type, n in terminal_events[:1]
            )


@expected
def stream_visit_rounds(data_dir):
    for (visit_id, round_no, _, rows, board), next_round in page_rounds(data_dir):
        if next_round:
            yield visit_id, round_no, board.game, next_round.opener.kind, rows[
                0
            ].seq, rows[-1].seq, len(rows)


@expected
def stream_click_activity(data_dir):
    hourly_counts = defaultdict(list)
    for click in distinct(data_dir, "cell_events", "board_id", "seq"):
        board = played_boards(data_dir).get(click.board_id)
        hour = click.ts.replace(minute=0, second=0, microsecond=0)
        is_off_board = (
            not board.has(click.r, click.c) if board else None in (click.r, click.c)
        )
        hourly_counts[board.game if board else "unknown", hour].append(
            (1, click.button == "right", is_off_board)
        )
    return [(*key, *map(sum, zip(*counts))) for key, counts in hourly_counts.items()]


@expected
def stream_idle_sessions(data_dir):
    clicks = distinct(data_dir, "cell_events", "board_id", "seq")
    events = sorted(
        (click.player_id, click.ts) for click in clicks if click.player_id is not None
    )
    for player, player_events in groupby(events, lambda event: event[0]):
        times = [ts for _, ts in player_events]
        session_boundaries = [
            n
            for n in range(1, len(times))
            if times[n] - times[n - 1] > timedelta(minutes=30)
        ]
        yield from (
            (player, times[a], times[b - 1], b - a)
            for a, b in pairwise([0, *session_boundaries, len(times)])
        )
