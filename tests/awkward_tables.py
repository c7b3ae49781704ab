"""Small input tables covering edge cases: nulls, duplicates, ties, orphan rows and heavily skewed keys.

All data is synthetic, including the names and malformed upload bodies.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import product
from random import Random

START = datetime(2025, 3, 3)
HUGE_INT = 2**62
CONFIGS = {
    1: ("gravity", 4, 7, 4, 0),
    2: ("gravity", 2, 3, 3, 0),
    3: ("gravity", 5, 1, 2, 0),
    4: ("gravity", 3, 3, 1, 0),
    5: ("tictactoe", 3, 3, 3, 0),
    6: ("tictactoe", 1, 1, 1, 0),
    7: ("tictactoe", 4, 4, 4, 0),
    8: ("minesweeper", 4, 5, 0, 3),
    9: ("minesweeper", 1, 6, 0, 1),
    10: ("minesweeper", 2, 2, 0, 0),
    11: ("minesweeper", 5, 1, 0, 2),
    12: ("gravity", 3, 4, 2, 0),
}
UNUSED_CONFIG, UNKNOWN_CONFIG = 50, 99
PLAYERS = [None, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 77]
GAME_NAMES = ["gravity", "tictactoe", "minesweeper"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    boards, mine_draws, cell_events = _generate_boards(rng)
    logs = {
        "mine_draws": mine_draws,
        "cell_events": cell_events,
        "page_actions": _generate_page_actions(rng),
        "offline_uploads": _generate_uploads(rng),
        "saved_boards": _generate_saves(rng),
        "grid_claims": _generate_claims(rng),
        "grid_masks": [
            (
                rng.randrange(6),
                _maybe_null(rng, rng.randint(-9, 9)),
                rng.randint(-9, 9),
                "x",
            )
            for _ in range(30)
        ],
        "events": _generate_events(rng),
    }
    devices = ["phone", "Phone", None]
    labels = [True, False, None]
    return {
        "board_configs": [(config_id, *config) for config_id, config in CONFIGS.items()]
        + [(UNUSED_CONFIG, "gravity", 2, 2, 2, 0)],
        "players": [
            (
                n,
                rng.choice([" Ada", "ユキ", None]),
                rng.choice(devices),
                START,
                labels[n % 3],
            )
            for n in range(1, 10)
        ],
        "boards": boards,
        **{name: _shuffle_with_duplicates(rng, rows) for name, rows in logs.items()},
    }


def _shuffle_with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows shuffled with duplicates added, including 100 copies of a single row."""
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * 100
    )
    rng.shuffle(with_duplicates)
    return with_duplicates


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.03 else value


def _random_timestamp(rng: Random) -> datetime:
    return START + timedelta(hours=rng.randrange(-4, 27 * 24, 2))


def _generate_seq_and_timestamps(
    rng: Random, n: int
) -> list[tuple[int, datetime, datetime]]:
    """Generate increasing ``seq`` with gaps, event times that may tie or decrease, and arrivals up to 16 days late."""
    seq = rng.choice([0, 0, 3, 2**40])
    ts = _random_timestamp(rng)
    rows = []
    gap_seconds = [0, 0.3, 0.3, 1, 1.000001, 7.5, 1800, 1800.000001] + rng.choice(
        [[], [-90.5]]
    )
    for _ in range(n):
        seq += rng.choice([1, 1, 1, 2, 70])
        ts += timedelta(seconds=rng.choice(gap_seconds))
        rows.append((seq, ts, ts + timedelta(days=rng.choice([0] * 8 + [3, 16]))))
    return rows


def _generate_clicks(
    rng: Random, game: str, height: int, width: int, mines: list, n: int
) -> list[tuple]:
    cells = list(product(range(height), range(width)))
    safe_cells = [(r, c) for r, c in cells if r * width + c not in mines] or cells
    column_heights = [0] * width
    avoids_mines = rng.random() < 0.6
    clicks = []
    while len(clicks) < n:
        button = rng.choice(
            ["left"] * 12
            + ["right"] * (5 if game == "minesweeper" else 1)
            + ["middle", "Left", None]
        )
        r, c = rng.choice(safe_cells if avoids_mines and button == "left" else cells)
        if game == "gravity" and button == "left" and rng.random() < 0.8:
            r, column_heights[c] = (
                max(0, height - 1 - column_heights[c]),
                column_heights[c] + 1,
            )
        if rng.random() < 0.06:
            r, c = rng.choice(
                [
                    (None, c),
                    (r, None),
                    (-1, c),
                    (r, width),
                    (height, c),
                    (r + 1, -1),
                    (HUGE_INT, HUGE_INT),
                ]
            )
        clicks += [(button, r, c)] * rng.choice([1] * 12 + [2, 3, 4, 5])
    return clicks


def _generate_non_terminal_clicks(
    rng: Random, game: str, height: int, width: int
) -> list[tuple]:
    """Generate hundreds of clicks that do not end the game, such as flag toggles or clicks on unsupported cells."""
    if game == "minesweeper":
        return [
            ("right", rng.randrange(height), rng.randrange(width)) for _ in range(1100)
        ]
    return [
        (
            "left",
            rng.randrange(1 if game == "tictactoe" else height - 1),
            rng.randrange(2),
        )
        for _ in range(300)
    ]


def _generate_boards(rng: Random) -> tuple[list, list, list]:
    boards, mine_draws, cell_events = [], [], []
    # The last click fills a gap to complete a run of five in the bottom row.
    long_run_clicks = [("left", r, c) for c in (0, 1, 3, 4) for r in (3, 2)] + [
        ("left", 3, 2)
    ]
    config_ids = [1, 5, 8, 1, 1] + rng.choices(
        [*CONFIGS, 1, 1, 5, 5, 5, 8, 8, 8], k=160
    )
    for board_id, config_id in enumerate(config_ids):
        game, height, width, _, mine_count = CONFIGS[config_id]
        mines = rng.sample(
            range(height * width), max(0, mine_count + rng.choice([0] * 8 + [-1, 1]))
        )
        mine_draws += [
            (board_id, offset)
            for offset in mines
            + rng.sample([None, -1, height * width, HUGE_INT], rng.randrange(2))
        ]
        clicks = _generate_clicks(
            rng, game, height, width, mines, rng.choice([0, 2, 8, 20, 40, 120])
        )
        if board_id < 3:
            clicks = _generate_non_terminal_clicks(
                rng, game, height, width
            ) + _generate_clicks(rng, game, height, width, mines, 300)
        elif board_id < 5:
            clicks = [
                (button, r, c if board_id == 3 else width - 1 - c)
                for button, r, c in long_run_clicks
            ]
        player = rng.choice(PLAYERS)
        cell_events += [
            (board_id, seq, _maybe_null(rng, player), ts, received_at, *click)
            for (seq, ts, received_at), click in zip(
                _generate_seq_and_timestamps(rng, len(clicks)), clicks
            )
        ]
        if board_id % 40 != 39:
            stored_config_id = UNKNOWN_CONFIG if board_id % 40 == 38 else config_id
            boards.append(
                (
                    board_id,
                    stored_config_id,
                    player,
                    rng.choice(PLAYERS),
                    _random_timestamp(rng).replace(hour=0),
                )
            )
    return boards, mine_draws, cell_events


def _generate_page_actions(rng: Random) -> list[tuple]:
    board_sizes = {"gravity": (8, 10), "tictactoe": (3, 3), "minesweeper": (9, 9)}
    rows = []
    for visit_id in range(25):
        game, mines, actions, player = "gravity", [], [], rng.choice(PLAYERS)
        for _ in range(30 if visit_id == 0 else rng.randrange(1, 6)):
            clicks = _generate_clicks(
                rng,
                game,
                *board_sizes[game],
                mines or [],
                rng.choice([0, 0, 5, 25, 25, 90]),
            )
            if game == "minesweeper" and mines and rng.random() < 0.3:
                clicks = [
                    ("left", *divmod(offset, 9))
                    for offset in range(81)
                    if offset not in mines
                ]
            actions += [(kind, None, r, c, None) for kind, r, c in clicks]
            kind = rng.choice(["restart", "tab", "tab", "load", None])
            tab = rng.choice([*GAME_NAMES * 3, "Gravity", None])
            mines = rng.choice(
                [rng.sample(range(81), 10)] * 5
                + [None, [], [None, 81, -1], [4, 4, None, 90]]
            )
            actions.append((kind, tab, None, None, mines))
            game = tab if kind == "tab" and tab in GAME_NAMES else game
        rows += [
            (visit_id, seq, player, *timestamps, *action)
            for (seq, *timestamps), action in zip(
                _generate_seq_and_timestamps(rng, len(actions)), actions
            )
        ]
    return rows


def _generate_uploads(rng: Random) -> list[tuple]:
    def generate_action() -> object:
        fields = {
            "seq": rng.randrange(40),
            "t": 1741000000000 + rng.randrange(10**9),
            "kind": "left",
            "r": 1,
            "c": 2,
        }
        edge_cases = {
            "seq": ["7", 7.5, None, 2**63, True],
            "t": [-1, 0, 253402300799999, 253402300800000, HUGE_INT, "now"],
            "kind": [" Right ", "TAB", "jump", "", 3, None],
            "tab": ["gravity", "", 5, ["gravity"]],
            "r": ["1", 1.5, None, -HUGE_INT],
            "mines": [[1, 2], "none"],
            "unknown": [{"seq": 1}],
        }
        for name in rng.sample(list(edge_cases), rng.randrange(3)):
            fields[name] = rng.choice(edge_cases[name])
        return (
            fields
            if rng.random() < 0.9
            else rng.choice([None, 5, json.dumps(fields), [fields], {}])
        )

    def generate_body() -> str | None:
        text = json.dumps(
            {
                "note": "ü",
                "actions": [generate_action() for _ in range(rng.randrange(6))],
            },
            indent=rng.choice([None, 1]),
        )
        malformed_bodies = [
            None,
            "",
            "null",
            "{}",
            '{"actions":{}}',
            '{"actions":"[]"}',
            text[:-1],
            f"{text} x",
            f"[{text}]",
            f"{text},{text}",
        ]
        return text if rng.random() < 0.75 else rng.choice(malformed_bodies)

    return [
        (
            upload_id,
            rng.randrange(20, 28),
            rng.choice(PLAYERS),
            START + timedelta(days=rng.randrange(3)),
            generate_body(),
        )
        for upload_id in range(150)
    ]


def _generate_saves(rng: Random) -> list[tuple]:
    rows = []
    for save_id in range(300):
        config_id = rng.choice([1, 2, 5, 5, 5, 6, 7, 8])
        game, height, width, *_ = CONFIGS[config_id]
        first_label, steps = int(game == "gravity"), rng.randint(0, height * width)
        matrix = [[None] * width for _ in range(height)]
        for step in range(steps):
            r, c = rng.choice(
                [
                    (r, c)
                    for r, c in product(range(height), range(width))
                    if matrix[r][c] is None
                ]
            )
            if game == "gravity":
                r = max(row for row in range(height) if matrix[row][c] is None)
            matrix[r][c] = first_label + step % 2
        corrupted = [
            None,
            [],
            matrix[::-1],
            matrix[::-1],
            [None, *matrix[1:]],
            [[], *matrix],
            [[*row, 1] for row in matrix],
        ]
        corrupted += [[[label] * width, *matrix[1:]] for label in (first_label, 7)]
        counters = {"steps": steps, "turn": first_label + steps % 2}
        counters = rng.choice(
            [counters] * 8
            + [None, {**counters, "turn": None}, {**counters, "steps": steps + 2}]
        )
        slot = (rng.choice(PLAYERS), rng.choice(["a", "a", "A", "a ", "", "é", None]))
        timestamps = (_random_timestamp(rng).replace(hour=0), _random_timestamp(rng))
        stored_config_id = UNKNOWN_CONFIG if rng.random() < 0.03 else config_id
        rows.append(
            (
                save_id,
                stored_config_id,
                *slot,
                *timestamps,
                matrix if rng.random() < 0.7 else rng.choice(corrupted),
                counters,
            )
        )
    return rows


def _generate_claims(rng: Random) -> list[tuple]:
    rows = []
    for grid_id in range(30):
        radius, n_claims = (
            (13, 1100) if grid_id == 0 else (rng.randrange(1, 7), rng.randrange(1, 120))
        )
        for seq, _, received_at in _generate_seq_and_timestamps(rng, n_claims):
            r, c = rng.randint(-radius, radius), rng.randint(-radius, radius) * (
                10**9 if rng.random() < 0.02 else 1
            )
            claim = (
                _maybe_null(rng, value)
                for value in (r, c, rng.choice([0, 0, 0, 1, 1, 2]))
            )
            rows.append((grid_id, seq, *claim, rng.choice(PLAYERS), received_at))
    return rows


def _generate_events(rng: Random) -> list[tuple]:
    event_types = [
        "signup",
        "signup",
        "view",
        "view",
        "click",
        "click",
        "click",
        "purchase",
        "error",
        "Click",
        None,
    ]
    timestamps = (
        _random_timestamp(rng) + timedelta(seconds=rng.random() * 7200)
        for _ in range(1200)
    )
    return [
        (
            rng.randrange(700),
            _maybe_null(rng, ts),
            rng.choice(PLAYERS),
            rng.choice(event_types),
            1.0,
            "{}",
        )
        for ts in timestamps
    ]
