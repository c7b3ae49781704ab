"""Pure-Python reference implementation that replays the three games click by click to validate the Spark jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from datetime import datetime
from itertools import product

DIRECTIONS = ((0, 1), (1, 0), (1, 1), (1, -1))
Cell = tuple[int, int]


def neighbors_of(cell: Cell) -> list[Cell]:
    return [
        (cell[0] + dr, cell[1] + dc)
        for dr, dc in product((-1, 0, 1), repeat=2)
        if dr or dc
    ]


def count_in_direction(
    labels: dict[Cell, int], cell: Cell, label: int, dr: int, dc: int
) -> int:
    n = 0
    while labels.get((cell[0] + (n + 1) * dr, cell[1] + (n + 1) * dc)) == label:
        n += 1
    return n


def run_lengths(labels: dict[Cell, int], cell: Cell, label: int) -> list[int]:
    """Return the run lengths along the row, column and both diagonals if ``label`` were placed at ``cell``."""
    return [
        1
        + count_in_direction(labels, cell, label, dr, dc)
        + count_in_direction(labels, cell, label, -dr, -dc)
        for dr, dc in DIRECTIONS
    ]


def find_connected_regions(cells: set[Cell]) -> list[set[Cell]]:
    unvisited, regions = set(cells), []
    while unvisited:
        region, frontier = set(), {unvisited.pop()}
        while frontier:
            region |= frontier
            frontier = {
                neighbor for cell in frontier for neighbor in neighbors_of(cell)
            } & unvisited
            unvisited -= frontier
        regions.append(region)
    return regions


@dataclass
class Board:
    game: str
    height: int
    width: int
    run_length: int
    mine_count: int
    has_page_flaw: bool = False
    mines: set[Cell] = field(default_factory=set)
    outcome: str = "open"
    winner: int | None = None
    end_seq: int | None = None
    pieces: dict[Cell, int] = field(default_factory=dict)
    verdicts: list[tuple] = field(default_factory=list)
    revealed: list[Cell] = field(default_factory=list)
    flags: set[Cell] = field(default_factory=set)
    started_at: datetime | None = None
    stopped_at: datetime | None = None

    @property
    def cells(self) -> list[Cell]:
        return list(product(range(self.height), range(self.width)))

    @property
    def first_label(self) -> int:
        return int(self.game == "gravity")

    @property
    def steps(self) -> int:
        return len(self.revealed if self.game == "minesweeper" else self.pieces)

    @property
    def seconds(self) -> int:
        return (
            max(0, math.floor((self.stopped_at - self.started_at).total_seconds()))
            if self.started_at
            else 0
        )

    def has(self, r: int | None, c: int | None) -> bool:
        return (
            r is not None
            and c is not None
            and 0 <= r < self.height
            and 0 <= c < self.width
        )

    def hide_mines(self, offsets) -> None:
        self.mines = {
            divmod(n, self.width)
            for n in offsets
            if n is not None and 0 <= n < self.height * self.width
        }

    def neighbors(self, cell: Cell) -> set[Cell]:
        return {neighbor for neighbor in neighbors_of(cell) if self.has(*neighbor)}

    def hint(self, cell: Cell) -> int:
        return len(self.mines.intersection(neighbors_of(cell)))

    def is_playable(self, pieces: dict[Cell, int], cell: Cell) -> bool:
        is_supported = (
            self.game != "gravity"
            or cell[0] == self.height - 1
            or (cell[0] + 1, cell[1]) in pieces
        )
        return cell not in pieces and is_supported

    def status(self, cell: Cell) -> str:
        if cell in self.revealed:
            return "revealed"
        if self.outcome == "loss" and (cell in self.flags) != (cell in self.mines):
            return "mine" if cell in self.mines else "wrong_flag"
        return (
            "flag"
            if cell in self.flags or (self.outcome == "win" and cell in self.mines)
            else "covered"
        )

    def matrix(self, values: dict[Cell, object]) -> list[list]:
        return [
            [values.get((r, c)) for c in range(self.width)] for r in range(self.height)
        ]

    def wins(self, pieces: dict[Cell, int], cell: Cell, label: int) -> bool:
        row_run, *other_runs = run_lengths(pieces, cell, label)
        if self.has_page_flaw and self.game == "gravity":
            left, right = (
                min(self.run_length - 1, count_in_direction(pieces, cell, label, 0, dc))
                for dc in (-1, 1)
            )
            row_run *= self.run_length - 1 in (right, left + right)
        return max(row_run, *other_runs) >= self.run_length

    def click(
        self, seq: int, button: str | None, r: int | None, c: int | None, ts: datetime
    ) -> None:
        if self.game == "minesweeper":
            verdict = self._sweep(seq, button, (r, c), ts)
            hint = self.hint((r, c)) if verdict == "revealed" else None
            self.verdicts.append(
                (
                    seq,
                    button,
                    r,
                    c,
                    verdict,
                    hint,
                    self.steps,
                    self.mine_count - len(self.flags),
                )
            )
        else:
            verdict = self._place(seq, button, (r, c))
            move = (
                (len(self.pieces), self.pieces[r, c])
                if verdict == "accepted"
                else (None, None)
            )
            self.verdicts.append((seq, r, c, verdict, *move))

    def _place(self, seq: int, button: str | None, cell: Cell) -> str:
        if button != "left" or not self.has(*cell):
            return "invalid"
        if self.outcome != "open":
            return "after_end"
        if cell in self.pieces:
            return "occupied"
        if not self.is_playable(self.pieces, cell):
            return "unsupported"
        label = self.pieces[cell] = self.first_label + len(self.pieces) % 2
        if self.wins(self.pieces, cell, label):
            self.outcome, self.winner, self.end_seq = "win", label, seq
        elif len(self.pieces) == self.height * self.width:
            self.outcome, self.end_seq = "draw", seq
        return "accepted"

    def _sweep(self, seq: int, button: str | None, cell: Cell, ts: datetime) -> str:
        if button not in ("left", "right") or not self.has(*cell):
            return "invalid"
        if self.outcome != "open":
            return "after_end"
        self.stopped_at = ts
        if button == "left":
            self.started_at = self.started_at or ts
        if cell in self.revealed:
            return "already_revealed"
        if button == "right":
            return self._toggle_flag(cell)
        if cell in self.flags:
            return "on_flag"
        if cell in self.mines:
            self.outcome, self.end_seq = "loss", seq
            return "hit_mine"
        self.revealed.append(cell)
        if len(self.revealed) == self.height * self.width - self.mine_count:
            self.outcome, self.end_seq = "win", seq
        return "revealed"

    def _toggle_flag(self, cell: Cell) -> str:
        if cell not in self.flags and len(self.flags) == self.mine_count:
            return "no_flags_left"
        self.flags ^= {cell}
        return "flag_placed" if cell in self.flags else "flag_removed"
