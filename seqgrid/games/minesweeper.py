"""Mine generation and game replay for minesweeper boards.

A left click reveals exactly one cell: there is no flood fill, and the first click can lose. A right
click removes a flag, or places one on a covered cell if there are fewer than ``mine_count`` flags.
A flagged cell ignores left clicks. Each board stores its mines in ``mines``, an array of cell indexes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.arrays import empty_array, flat_map, let, scan, compress_runs
from seqgrid.functions.scalars import null_as_false, integer_divide
from seqgrid.functions.times import whole_units
from seqgrid.games.boards import (
    BOARD_KEY,
    LEFT,
    RIGHT,
    all_spots,
    count_neighbors,
    build_board_matrix,
    n_cells,
    on_board,
    row_stride,
    cell_index_at,
    neighbor_indexes,
    offsets_to_cell_indexes,
    explode_cells,
)
from seqgrid.operators.regions import label_cell_components
from seqgrid.plans.folds import Fold, compute_slice_start_states, compute_final_states
from seqgrid.plans.shapes import repartition_by_keys, with_costly_columns
from seqgrid.plans.slices import SplitPoints, find_split_points


def sample_mines(boards: DataFrame, seed: int) -> DataFrame:
    """Sample ``mine_count`` distinct cells per board, returning one row per mine, numbered in offset order.

    The cells with the lowest hash of seed, board key and offset are selected, so sampling is
    uniform and a board's layout depends only on the seed and the board.
    """

    def sort_key(offset: Column) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed).cast("long"), *BOARD_KEY, offset).alias("luck"),
            offset.alias("offset"),
        )

    candidates = F.sort_array(
        F.transform(F.sequence(F.lit(0), n_cells() - 1), sort_key)
    )
    sampled_offsets = F.sort_array(F.slice(candidates, 1, F.col("mine_count")).offset)
    offset = F.col("cell_offset")
    return (
        repartition_by_keys(boards, BOARD_KEY)
        .select(
            *BOARD_KEY,
            "height",
            "width",
            F.posexplode(sampled_offsets).alias("_index", "cell_offset"),
        )
        .select(
            *BOARD_KEY,
            (F.col("_index").cast("long") + 1).alias("mine_no"),
            "height",
            "width",
            offset,
            integer_divide(offset, F.col("width")).alias("r"),
            (offset % F.col("width")).alias("c"),
        )
    )


def with_mines(
    boards: DataFrame, mine_offsets: DataFrame, configs: DataFrame
) -> DataFrame:
    """Add ``mines`` to each board from the table of sampled mine offsets."""
    # Drop offsets beyond the largest board first to bound the size of each board's collect_set.
    max_cells = configs.select(F.max(n_cells())).scalar()
    offset = F.col("cell_offset")
    in_range = mine_offsets.filter((offset >= 0) & (offset < max_cells))
    mines_by_board = in_range.groupBy(*BOARD_KEY).agg(
        F.collect_set(offset).alias("mines")
    )
    joined = repartition_by_keys(boards, BOARD_KEY).join(
        mines_by_board, list(BOARD_KEY), "left"
    )
    return with_costly_columns(joined, mines=offsets_to_cell_indexes(F.col("mines")))


def with_marks(boards: DataFrame, marks: DataFrame, configs: DataFrame) -> DataFrame:
    """Add ``marks`` to each board: the indexes of its cells that appear in the marks table."""
    # As in ``with_mines``, the largest configuration bounds the size of each board's collect_set.
    r, c = F.col("r"), F.col("c")
    longest_side = configs.select(F.max(F.greatest("height", "width"))).scalar()
    in_range = marks.filter((r >= 0) & (c >= 0) & (F.greatest(r, c) < longest_side))
    marks_by_board = in_range.groupBy(*BOARD_KEY).agg(
        F.collect_set(F.struct(r, c)).alias("marks")
    )
    cells = F.filter("marks", lambda cell: on_board(cell.r, cell.c))
    indexes = F.coalesce(
        F.transform(cells, lambda cell: cell_index_at(cell.r, cell.c)),
        empty_array("bigint"),
    )
    return with_costly_columns(
        boards.join(marks_by_board, list(BOARD_KEY), "left"), marks=indexes
    )


def has_expected_mine_count() -> Column:
    """Return whether a board has exactly the configured number of mines."""
    return F.size("mines") == F.col("mine_count")


def first_left_clicks(
    clicks: DataFrame, boards: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join boards to their left-clicked cells, adding each cell's index (``spot``) and first left-click ``seq``."""
    r, c = F.col("r"), F.col("c")
    left_clicks = clicks.filter(F.col("button") == LEFT)
    first_clicks = left_clicks.groupBy(F.col("board_id").alias("_board"), r, c).agg(
        F.min("seq").alias("seq")
    )
    joined = boards.join(
        first_clicks, (F.col("board_id") == F.col("_board")) & on_board(r, c), how
    )
    return joined.select(*boards.columns, cell_index_at(r, c).alias("spot"), "seq")


def select_button_presses(
    clicks: DataFrame, keys: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select left and right clicks with their keys, the fields that ``sweeping`` reads and any extra columns."""
    button = F.col("button")
    fields = ["seq", "r", "c", (button == LEFT).alias("is_left")]
    return clicks.filter(button.isin(LEFT, RIGHT)).select(
        *keys, *fields, *extra_columns
    )


def flag_limits(boards: DataFrame) -> DataFrame:
    """Return each board's maximum number of active flags, one per mine, as ``cap``."""
    return boards.select(*BOARD_KEY, F.col("mine_count").alias("cap"))


def play_minesweeper(
    clicks: DataFrame, boards: DataFrame, cuts: SplitPoints | None = None
) -> DataFrame:
    """Replay each minesweeper board and add the fields of ``conclusion``. A board without clicks is open.

    Also add ``seconds``, the time from the first left click to the last valid click of the game.
    """
    presses = select_button_presses(clicks, BOARD_KEY, "ts")
    cuts = cuts or find_split_points(presses, BOARD_KEY, "seq")
    final_states = compute_final_states(
        presses, boards, BOARD_KEY, _timed_minesweeper_fold(), cuts
    )
    seconds = F.greatest(
        whole_units(F.col("state.started_at"), F.col("state.stopped_at"), "second"),
        F.lit(0),
    )
    return final_states.withColumn("result", conclusion("state.field")).select(
        *boards.columns, "result.*", seconds.alias("seconds")
    )


@cache
def sweeping() -> Fold:
    """Return the fold over button presses that tracks ``revealed`` cells, ``flags`` and the final press, ``end``."""
    no_cells = empty_array("bigint")
    return Fold(
        initial=_field_state(
            no_cells, no_cells, F.lit(None).cast("struct<seq: bigint, spot: bigint>")
        ),
        advance=lambda field, presses: F.aggregate(
            F.transform(_filter_valid_presses(presses), _with_cell_index),
            field,
            _apply_press,
        ),
        thin=_drop_redundant_presses,
        is_final=lambda field: field.end.isNotNull(),
    )


@cache
def conclusion(state: str) -> Column:
    """Build the game result struct from the named column, which holds the state of ``sweeping``.

    ``revealed_spots`` is in play order, ``flag_spots`` holds the active flags and ``fatal_spot``
    the mine that was hit. ``outcome`` is ``win``, ``loss`` or ``open``, and ``end_seq`` identifies
    the click that ended the game. ``revealed`` and ``mines_left`` are counts.
    """
    field = F.col(state)
    is_cleared = _is_cleared(F.size(field.revealed))
    return F.struct(
        field.revealed.alias("revealed_spots"),
        field.flags.alias("flag_spots"),
        F.when(~is_cleared, field.end.spot).alias("fatal_spot"),
        F.when(field.end.isNull(), "open")
        .when(is_cleared, "win")
        .otherwise("loss")
        .alias("outcome"),
        F.size(field.revealed).cast("long").alias("revealed"),
        (F.col("mine_count") - F.size(field.flags)).alias("mines_left"),
        field.end.seq.alias("end_seq"),
    )


def hint_grid(boards: DataFrame) -> DataFrame:
    """Return one row per cell with ``is_mine`` and the number of adjacent mines."""
    cell, mines = F.col("spot"), F.col("mines")
    return explode_cells(boards).select(
        *BOARD_KEY,
        "r",
        "c",
        F.array_contains(mines, cell).alias("is_mine"),
        count_neighbors(cell, mines).alias("n_neighbors"),
    )


def final_display(games: DataFrame) -> DataFrame:
    """Return the display status of each cell of a replayed board. A win flags every mine; a loss exposes them."""
    cell = F.col("spot")
    hint = F.when(
        F.col("status") == "revealed", count_neighbors(cell, F.col("mines"))
    ).alias("n_neighbors")
    return (
        explode_cells(games)
        .withColumn("status", _cell_status(cell))
        .select(*BOARD_KEY, "r", "c", "status", hint)
    )


def display_matrix() -> Column:
    """Render a replayed board as a string matrix: a hint, ``flag``, ``mine``, ``wrong_flag`` or null if covered."""

    def render_cell(cell: Column, status: Column) -> Column:
        hint = count_neighbors(cell, F.col("mines")).cast("string")
        return F.when(status == "revealed", hint).when(status != "covered", status)

    return build_board_matrix(
        lambda cell: let(_cell_status(cell), lambda status: render_cell(cell, status))
    )


def classify_clicks(
    clicks: DataFrame, boards: DataFrame, cuts: SplitPoints | None = None
) -> DataFrame:
    """Label each distinct click with its effect or the reason it was ignored, and add the resulting counters."""
    button = F.col("button")
    is_left = F.when(button.isin(LEFT, RIGHT), button == LEFT).alias("is_left")
    events = clicks.select(*BOARD_KEY, "seq", "r", "c", is_left, button)
    slices = compute_slice_start_states(
        events,
        boards,
        BOARD_KEY,
        sweeping(),
        cuts or find_split_points(events, BOARD_KEY, "seq"),
    )

    def make_result(field: Column, verdict: Column) -> Column:
        return F.struct(field.alias("field"), verdict.alias("verdict"))

    def apply_click(acc: Column, click: Column) -> Column:
        updated = let(
            _with_cell_index(click),
            lambda press: make_result(
                _apply_press(acc.field, press), _classify_press(acc.field, press)
            ),
        )
        return F.when(_is_valid(click), updated).otherwise(
            make_result(acc.field, F.lit("invalid"))
        )

    def summarize_result(result: Column) -> Column:
        return F.struct(
            result.verdict.alias("verdict"),
            F.size(result.field.revealed).cast("long").alias("revealed"),
            (F.col("mine_count") - F.size(result.field.flags)).alias("mines_left"),
        )

    effects = scan(
        F.col("events"),
        make_result(F.col("state"), F.lit(None).cast("string")),
        apply_click,
        summarize_result,
    )
    exploded_clicks = F.inline(
        F.arrays_zip("events", F.slice(effects, 2, F.size("events")).alias("effect"))
    )
    rows = slices.select(*BOARD_KEY, "width", "mines", exploded_clicks).select(
        "*", "events.*", "effect.*"
    )
    hint = F.when(
        F.col("verdict") == "revealed",
        count_neighbors(cell_index_at(F.col("r"), F.col("c")), F.col("mines")),
    )
    return rows.select(
        *BOARD_KEY,
        "seq",
        "button",
        "r",
        "c",
        "verdict",
        hint.alias("n_neighbors"),
        "revealed",
        "mines_left",
    )


def layout_difficulty(boards: DataFrame) -> DataFrame:
    """Score each layout as its number of openings (connected components of zero-hint cells) plus isolated hints."""

    def with_neighbors(column_name: str) -> Column:
        return flat_map(
            F.col(column_name), lambda cell: F.array(cell, *neighbor_indexes(cell))
        )

    with_zero_cells = with_costly_columns(
        boards, _zeros=F.array_except(all_spots(), with_neighbors("mines"))
    )
    isolated = F.array_except(all_spots(), F.concat("mines", with_neighbors("_zeros")))
    components = with_zero_cells.select(
        *BOARD_KEY,
        F.size(isolated).cast("long").alias("n_isolated"),
        label_cell_components(F.col("_zeros"), row_stride()).alias("_areas"),
    )
    component_labels = F.array_distinct("_areas")
    sizes = F.transform(
        component_labels,
        lambda label: F.size("_areas") - F.size(F.array_remove("_areas", label)),
    )
    return components.select(
        *BOARD_KEY,
        F.size(component_labels).cast("long").alias("n_openings"),
        F.coalesce(F.array_max(sizes), F.lit(0)).cast("long").alias("largest_opening"),
        "n_isolated",
        (F.size(component_labels) + F.col("n_isolated")).alias("difficulty"),
    )


@cache
def _timed_minesweeper_fold() -> Fold:
    """Extend ``sweeping`` with start and stop timestamps, nesting its state under ``field``."""
    base_fold = sweeping()

    def make_state(field: Column, started_at: Column, stopped_at: Column) -> Column:
        return F.struct(
            field.alias("field"),
            started_at.alias("started_at"),
            stopped_at.alias("stopped_at"),
        )

    def advance(state: Column, presses: Column) -> Column:
        def with_timestamps(field: Column, valid_presses: Column) -> Column:
            first_left = F.get(F.filter(valid_presses, lambda press: press.is_left), 0)
            last = F.try_element_at(valid_presses, F.lit(-1))
            return make_state(
                field,
                F.coalesce(state.started_at, first_left.ts),
                F.coalesce(last.ts, state.stopped_at),
            )

        def update_timer(field: Column) -> Column:
            valid_presses = _filter_valid_presses(
                F.filter(
                    presses, lambda press: ~null_as_false(press.seq > field.end.seq)
                )
            )
            return let(
                valid_presses,
                lambda valid_presses: with_timestamps(field, valid_presses),
            )

        return let(base_fold.advance(state.field, presses), update_timer)

    null_ts = F.lit(None).cast("timestamp_ntz")
    return Fold(
        make_state(base_fold.initial, null_ts, null_ts),
        advance,
        base_fold.thin,
        lambda state: base_fold.is_final(state.field),
    )


def _field_state(revealed: Column, flags: Column, end: Column) -> Column:
    return F.struct(revealed.alias("revealed"), flags.alias("flags"), end.alias("end"))


def _is_cleared(n_revealed: Column) -> Column:
    return n_revealed == n_cells() - F.col("mine_count")


def _is_valid(click: Column) -> Column:
    return click.is_left.isNotNull() & on_board(click.r, click.c)


def _filter_valid_presses(presses: Column) -> Column:
    return F.filter(presses, _is_valid)


def _with_cell_index(press: Column) -> Column:
    return F.struct(
        press.seq.alias("seq"),
        cell_index_at(press.r, press.c).alias("spot"),
        press.is_left.alias("is_left"),
    )


def _cell_status(cell: Column) -> Column:
    is_lost = F.col("outcome") == "loss"
    is_flagged = F.array_contains("flag_spots", cell)
    is_mine = F.array_contains("mines", cell)
    return (
        F.when(F.array_contains("revealed_spots", cell), "revealed")
        .when(is_flagged, F.when(is_lost & ~is_mine, "wrong_flag").otherwise("flag"))
        .when(
            (F.col("outcome") != "open") & is_mine,
            F.when(is_lost, "mine").otherwise("flag"),
        )
        .otherwise("covered")
    )


def _classify_press(field: Column, press: Column) -> Column:
    """Return the name of the branch that ``_apply_press`` takes for this press."""
    return (
        F.when(field.end.isNotNull(), "after_end")
        .when(F.array_contains(field.revealed, press.spot), "already_revealed")
        .when(
            F.array_contains(field.flags, press.spot),
            F.when(press.is_left, "on_flag").otherwise("flag_removed"),
        )
        .when(
            press.is_left,
            F.when(F.array_contains("mines", press.spot), "hit_mine").otherwise(
                "revealed"
            ),
        )
        .when(F.size(field.flags) < F.col("mine_count"), "flag_placed")
        .otherwise("no_flags_left")
    )


def _apply_press(field: Column, press: Column) -> Column:
    revealed = field.revealed
    flags = field.flags
    cell = press.spot
    end = F.struct(press.seq.alias("seq"), cell.alias("spot"))
    flag_removed = _field_state(revealed, F.array_remove(flags, cell), field.end)
    flag_placed = _field_state(revealed, F.array_append(flags, cell), field.end)
    cell_revealed = _field_state(
        F.array_append(revealed, cell),
        flags,
        F.when(_is_cleared(F.size(revealed) + 1), end),
    )
    mine_hit = _field_state(revealed, flags, end)
    return (
        F.when(field.end.isNotNull() | F.array_contains(revealed, cell), field)
        .when(
            F.array_contains(flags, cell),
            F.when(press.is_left, field).otherwise(flag_removed),
        )
        .when(
            press.is_left,
            F.when(F.array_contains("mines", cell), mine_hit).otherwise(cell_revealed),
        )
        .when(F.size(flags) < F.col("mine_count"), flag_placed)
        .otherwise(field)
    )


def _drop_redundant_presses(presses: Column) -> Column:
    """Deduplicate consecutive left clicks per cell and compress runs of identical presses.

    The last valid press is always kept because it may determine the stop timestamp.
    """

    def deduplicate_left_clicks(valid_presses: Column) -> Column:
        def key_by_cell(press: Column) -> Column:
            return F.struct(
                cell_index_at(press.r, press.c).alias("spot"), press.alias("press")
            )

        def filter_entries(entries: Column) -> Column:
            def should_keep(entry: Column, index: Column) -> Column:
                prev = F.get(entries, index - 1)
                is_duplicate = null_as_false(
                    (prev.spot == entry.spot) & prev.press.is_left & entry.press.is_left
                )
                return ~is_duplicate | (
                    entry.press.seq == F.element_at(valid_presses, -1).seq
                )

            return F.sort_array(F.filter(entries, should_keep).press)

        return let(
            F.sort_array(F.transform(valid_presses, key_by_cell)), filter_entries
        )

    def press_key(press: Column) -> Column:
        return cell_index_at(press.r, press.c) * 2 + press.is_left.cast("long")

    return let(
        let(_filter_valid_presses(presses), deduplicate_left_clicks),
        lambda deduped: compress_runs(deduped, press_key),
    )
