"""Minesweeper jobs: layouts, results, flags and inference from hints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.functions.scalars import integer_divide
from seqgrid.games import mine_logic, mine_odds, minesweeper
from seqgrid.games.boards import (
    BOARD_KEY,
    MINESWEEPER,
    RIGHT,
    n_cells,
    filter_in_bounds_clicks,
    explode_cells,
)
from seqgrid.operators import masks, quotas, sessions
from seqgrid.plans.slices import NO_SPLIT_POINTS, find_split_points
from seqgrid.sources.boards import (
    read_boards,
    read_clicks,
    read_boards_with_mines,
    read_minesweeper_games,
)
from seqgrid.sources.tables import publish_table, read_table

RESULT_COLUMNS = ("board_id", "outcome", "revealed", "mines_left", "end_seq", "seconds")


def deal_mine_boards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Generate and write a random layout for each board with exactly its configured mine count."""
    layouts = minesweeper.sample_mines(
        read_boards(spark, data_dir, [MINESWEEPER]), seed
    )
    return publish_table(layouts, output_dir, "mine_layouts")


def minesweeper_game_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each board from its clicks and mine layout, and write its outcome, progress, mines left and time."""
    games = read_minesweeper_games(spark, data_dir)
    return publish_table(
        games.select(*RESULT_COLUMNS), output_dir, "minesweeper_game_results"
    )


def minesweeper_final_display(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each board's final display: hints, flags and, after a loss, missed mines and incorrect flags."""
    cells = minesweeper.final_display(read_minesweeper_games(spark, data_dir))
    return publish_table(cells, output_dir, "minesweeper_final_display")


def minesweeper_click_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each click by its effect or the reason it was ignored, with the resulting hint and counters."""
    clicks, split_points = read_clicks(spark, data_dir, [MINESWEEPER])
    return minesweeper.classify_clicks(
        clicks, read_boards_with_mines(spark, data_dir), split_points
    )


def mine_hint_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the sampled mine offsets into full boards with each cell's adjacent mine count."""
    return minesweeper.hint_grid(read_boards_with_mines(spark, data_dir))


def mine_board_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each layout's difficulty from its connected zero-hint regions and the hints outside them."""
    return minesweeper.layout_difficulty(read_boards_with_mines(spark, data_dir))


def mine_draw_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mines are uniformly distributed in complete layouts, with a z-score per configuration and cell."""
    complete_layouts = read_boards_with_mines(spark, data_dir).filter(
        minesweeper.has_expected_mine_count()
    )
    counts = (
        explode_cells(complete_layouts)
        .groupBy("config_id", "height", "width", "mine_count", "r", "c")
        .agg(
            F.count("*").alias("n_boards"),
            F.count_if(F.array_contains("mines", F.col("spot"))).alias("n_mines"),
        )
    )
    density = F.col("mine_count") / n_cells()
    expected = F.col("n_boards") * F.col("mine_count") / n_cells()
    z_score = F.try_divide(
        F.col("n_mines") - expected, F.sqrt(expected * (1 - density))
    )
    return counts.select(
        "config_id",
        "r",
        "c",
        "n_boards",
        "n_mines",
        expected.alias("expected"),
        z_score.alias("z"),
    )


def mark_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every row of the click log with whether its cell contains a mine."""
    cell_key = [*BOARD_KEY, "r", "c"]
    clicks = read_table(spark, data_dir, "cell_events").select(
        *BOARD_KEY, "seq", "r", "c"
    )
    return masks.mark_members(
        clicks, _mine_cells(spark, data_dir, read_boards(spark, data_dir)), cell_key
    )


def reconcile_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile right clicks with actual mines, classifying cells as confirmed, falsely marked, missed or clear."""
    right_clicks = read_table(spark, data_dir, "cell_events").filter(
        F.col("button") == RIGHT
    )
    configs = read_table(spark, data_dir, "board_configs")
    boards = minesweeper.with_marks(
        read_boards_with_mines(spark, data_dir), right_clicks, configs
    )
    verdict = masks.verdict(
        *(F.array_contains(column, F.col("spot")) for column in ("marks", "mines"))
    )
    return explode_cells(boards).select(*BOARD_KEY, "r", "c", verdict.alias("verdict"))


def capped_toggle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate flag toggle requests with flags capped at the board's mine count, ignoring all other events."""
    right_clicks = read_table(spark, data_dir, "cell_events").filter(
        F.col("button") == RIGHT
    )
    boards = read_boards(spark, data_dir, [MINESWEEPER])
    requests = filter_in_bounds_clicks(right_clicks, boards)
    split_points = find_split_points(right_clicks, BOARD_KEY, "seq")
    return quotas.capped_toggle(
        requests,
        BOARD_KEY,
        "seq",
        ["r", "c"],
        minesweeper.flag_limits(boards),
        cuts=split_points,
    )


def coverage_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the safe cells clicked on each board, and find the click that would have cleared it."""
    boards = read_boards_with_mines(spark, data_dir)
    target = (n_cells() - F.col("mine_count")).alias("target")
    first_clicks = minesweeper.first_left_clicks(
        read_table(spark, data_dir, "cell_events"), boards, "left"
    )
    safe_cell_index = F.when(
        ~F.array_contains("mines", F.col("spot")), F.col("spot")
    ).alias("spot")
    safe_clicks = first_clicks.select(*BOARD_KEY, target, safe_cell_index, "seq")
    # Group size is bounded by the board's cell count, so no group needs splitting.
    return sessions.coverage_completion(
        safe_clicks,
        [*BOARD_KEY, "target"],
        "spot",
        "seq",
        F.col("target"),
        cuts=NO_SPLIT_POINTS,
    )


def flag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each player's final flags in finished games."""
    finished_games = read_minesweeper_games(spark, data_dir).filter(
        F.col("outcome") != "open"
    )
    n_confirmed = F.sum(F.size(F.array_intersect("flag_spots", "mines")))
    n_flags = F.sum(F.size("flag_spots"))
    n_mines = F.sum(F.size("mines"))
    return finished_games.groupBy("player_id").agg(
        F.count("*").alias("n_boards"),
        n_confirmed.alias("n_confirmed"),
        (n_flags - n_confirmed).alias("n_false"),
        (n_mines - n_confirmed).alias("n_missed"),
        F.try_divide(n_confirmed, n_flags).alias("flag_precision"),
        F.try_divide(n_confirmed, n_mines).alias("flag_recall"),
    )


def first_click_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed and expected rates of hitting a mine on the first reveal."""
    is_lost = F.col("outcome") == "loss"
    has_no_reveals = F.col("revealed") == 0
    counts = (
        read_minesweeper_games(spark, data_dir)
        .filter(is_lost | ~has_no_reveals)
        .groupBy("config_id", (F.col("mine_count") / n_cells()).alias("expected_rate"))
        .agg(
            F.count("*").alias("n_started"), F.count_if(has_no_reveals).alias("n_lost")
        )
    )
    loss_rate = (F.col("n_lost") / F.col("n_started")).alias("loss_rate")
    return counts.select("config_id", "n_started", "n_lost", loss_rate, "expected_rate")


def mine_deduction_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which boards are solvable from the player's first click by simple deduction, without guessing."""
    clicks = read_table(spark, data_dir, "cell_events")
    first_clicks = minesweeper.first_left_clicks(
        clicks, read_boards(spark, data_dir, [MINESWEEPER])
    )
    start_cells = first_clicks.groupBy(*BOARD_KEY).agg(
        F.min_by("spot", "seq").alias("start")
    )
    return mine_logic.deduction_closure(
        read_boards_with_mines(spark, data_dir).join(start_cells, "board_id"),
        F.col("start"),
    )


def mine_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mine probability of each unrevealed cell on unfinished boards, using only visible hints."""
    games = read_minesweeper_games(spark, data_dir)
    return mine_odds.mine_probabilities(
        games.filter(
            (F.col("outcome") == "open") & minesweeper.has_expected_mine_count()
        )
    )


def _mine_cells(spark: SparkSession, data_dir: str, boards: DataFrame) -> DataFrame:
    offset = F.col("cell_offset")
    width = F.col("width")
    draws = (
        read_table(spark, data_dir, "mine_draws").distinct().join(boards, "board_id")
    )
    in_bounds_draws = draws.filter((offset >= 0) & (offset < n_cells()))
    return in_bounds_draws.select(
        *BOARD_KEY,
        integer_divide(offset, width).alias("r"),
        (offset % width).alias("c"),
    )
