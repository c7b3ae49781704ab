"""Models for gravity games. ``is_training`` selects the training boards; predictions cover the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.scalars import null_as_false
from seqgrid.games import lines
from seqgrid.games.boards import BOARD_KEY, column_of, n_cells
from seqgrid.games.mistakes import with_winning_cells
from seqgrid.games.two_seat import first_seat_won
from seqgrid.models.logistic import fit_logistic_regression
from seqgrid.plans.scratch import reliable_checkpoint, materialize
from seqgrid.plans.shapes import null_safe_join, with_costly_columns

# Smoothing prior: shrink each account's win-loss balance toward zero by adding this many neutral games.
_RECORD_PRIOR_GAMES = 5


def predict_first_player_win(
    games: DataFrame, is_training: Column, n_moves: int
) -> DataFrame:
    """Predict the first player's win probability from the first ``n_moves`` moves and the two accounts.

    Uses finished games longer than ``n_moves``. Each seat's features are its pieces' distance from the
    center, its number of immediately winning cells, and its account's win-loss record in other training games.
    """
    opening = F.slice("spots", 1, n_moves)
    finished_games = games.filter(
        (F.col("outcome") != "open") & (F.col("steps") > n_moves)
    )
    features = {"room": F.log(n_cells() / F.col("run_length"))}
    for seat in (0, 1):
        pieces = lines.cells_for_seat(opening, F.lit(seat))
        features[f"off_center_{seat}"] = F.aggregate(
            pieces,
            F.lit(0.0),
            lambda acc, cell: acc + _distance_from_center(column_of(cell)),
        )
        features[f"winning_cells_{seat}"] = F.size(
            lines.winning_cells(F.col("_chances"), F.lit(seat), F.lit(n_moves + 1))
        )
    examples = materialize(
        with_costly_columns(
            finished_games, _chances=lines.winning_chances(opening)
        ).select(
            *BOARD_KEY,
            F.col("player_id").alias("account_0"),
            F.col("opponent_id").alias("account_1"),
            is_training.alias("is_training"),
            first_seat_won().alias("first_won"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    examples = materialize(_with_win_loss_balance(examples))
    probability = fit_logistic_regression(
        examples.filter("is_training"), [*features, "record_0", "record_1"], "first_won"
    )
    return examples.filter(~F.col("is_training")).select(
        *BOARD_KEY, "first_won", probability.alias("p_first_win")
    )


def predict_next_columns(games: DataFrame, is_training: Column) -> DataFrame:
    """Predict the board column of each move from the preceding moves.

    Each non-full column is scored on whether it wins or blocks a win, its distance from the center,
    its occupancy, its proximity to the last two moves and the number of moves since it was last
    played. The highest-scoring column is predicted, with ties going to the leftmost.
    """
    step, c = F.col("step"), F.col("c")

    def to_board_columns(cells_column: str) -> Column:
        return F.transform(cells_column, lambda cell: column_of(cell))

    moves = materialize(
        with_winning_cells(
            with_costly_columns(games, played=to_board_columns("spots"))
        ).select(
            *BOARD_KEY,
            step,
            "height",
            "width",
            is_training.alias("is_training"),
            column_of(F.col("spot")).alias("actual_c"),
            to_board_columns("wins").alias("wins"),
            to_board_columns("threats").alias("threats"),
            F.reverse(F.slice("played", 1, step - 1)).alias("latest_first"),
        )
    )
    opponent_last_move = F.get("latest_first", 0)
    own_last_move = F.get("latest_first", 1)
    moves_since_played = F.when(
        F.col("stack") > 0, F.array_position("latest_first", c) - 1
    ).otherwise(step - 1)
    features = {
        "is_win": F.array_contains("wins", c),
        "is_block": F.array_contains("threats", c),
        "off_center": _distance_from_center(c),
        "off_center_squared": _distance_from_center(c) ** 2,
        "on_their_last": null_as_false(c == opponent_last_move),
        "beside_their_last": null_as_false(F.abs(c - opponent_last_move) == 1),
        "on_own_last": null_as_false(c == own_last_move),
        "beside_own_last": null_as_false(F.abs(c - own_last_move) == 1),
        "is_empty": F.col("stack") == 0,
        "neglect": F.least(F.floor(2 * moves_since_played / F.col("width")), F.lit(6)),
        "narrowness": 1 / F.col("width"),
    }
    candidates = (
        moves.withColumn("c", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .withColumn("stack", step - 1 - F.size(F.array_remove("latest_first", c)))
        .filter(F.col("stack") < F.col("height"))
        .withColumns(features)
    )

    # The features have low cardinality, so train on count-weighted combinations instead of every candidate.
    feature_counts = (
        candidates.filter("is_training")
        .groupBy(*features, (c == F.col("actual_c")).alias("is_played"))
        .count()
    )
    probability = fit_logistic_regression(
        reliable_checkpoint(feature_counts),
        list(features),
        "is_played",
        F.col("count"),
        penalty=1e-4,
    )
    prediction = F.max_by(c, F.floor(probability * 1e9) * F.col("width") - c).alias(
        "predicted_c"
    )
    return (
        candidates.filter(~F.col("is_training"))
        .groupBy(*BOARD_KEY, "step", "actual_c")
        .agg(prediction)
    )


def _distance_from_center(board_column: Column) -> Column:
    return F.abs(board_column - (F.col("width") - 1) / 2) / F.col("width")


def _with_win_loss_balance(examples: DataFrame) -> DataFrame:
    """Add each seat's smoothed, leave-one-out win-loss balance over the training games."""
    is_eligible = F.col("is_training") & ~null_as_false(
        F.col("account_0") == F.col("account_1")
    )
    first_balance = F.when(F.col("first_won"), 1).otherwise(-1)
    balances = (first_balance, -first_balance)
    seat_results = (
        F.struct(
            F.col(f"account_{seat}").alias("account"), balances[seat].alias("balance")
        )
        for seat in (0, 1)
    )
    account_stats = (
        examples.filter(is_eligible)
        .select(F.inline(F.array(*seat_results)))
        .dropna()
        .groupBy("account")
        .agg(F.sum("balance").alias("balance"), F.count("*").alias("n_games"))
    )
    n_excluded = is_eligible.cast("int")
    for seat in (0, 1):
        smoothed_balance = (F.col("balance") - n_excluded * balances[seat]) / (
            F.col("n_games") - n_excluded + _RECORD_PRIOR_GAMES
        )
        joined = null_safe_join(
            examples,
            account_stats.withColumnRenamed("account", f"account_{seat}"),
            [f"account_{seat}"],
        )
        examples = joined.withColumn(
            f"record_{seat}", F.coalesce(smoothed_balance, F.lit(0.0))
        ).drop("balance", "n_games")
    return examples
