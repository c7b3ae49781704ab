"""Jobs that incrementally update tables from weekly log loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seqgrid.functions.scalars import null_as_false
from seqgrid.games.boards import BOARD_KEY, GAMES
from seqgrid.games.results import GAME_STATE_SCHEMA, replay_games
from seqgrid.jobs.claims import CELL_KEY, filter_valid_claims
from seqgrid.plans.ranges import KeyLookup
from seqgrid.plans.scratch import materialize
from seqgrid.sources.boards import read_boards_with_mines
from seqgrid.sources.commits import UpsertTable
from seqgrid.sources.loads import WeeklyLoad, apply_weekly_loads
from seqgrid.sources.tables import output_path, read_table

OWNERS_SCHEMA = "grid_id bigint, r bigint, c bigint, seq bigint, label bigint, n_claims bigint, n_replaced bigint"
RESULTS_SCHEMA = f"""
    board_id bigint, game string, outcome string, winner bigint, steps bigint, last_load date,
    first_load date, last_seq bigint, applied_seq bigint, state {GAME_STATE_SCHEMA}
"""
SLOTS_SCHEMA = """
    player_id bigint, slot_name string, save_id bigint, config_id bigint, saved_at timestamp_ntz,
    matrix array<array<bigint>>, n_saves bigint
"""
SLOT_KEY = ["player_id", "slot_name"]


def claims_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge weekly claims into the cell owners table. The earliest claim wins, even if it arrives late."""

    def build_owner_updates(load: WeeklyLoad) -> DataFrame:
        new_claims = (
            load.rows.select(*CELL_KEY, "seq", "label")
            .distinct()
            .groupBy(*CELL_KEY)
            .agg(
                F.min("seq").alias("new_seq"),
                F.min_by("label", "seq").alias("new_label"),
                F.count("*").alias("n_new"),
            )
        )
        merged = new_claims.join(load.stored, CELL_KEY, "left").fillna(
            0, ["n_claims", "n_replaced"]
        )
        replaces_owner = null_as_false(F.col("new_seq") < F.col("seq"))
        return merged.select(
            *CELL_KEY,
            F.least("seq", "new_seq").alias("seq"),
            F.when(F.col("seq") < F.col("new_seq"), F.col("label"))
            .otherwise(F.col("new_label"))
            .alias("label"),
            (F.col("n_claims") + F.col("n_new")).alias("n_claims"),
            (F.col("n_replaced") + replaces_owner.cast("long")).alias("n_replaced"),
        )

    table = UpsertTable(
        spark, output_path(spark, output_dir, "cell_owners"), OWNERS_SCHEMA, CELL_KEY
    )
    return apply_weekly_loads(
        filter_valid_claims(read_table(spark, data_dir, "grid_claims")),
        table,
        build_owner_updates,
    )


def saved_board_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest save for each player and slot. Late-arriving saves never overwrite newer ones."""
    save_columns = ["save_id", "config_id", "saved_at", "matrix"]

    def build_slot_updates(load: WeeklyLoad) -> DataFrame:
        new_saves = (
            load.rows.select(*SLOT_KEY, *save_columns)
            .distinct()
            .withColumns({"n_saves": F.lit(1), "is_new": F.lit(True)})
        )
        slots = (
            new_saves.unionByName(load.stored, allowMissingColumns=True)
            .groupBy(*SLOT_KEY)
            .agg(
                F.max_by(
                    F.struct(*save_columns), F.struct("saved_at", "save_id")
                ).alias("newest"),
                F.sum("n_saves").alias("n_saves"),
                F.some("is_new").alias("is_touched"),
            )
        )
        return slots.filter("is_touched").select(*SLOT_KEY, "newest.*", "n_saves")

    saves = read_table(spark, data_dir, "saved_boards").filter(
        F.col("player_id").isNotNull()
    )
    table = UpsertTable(
        spark, output_path(spark, output_dir, "saved_slots"), SLOTS_SCHEMA, SLOT_KEY
    )
    return apply_weekly_loads(saves, table, build_slot_updates)


def results_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert game results, evaluating only the boards with clicks in each load.

    Affected boards resume from their stored state. A board is replayed from its first load only
    if it receives an out-of-order click that precedes the last click applied to that state.
    """
    clicks = read_table(spark, data_dir, "cell_events").drop("player_id", "ts")
    boards = materialize(
        read_boards_with_mines(spark, data_dir, GAMES).drop(
            "player_id", "opponent_id", "opened_at"
        )
    )

    def build_result_updates(load: WeeklyLoad) -> DataFrame:
        needs_replay = null_as_false(F.col("low_seq") < F.col("applied_seq"))
        affected_boards = load.keys.join(load.stored, "board_id", "left").select(
            *BOARD_KEY,
            needs_replay.alias("is_overturned"),
            F.when(~needs_replay, F.col("state")).alias("state"),
            F.coalesce("first_load", F.lit(load.monday)).alias("first_load"),
            F.greatest("high_seq", "last_seq").alias("last_seq"),
        )
        observation = Observation()
        earliest_load = F.min(F.when(F.col("is_overturned"), F.col("first_load")))
        affected_boards = materialize(
            affected_boards.observe(observation, earliest_load.alias("since"))
        )
        boards_to_replay = affected_boards.filter("is_overturned")
        pending_clicks = load.rows
        if replay_since := observation.get["since"]:
            historical_clicks = load.earlier_rows(replay_since)
            pending_clicks = pending_clicks.union(
                materialize(
                    KeyLookup(boards_to_replay.select(*BOARD_KEY)).pick_from(
                        historical_clicks
                    )
                )
            )
        return replay_games(
            pending_clicks, boards.join(affected_boards, "board_id")
        ).withColumns(
            {
                "last_load": F.lit(load.monday),
                "applied_seq": F.coalesce("end_seq", "last_seq"),
            }
        )

    table = UpsertTable(
        spark, output_path(spark, output_dir, "game_results"), RESULTS_SCHEMA, BOARD_KEY
    )
    seq_bounds = F.min("seq").alias("low_seq"), F.max("seq").alias("high_seq")
    results = apply_weekly_loads(
        clicks, table, build_result_updates, per_key=seq_bounds
    )
    return results.drop("first_load", "last_seq", "applied_seq", "state")
