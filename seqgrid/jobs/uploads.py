"""Jobs that ingest offline actions into the page log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.games.visits import (
    ROUND_KEY,
    ROUND_RESULT_COLUMNS,
    VISIT_KEY,
    replay_rounds,
    diff_rounds,
)
from seqgrid.operators.sequences import first_write_wins
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import null_safe_join, repartition_by_keys
from seqgrid.sources.commits import CommitLog
from seqgrid.sources.schemas import SCHEMAS
from seqgrid.sources.tables import output_path, publish_table, read_table
from seqgrid.sources.uploads import parse_uploads

ACTION_KEY = ["visit_id", "seq"]


def upload_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw JSON uploads into typed page actions and quarantine invalid records.

    Valid actions are written to ``lane=actions`` with their mine layouts, and invalid payloads and
    actions to ``lane=quarantine`` with their raw text. Both are partitioned by the day received.
    """
    parsed = _read_uploaded_actions(spark, data_dir).withColumns(
        {
            "lane": F.when(F.col("status") == "ok", "actions").otherwise("quarantine"),
            "day": F.col("received_at").cast("date"),
        }
    )
    published = publish_table(parsed, output_dir, "uploaded_actions", ["lane", "day"])
    return published.select(
        "upload_id", "pos", "visit_id", "status", "seq", "ts", "kind", "tab", "r", "c"
    )


def upload_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run an insert-only merge of uploaded actions into the stored page log.

    Uploaded actions are deduplicated, keeping the earliest received. Each run inserts missing page
    rows first, then missing uploaded rows, so the job is idempotent and safe to interrupt.
    """
    schema = f"{SCHEMAS['page_actions']}, origin string"
    target = CommitLog(
        spark, output_path(spark, output_dir, "page_log"), schema, "visit_id"
    )
    logged = read_table(spark, data_dir, "page_actions").distinct()
    for origin, source in (
        ("page", logged),
        ("upload", _read_deduplicated_actions(spark, data_dir)),
    ):
        new_actions = source.join(target.read(), ACTION_KEY, "left_anti").withColumn(
            "origin", F.lit(origin)
        )
        target.commit(max(target.versions(), default=-1) + 1, new_actions)
    return target.read().select(
        *ACTION_KEY, "origin", "player_id", "ts", "kind", "tab", "r", "c"
    )


def upload_round_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill visits with uploaded actions and report the rounds that are added, changed or removed.

    The results of all rounds, changed or not, are written to ``corrected_round_results``. Only visits
    with new actions are replayed a second time, without those actions, as the baseline for the diff.
    """
    logged = read_table(spark, data_dir, "page_actions")
    uploaded = _read_deduplicated_actions(spark, data_dir)
    new_actions = materialize(
        uploaded.join(logged.select(*ACTION_KEY).distinct(), ACTION_KEY, "left_anti")
    )
    corrected = replay_rounds(logged.unionByName(new_actions.select(*logged.columns)))
    published = publish_table(
        corrected.select(*ROUND_KEY, "opening_seq", *ROUND_RESULT_COLUMNS),
        output_dir,
        "corrected_round_results",
    )

    affected_visits = new_actions.select(*VISIT_KEY).distinct()
    baseline = replay_rounds(
        materialize(null_safe_join(logged, affected_visits, VISIT_KEY, "left_semi"))
    )
    changes = diff_rounds(
        baseline, null_safe_join(published, affected_visits, VISIT_KEY, "left_semi")
    )
    return publish_table(changes, output_dir, "upload_round_changes")


def _read_uploaded_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_uploads(
        repartition_by_keys(
            read_table(spark, data_dir, "offline_uploads").distinct(), ["upload_id"]
        )
    )


def _read_deduplicated_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid uploaded actions, keeping the earliest received record for each action key."""
    valid_actions = _read_uploaded_actions(spark, data_dir).filter(
        F.col("status") == "ok"
    )
    return first_write_wins(
        valid_actions, ACTION_KEY, ["received_at", "upload_id", "pos"]
    )
