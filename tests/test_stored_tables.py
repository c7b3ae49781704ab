"""Tests for commits, incremental loads and published tables: reruns, failure recovery and late-arriving data."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from seqgrid.cli import main
from seqgrid.jobs import loads, uploads
from seqgrid.jobs.catalog import all_jobs
from seqgrid.jobs.definitions import sql_definition
from seqgrid.plans.ranges import KeyLookup
from seqgrid.sources import commits
from seqgrid.sources.commits import UpsertTable
from seqgrid.sources.tables import publish_table
from tests.awkward_tables import generate_edge_case_tables
from tests.plain_jobs import EXPECTED, group_rows, monday
from tests.support import (
    arrow_schema,
    assert_same_rows,
    run_query,
    task_log,
    write_tables,
)

KEY_VALUE_SCHEMA = "key string, value long"
WEEK_1 = datetime(2025, 3, 9, 23, 59, 59)
WEEK_2 = datetime(2025, 3, 10)


def test_upsert_table_reads_latest_committed_value_per_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "COMMITS_PER_MERGE", 2)
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])

    def make_df(*pairs):
        return spark.createDataFrame(list(pairs), KEY_VALUE_SCHEMA).coalesce(1)

    assert table.read().isEmpty()
    table.upsert(0, make_df(("a", 1), ("b", 1), (None, 1)))
    table.upsert(1, make_df(("a", None)), retract=make_df(("a", 0), ("b", 0)))
    table.upsert(2, make_df(("b", 3)), retract=make_df((None, 0)))
    table.upsert(3, make_df(("a", 99)))
    (tmp_path / "version=3" / "_SUCCESS").unlink()

    assert (tmp_path / "version=1" / "_merged" / "2").exists()
    assert_same_rows(table.read(), [("a", None), ("b", 3)])
    assert_same_rows(table.read(before=1), [("a", 1), ("b", 1), (None, 1)])
    table.upsert(3, make_df(("c", 4)))
    assert_same_rows(table.read(), [("a", None), ("b", 3), ("c", 4)])
    table.upsert(4, make_df((None, 5)))
    assert_same_rows(
        table.read(only=KeyLookup(make_df(("b", 0), (None, 0)).select("key"))),
        [("b", 3), (None, 5)],
    )
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "4",
        "version=4",
    }


def test_sparse_key_lookup_skips_non_matching_pages(spark, tmp_path):
    log = commits.CommitLog(spark, str(tmp_path / "log"), "id long", "id")
    log.commit(0, spark.range(0, 200_000, 1, 1).selectExpr("id * 7919 % 200000 AS id"))
    keys = [(3,), (100_000,), (100_002,), (199_999,), (2**62,)]
    with task_log(spark, tmp_path / "events") as tasks:
        assert_same_rows(
            log.read(only=KeyLookup(spark.createDataFrame(keys, "id long"))).select(
                "id"
            ),
            keys[:-1],
        )
    assert 0 < sum(task.rows_scanned for task in tasks) <= 5_000


@pytest.mark.parametrize(
    ("name", "log"),
    [
        ("claims_merge", "grid_claims"),
        ("saved_board_upsert", "saved_boards"),
        ("results_upsert", "cell_events"),
    ],
)
def test_late_rows_for_already_loaded_week_are_backfilled(spark, tmp_path, name, log):
    tables = generate_edge_case_tables(seed=1)
    received_at_idx = arrow_schema(log).names.index("received_at")
    rows_by_week = group_rows(tables[log], lambda row: monday(row[received_at_idx]))
    week_1, week_2, week_3 = (rows_by_week[date(2025, 3, day)] for day in (3, 10, 17))
    job = all_jobs()[name]
    output_dir = tmp_path / "out"
    job(
        spark,
        write_tables(
            tmp_path / "early", **tables | {log: week_1 + week_2[::2] + week_3}
        ),
        str(output_dir),
    )

    complete_dir = write_tables(
        tmp_path / "complete", **tables | {log: week_1 + week_2 + week_3}
    )
    assert_same_rows(
        job(spark, complete_dir, str(output_dir)), EXPECTED[name](complete_dir)
    )
    assert min(path.name for path in output_dir.glob("*/_replaced/*")).startswith(
        "version=20250310"
    )


def test_failed_rerun_preserves_published_table(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="stopped by the test"):
        publish_table(
            spark.range(9).filter("assert_true(id < 8, 'stopped by the test') IS NULL"),
            str(tmp_path),
            "numbers",
        )
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["numbers"]


@pytest.mark.parametrize(
    "name", ["claims_merge", "saved_board_upsert", "results_upsert", "upload_merge"]
)
def test_merge_resumes_after_partial_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    original_commit = commits.CommitLog.commit

    def fail_on_second_commit(log, version, rows):
        is_second_commit = len(log.versions()) == 1
        original_commit(log, version, rows)
        if is_second_commit:
            Path(log.path, f"version={version}", "_SUCCESS").unlink()
            raise OSError("stopped by the test")

    job = all_jobs()[name]
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(commits.CommitLog, "commit", fail_on_second_commit)
        job(spark, awkward_dir, str(tmp_path))
    expected = run_query(awkward_dir, sql_definition(name)).fetchall()
    for _ in range(2):
        assert_same_rows(job(spark, awkward_dir, str(tmp_path)), expected)


def test_late_click_updates_result_and_rewrites_only_affected_board(spark, tmp_path):
    def make_click(board_id, seq, r, c, received_at):
        return board_id, seq, None, WEEK_1, received_at, "left", r, c

    top_row_win = [(0, 0), (1, 0), (0, 1), (1, 1), (0, 2)]
    clicks = [
        make_click(board_id, 10 + n, *cell, WEEK_1)
        for board_id in (1, 2)
        for n, cell in enumerate(top_row_win)
    ]

    def run_upsert(cell_events):
        boards = [(board_id, 1, None, None, WEEK_1) for board_id in (1, 2)]
        configs = [(1, "tictactoe", 3, 3, 3, 0)]
        data_dir = write_tables(
            tmp_path / "in",
            board_configs=configs,
            boards=boards,
            cell_events=cell_events,
        )
        return loads.results_upsert(spark, data_dir, str(tmp_path / "out")).drop("game")

    assert_same_rows(run_upsert(clicks[:5]), [(1, "win", 0, 5, date(2025, 3, 3))])
    results_df = run_upsert([*clicks, make_click(1, 5, 2, 2, WEEK_2)])
    assert_same_rows(
        results_df,
        [(1, "win", 1, 6, date(2025, 3, 10)), (2, "win", 0, 5, date(2025, 3, 3))],
    )
    assert (
        spark.read.parquet(str(tmp_path / "out/game_results/version=20250310")).count()
        == 1
    )


def test_incremental_load_scans_only_its_own_week(spark, tmp_path):
    boards = [(week, 1, None, None, WEEK_1) for week in range(3)]
    clicks = [
        (week, seq, None, WEEK_1, WEEK_1 + timedelta(weeks=week), "left", 0, 0)
        for seq in range(1000)
        for week in range(3)
    ]
    configs = [(1, "tictactoe", 3, 3, 3, 0)]
    data_dir = write_tables(
        tmp_path / "in", board_configs=configs, boards=boards, cell_events=clicks
    )

    for run_name, max_scans in (("first", 4), ("second", 1)):
        with task_log(spark, tmp_path / run_name) as tasks:
            results_df = loads.results_upsert(spark, data_dir, str(tmp_path / "out"))
        assert 0 < sum(task.rows_scanned for task in tasks) // len(clicks) <= max_scans
        assert_same_rows(results_df, EXPECTED["results_upsert"](data_dir))


def test_replay_handles_duplicate_and_invalid_clicks_in_committed_and_pending_loads(
    spark, tmp_path
):
    def make_click(week, seq, r, c, button="left", board_id=1):
        return board_id, seq, None, WEEK_1, WEEK_1 + timedelta(weeks=week), button, r, c

    def run_upsert(cell_events):
        boards = [(n, 1, None, None, WEEK_1) for n in (1, 2, 3)]
        configs = [(1, "tictactoe", 3, 3, 3, 0)]
        data_dir = write_tables(
            tmp_path / "in",
            board_configs=configs,
            boards=boards,
            cell_events=cell_events,
        )
        return loads.results_upsert(spark, data_dir, str(tmp_path / "out")).drop("game")

    week_1 = [
        make_click(0, 10, 0, 0),
        make_click(0, 10, 0, 0),
        make_click(0, 11, 1, 0),
        make_click(0, 1, 0, 0, board_id=None),
    ]
    week_2 = [
        make_click(1, 12, 0, 1),
        make_click(1, 13, None, 1),
        make_click(1, 14, 1, 1),
        make_click(1, 15, 0, 2),
    ]
    invalid_clicks = [
        make_click(3, 1, 0, 0, None, board_id) for board_id in (None, 2, 99)
    ]
    assert_same_rows(run_upsert(week_1), [(1, "open", None, 2, date(2025, 3, 3))])
    results_df = run_upsert([*week_1, *week_2, *invalid_clicks, make_click(3, 5, 2, 2)])
    assert_same_rows(
        results_df,
        [(1, "win", 1, 6, date(2025, 3, 24)), (2, "open", None, 0, date(2025, 3, 24))],
    )


def test_upload_ingest_preserves_mine_offsets_and_quarantined_raw_text(spark, tmp_path):
    # Synthetic payloads, two of them intentionally malformed.
    decimal_action = '{"seq":2.0,"t":5,"kind":"left"}'
    exponent_action = '{"seq":3,"t":5e3,"kind":"left"}'
    bodies = [
        f'{{"actions":[{{"seq":1,"t":5,"kind":"restart","mines":[3,4]}},{decimal_action},{exponent_action}]}}',
        "{'actions':[]}",
    ]
    data_dir = write_tables(
        tmp_path / "in",
        offline_uploads=[(n, 9, None, WEEK_2, body) for n, body in enumerate(bodies)],
    )
    for _ in range(2):
        uploads.upload_ingest(spark, data_dir, str(tmp_path))

    actions_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/uploaded_actions/lane={partition}")
        for partition in ("actions", "quarantine")
    )
    assert_same_rows(
        actions_df.select("seq", "mine_offsets", "day"), [(1, [3, 4], WEEK_2.date())]
    )
    assert_same_rows(
        quarantine_df.select("pos", "status"),
        [(1, "bad_action"), (2, "bad_action"), (-1, "bad_body")],
    )
    assert {decimal_action, bodies[1]} < {
        row.raw_text for row in quarantine_df.collect()
    }


def test_duplicate_json_key_invalidates_only_affected_action(spark, tmp_path):
    # Synthetic payload.
    body = '{"actions":[{"seq":1,"seq":2,"t":5,"kind":"left"},{"seq":3,"t":5,"kind":"left"}]}'
    actions_df = uploads.upload_ingest(
        spark, write_tables(tmp_path, offline_uploads=[(1, 9, None, WEEK_2, body)])
    )
    assert_same_rows(
        actions_df.select("status", "seq"), [("bad_action", None), ("ok", 3)]
    )


def test_uploads_allow_duplicate_unknown_fields_and_reject_string_actions(
    spark, tmp_path
):
    # Synthetic payloads.
    def make_action(seq, extra_fields=""):
        return f'{{"seq":{seq},"t":5,"kind":"left","r":{seq}{extra_fields}}}'

    double_encoded_action = json.dumps(make_action(9))
    elements = [
        make_action(1, ',"x":1,"x":2,"c":1.0'),
        make_action(2, ',"x":{"y":1,"y":2},"tab":"a\\\\","c":"1"'),
        double_encoded_action,
        double_encoded_action.replace('\\"', "\\u0022"),
        "null",
        make_action(3, ',"c":4'),
    ]
    data_dir = write_tables(
        tmp_path,
        offline_uploads=[(1, 9, None, WEEK_2, f'{{"actions":[{",".join(elements)}]}}')],
    )

    valid_rows = [(1, None, 1, None), (2, "a\\", 2, None), (3, None, 3, 4)]
    ingested_df = uploads.upload_ingest(spark, data_dir).select(
        "status", "seq", "tab", "r", "c"
    )
    assert_same_rows(
        ingested_df,
        [("ok", *row) for row in valid_rows] + [("bad_action", *[None] * 4)] * 3,
    )
    assert_same_rows(
        uploads.upload_merge(spark, data_dir).select("seq", "tab", "r", "c"), valid_rows
    )


def test_cli_rerun_replaces_only_its_own_tables(spark, awkward_dir, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    job_names = ["mark_game_final_boards", "streaks"]
    for _ in range(2):
        main(["run", *job_names, "--input", awkward_dir, "--output", str(tmp_path)])

    assert unrelated_file.exists()
    assert (
        sorted(
            path.name.partition("-")[0] for path in (tmp_path / "_replaced").iterdir()
        )
        == job_names
    )
    assert {path.name for path in (tmp_path / job_names[0]).glob("game=*")} == {
        "game=gravity",
        "game=tictactoe",
    }
    for name in job_names:
        expected = run_query(awkward_dir, sql_definition(name))
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)).select(*expected.columns),
            expected.fetchall(),
        )


def test_cli_lists_jobs_and_rejects_unsupported_option(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    with pytest.raises(SystemExit):
        main(["run", "streaks", "--input", "in", "--output", "out", "--seed", "1"])
