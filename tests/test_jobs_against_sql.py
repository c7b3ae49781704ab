"""Check that every job with a SQL definition returns the same rows as that query."""

import pytest

from seqgrid.jobs.definitions import list_sql_jobs, sql_definition
from tests.support import assert_same_rows, run_query

# Omits jobs that differ from one of these only in how they post-process the evaluated boards.
SKEW_AWARE_JOBS = (
    "approx_frequent_paths",
    "best_time_leaderboard",
    "capped_toggle",
    "delivery_gaps",
    "densify_grid",
    "exclude_blocked",
    "first_run",
    "grid_runs",
    "label_regions",
    "minesweeper_game_results",
    "move_verdicts",
    "open_threats",
    "ordered_funnel",
    "repeat_click_bursts",
    "round_robin",
    "session_elapsed",
    "session_outcome",
    "sessionize_on_change",
    "sessionize_on_reset",
    "stream_capped_toggle",
    "stream_session_outcome",
    "stream_visit_rounds",
    "visit_round_results",
    "visit_rounds",
    "win_streaks",
)


def assert_matches_sql_reference(job_rows, data_dir, name):
    result = job_rows(name, data_dir)
    expected = run_query(data_dir, sql_definition(name))
    expected_rows = expected.fetchall()

    assert expected_rows
    assert_same_rows(result, expected_rows)
    assert list(result[0].asDict()) == expected.columns


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_sql_definition(job_rows, data_dir, name):
    assert_matches_sql_reference(job_rows, data_dir, name)
