"""Compare job output with the row-by-row Python reference implementations."""

import pytest

from tests.plain_jobs import EXPECTED
from tests.support import assert_same_rows

JOBS_WITHOUT_SQL = (
    "forced_win_puzzles",
    "minesweeper_click_verdicts",
    "player_retention",
    "upload_round_changes",
    "visit_round_displays",
    "visit_round_times",
)
SKEW_AWARE_JOBS = (
    "minesweeper_click_verdicts",
    "move_verdicts",
    "visit_round_results",
    "visit_round_times",
    "visit_rounds",
)


def assert_matches_python_reference(job_rows, data_dir, name):
    expected = list(EXPECTED[name](data_dir))
    assert expected
    assert_same_rows(job_rows(name, data_dir), expected)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_reference_on_edge_case_tables(job_rows, awkward_dir, name):
    assert_matches_python_reference(job_rows, awkward_dir, name)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_matches_reference_on_sample_data(job_rows, sample_dir, name):
    assert_matches_python_reference(job_rows, sample_dir, name)


@pytest.mark.parametrize("name", SKEW_AWARE_JOBS)
def test_job_matches_reference_when_groups_are_split(
    job_rows, awkward_dir, tiny_slices, name
):
    assert_matches_python_reference(job_rows, awkward_dir, name)
