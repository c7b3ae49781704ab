"""General-purpose operators on event tables and cell tables. Each takes and returns DataFrames.

* ``keys`` lists the grouping columns. A null key forms its own group.
* ``seq`` names the column, or columns, that order the rows within a key.
* A null predicate is treated as false. A null label or coordinate is an empty cell; label 0 is a normal value.
* Coordinates, slots and session numbers are 0-based; steps are 1-based.
* A key's rows do not need to fit in one task. Order-dependent operators count the keys first, which
  triggers a Spark job, unless they are given ``cuts`` (see ``seqgrid.plans.slices``).
"""

from seqgrid.operators.graphs import connected_components
from seqgrid.operators.grids import (
    bin_to_grid,
    densify_grid,
    explode_cells,
    neighbor_count,
    pivot_grid,
)
from seqgrid.operators.masks import (
    mark_members,
    mark_verdicts,
    overlay_values,
    reconcile_marks,
    sample_exact,
)
from seqgrid.operators.quotas import capped_toggle
from seqgrid.operators.ratings import fit_strengths
from seqgrid.operators.regions import distance_to_sources, label_regions
from seqgrid.operators.runs import (
    complete_lines,
    first_run,
    grid_runs,
    open_threats,
    streaks,
)
from seqgrid.operators.sequences import (
    drop_repeats,
    exclude_blocked,
    first_write_wins,
    ordered_funnel,
    round_robin,
    tally_distinct,
    until_terminal,
    with_successor,
)
from seqgrid.operators.sessions import (
    coverage_completion,
    session_elapsed,
    session_outcome,
    sessionize_on_change,
    sessionize_on_reset,
)
from seqgrid.operators.similarity import similar_sets

__all__ = [
    "bin_to_grid",
    "capped_toggle",
    "complete_lines",
    "connected_components",
    "coverage_completion",
    "densify_grid",
    "distance_to_sources",
    "drop_repeats",
    "exclude_blocked",
    "explode_cells",
    "first_run",
    "first_write_wins",
    "fit_strengths",
    "grid_runs",
    "label_regions",
    "mark_members",
    "mark_verdicts",
    "neighbor_count",
    "open_threats",
    "ordered_funnel",
    "overlay_values",
    "pivot_grid",
    "reconcile_marks",
    "round_robin",
    "sample_exact",
    "session_elapsed",
    "session_outcome",
    "sessionize_on_change",
    "sessionize_on_reset",
    "similar_sets",
    "streaks",
    "tally_distinct",
    "until_terminal",
    "with_successor",
]
