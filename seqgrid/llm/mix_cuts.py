"""Convert a token flow into a selection of whole documents.

Each pattern's documents are ordered by a seeded hash (``draw``) and repeated once per epoch. Cut
points split that sequence into one segment per source. A long document at a cut can leave a segment
far from its target size. The cut is then refined using only shorter documents, which at least
halves the error as long as any remain. If they cannot compensate for the overshoot from a long
document, the cut is retried without that document.

A cut is just an epoch and a few hash thresholds, so the selection is applied per row without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.llm.mix_plan import Pattern, Source
from seqgrid.llm.ordering import with_offsets
from seqgrid.llm.tables import create_small_dataframe

Flow = Mapping[Source, Mapping[Pattern, int]]

_MAX_LONG = (1 << 63) - 1
_PATTERN_TYPE = pa.list_(pa.string())
_BOUND_FIELDS = {"max_size": pa.int64(), "last_draw": pa.int64()}
_PENDING_CUT_SCHEMA = pa.schema(
    {
        "cut": pa.int32(),
        "pattern": _PATTERN_TYPE,
        "missing": pa.int64(),
        "must_fit": pa.float64(),
        **_BOUND_FIELDS,
    }
)
_CUT_TYPE = pa.struct(
    {
        "source": pa.string(),
        "epoch": pa.int64(),
        "bounds": pa.list_(pa.struct(_BOUND_FIELDS)),
    }
)


@dataclass
class _Cut:
    """The end of a source's segment. ``missing`` is its signed token deficit and ``slack`` the allowed error.

    ``bounds`` holds ``(max_size, last_draw)`` pairs in ascending size order, where ``last_draw`` is
    the inclusive hash threshold. A document uses the first bound whose size it does not exceed.
    The cut moves past a document if the remaining error covers at least the fraction ``must_fit`` of it.
    """

    pattern: Pattern
    source: Source
    epoch: int
    missing: int
    slack: float
    must_fit: float = 0.5
    max_size: int = _MAX_LONG
    last_draw: int = ~_MAX_LONG
    bounds: list[tuple[int, int]] = field(default_factory=list)

    def move(self, token_delta: int, last_draw: int) -> None:
        self.missing -= token_delta
        self.last_draw = last_draw
        self.bounds.insert(0, (self.max_size, last_draw))


def place_cuts(
    doc_sizes_df: DataFrame,
    flow: Flow,
    pattern_sizes: Mapping[Pattern, int],
    tolerance: float,
) -> DataFrame:
    """Compute the ``cuts`` for each ``pattern``, one per flow edge, from ``(pattern, size, draw)`` rows."""
    nearest_cuts = list(_initial_cuts(flow, pattern_sizes, tolerance))
    fallback_cuts = [replace(cut, must_fit=1.0, bounds=[]) for cut in nearest_cuts]
    _refine_cuts(doc_sizes_df, nearest_cuts)
    _refine_cuts(
        doc_sizes_df,
        (
            fallback
            for cut, fallback in zip(nearest_cuts, fallback_cuts)
            if cut.missing < -cut.slack
        ),
    )

    cuts_by_pattern = defaultdict(list)
    for candidates in zip(nearest_cuts, fallback_cuts):
        cut = min(candidates, key=lambda candidate: abs(candidate.missing))
        cuts_by_pattern[cut.pattern].append((cut.source, cut.epoch, cut.bounds))
    schema = pa.schema({"pattern": _PATTERN_TYPE, "cuts": pa.list_(_CUT_TYPE)})
    return create_small_dataframe(
        doc_sizes_df.sparkSession, cuts_by_pattern.items(), schema
    )


def taken_for(max_epochs: int) -> Column:
    """Return the source of each segment containing a row, given its ``size``, ``draw`` and its pattern's ``cuts``."""

    def find_segment(epoch: Column) -> Column:
        def is_before_cut(cut: Column) -> Column:
            matching_bound = F.get(
                F.filter(cut.bounds, lambda bound: F.col("size") <= bound.max_size), 0
            )
            return (epoch < cut.epoch) | (
                (epoch == cut.epoch) & (F.col("draw") <= matching_bound.last_draw)
            )

        return F.get(F.filter("cuts", is_before_cut), 0)

    return F.array_compact(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), find_segment)
    ).source


def _initial_cuts(
    flow: Flow, pattern_sizes: Mapping[Pattern, int], tolerance: float
) -> Iterator[_Cut]:
    for pattern, size in pattern_sizes.items():
        segment_sizes = {
            source: flow[source][pattern]
            for source in pattern
            if pattern in flow[source]
        }
        for source, end_offset in zip(
            segment_sizes, accumulate(segment_sizes.values())
        ):
            yield _Cut(
                pattern,
                source,
                *divmod(end_offset, size),
                slack=tolerance * min(segment_sizes.values()),
            )


def _refine_cuts(doc_sizes_df: DataFrame, cuts: Iterable[_Cut]) -> None:
    """Adjust cuts in place using progressively shorter documents until each is within tolerance or cannot improve."""
    pending_cuts = [cut for cut in cuts if cut.missing]
    while pending_cuts:
        for index, token_delta, last_draw in _best_adjustments(
            doc_sizes_df, pending_cuts
        ).collect():
            pending_cuts[index].move(token_delta, last_draw)
        pending_cuts = [
            cut for cut in pending_cuts if cut.slack < abs(cut.missing) < cut.max_size
        ]
        for cut in pending_cuts:
            cut.max_size = abs(cut.missing)


def _best_adjustments(doc_sizes_df: DataFrame, cuts: Sequence[_Cut]) -> DataFrame:
    """Return the index, token delta and new ``last_draw`` of each cut that can move closer to its target."""
    rows = (
        (index, cut.pattern, cut.missing, cut.must_fit, cut.max_size, cut.last_draw)
        for index, cut in enumerate(cuts)
    )
    moves_forward = F.col("missing") > 0
    is_in_move_direction = (F.col("draw") > F.col("last_draw")) == moves_forward
    sort_key = F.when(moves_forward, F.col("draw")).otherwise(F.bitwise_not("draw"))
    candidates_df = (
        doc_sizes_df.join(
            F.broadcast(
                create_small_dataframe(
                    doc_sizes_df.sparkSession, rows, _PENDING_CUT_SCHEMA
                )
            ),
            "pattern",
        )
        .filter(is_in_move_direction & F.col("size").between(1, F.col("max_size")))
        .groupBy("cut", "missing", "must_fit", sort_key.alias("order"))
        .agg(F.sum("size").alias("size"))
    )
    max_sort_key = F.max("order")
    return (
        with_offsets(candidates_df, "cut", "order", F.col("size"))
        .filter(F.col("offset") + F.col("size") * F.col("must_fit") <= F.abs("missing"))
        .groupBy("cut", "missing")
        .agg(
            F.when(moves_forward, F.sum("size")).otherwise(-F.sum("size")),
            F.when(moves_forward, max_sort_key).otherwise(
                F.bitwise_not(max_sort_key) - 1
            ),
        )
        .drop("missing")
    )
