"""Mix overlapping sources to match target weights.

A document may belong to several sources, and each sampled copy counts toward one of them.
Documents are aggregated by membership pattern, and a minimum-cost flow routes each pattern's
tokens to the source quotas with as little repetition as possible.

Each pattern's documents are then ordered by a seeded hash and split into one segment per source.
The selection is applied per row, so document text is never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.llm.columns import pack_row, unpack_row
from seqgrid.llm.mix_cuts import place_cuts, taken_for
from seqgrid.llm.mix_plan import (
    Pattern,
    Source,
    capped_targets,
    sort_sources,
    route_tokens,
)
from seqgrid.llm.tables import create_small_dataframe
from seqgrid.operators.arguments import require_at_least
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import with_costly_columns

# Weights by source, or a callable that computes them from the observed sources (sorted by name, nulls last).
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_QUOTAS_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "routed": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    ``quotas`` has one row per ``source`` with its ``source_size``, ``target`` and ``routed`` token
    counts. ``routed`` falls short of the target only when sources compete for the same documents.
    """

    quotas: DataFrame
    _chosen: DataFrame

    def decisions(self) -> DataFrame:
        """Return every input row with ``taken_for`` (the source of each copy) and ``taken`` (total tokens sampled)."""
        return unpack_row(
            self._chosen,
            taken=F.size("taken_for") * F.col("size"),
            taken_for=F.col("taken_for"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row emitted unchanged once per sampled copy."""
        return unpack_row(self._chosen.withColumn("source", F.explode("taken_for")))


def word_count(text: str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    sources: Column,
    size: Column,
    identity: Sequence[str] = ("doc_id",),
    total_share: float = 1.0,
    max_epochs: int = 3,
    tolerance: float = 0.002,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> MixResult:
    """Sample whole documents, repeating them as needed, so each source approximates its token target.

    ``sources`` is the array of a document's sources and ``size`` is its token count. The targets
    split ``total_share`` of all tokens by weight, and no document is sampled more than ``max_epochs``
    times. Each segment boundary is accurate to ``tolerance`` times the segment size if short enough
    documents exist, and always to half a document. The order depends only on ``seed`` and the
    ``identity`` columns; duplicate rows are each counted but sampled together as one document.

    Null is treated as a separate source, and a source without a weight gets no tokens. Rows with a
    null or empty array are never sampled, and a null or negative size counts as 0. Documents are
    never truncated. All columns pass through regardless of name, and empty input gives an empty mix.

    The flow is solved in memory, so more than ``max_patterns`` distinct source sets raise
    ``ValueError``. This limit also bounds all broadcast data.
    """
    require_at_least(1, max_epochs=max_epochs, max_patterns=max_patterns)
    packed_df = pack_row(
        docs,
        pattern=F.array_sort(F.array_distinct(sources.cast("array<string>"))),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=F.xxhash64(F.lit(seed), *identity),
    )
    doc_sizes_df = materialize(
        packed_df.filter(F.size("pattern") > 0).select("pattern", "size", "draw")
    )
    pattern_sizes = _pattern_sizes(doc_sizes_df, max_patterns)
    source_sizes = _source_sizes(pattern_sizes)

    source_weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = capped_targets(
        source_sizes,
        source_weights,
        total_share * sum(pattern_sizes.values()),
        max_epochs,
    )
    flow = route_tokens(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_epochs,
    )

    cuts_df = place_cuts(doc_sizes_df, flow, pattern_sizes, tolerance)
    assignments_df = with_costly_columns(
        packed_df.join(F.broadcast(cuts_df), "pattern", "left"),
        taken_for=taken_for(max_epochs),
    )
    quotas = [
        (source, source_sizes[source], targets[source], sum(flow[source].values()))
        for source in source_sizes
    ]
    return MixResult(
        create_small_dataframe(docs.sparkSession, quotas, _QUOTAS_SCHEMA),
        assignments_df,
    )


def _pattern_sizes(doc_sizes_df: DataFrame, max_patterns: int) -> dict[Pattern, int]:
    totals = (
        doc_sizes_df.groupBy("pattern")
        .agg(F.sum("size"))
        .orderBy("pattern")
        .limit(max_patterns + 1)
        .collect()
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"the documents have more than {max_patterns} different sets of sources"
        )
    return {tuple(pattern): size for pattern, size in totals}


def _source_sizes(pattern_sizes: Mapping[Pattern, int]) -> dict[Source, int]:
    sizes: Counter[Source] = Counter()
    for pattern, size in pattern_sizes.items():
        sizes.update(dict.fromkeys(pattern, size))
    return {source: sizes[source] for source in sort_sources(sizes)}
