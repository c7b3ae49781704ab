"""Jobs that run the corpus operators on the stored tables with production settings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.llm.chat import format_conversations
from seqgrid.llm.decontamination import find_contamination
from seqgrid.llm.embedding_dedup import embedding_groups
from seqgrid.llm.language import identify_languages, train_language_model
from seqgrid.llm.licenses import scan_licenses
from seqgrid.llm.line_dedup import remove_boilerplate
from seqgrid.llm.mix_plan import Source
from seqgrid.llm.mixing import mix_sources, word_count
from seqgrid.llm.quality import score_quality, train_quality_model
from seqgrid.llm.sharding import assign_shards, record_bytes
from seqgrid.llm.simhash import simhash_groups
from seqgrid.llm.tables import is_held_out, read_corpus_table
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import null_safe_join
from seqgrid.sources.tables import output_path, publish_table

N_SHARDS = 24
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)

# DuckDB reference query for ``benchmark_contamination``. Assumes every item has at least five words.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH words AS (
    SELECT true AS is_item, item_id AS id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS w FROM benchmark
    UNION ALL
    SELECT false, doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') FROM documents
), shingles AS (
    SELECT DISTINCT is_item, id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS shingle
    FROM words
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE is_item
), found AS (
    SELECT id AS doc_id, count(*) / n_shingles AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, n_shingles
    HAVING containment >= 0.8
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""

# DuckDB reference query for ``without_boilerplate``.
WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT *, trim(line, E' \t\r\f' || chr(11)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, E'\n') AS parts FROM documents)
    )
), marked AS (
    SELECT *, bare <> '' AND count(DISTINCT [source]) OVER (PARTITION BY bare) >= 5 AS is_boilerplate FROM lines
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, E'\n' ORDER BY place) FILTER (NOT is_boilerplate), '') AS text,
        count(*) AS n_lines, count(*) FILTER (is_boilerplate) AS n_removed
    FROM marked
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def source_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum containment."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    match_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return (
        null_safe_join(docs.select("doc_id"), match_stats, ["doc_id"])
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "containment",
        )
        .fillna({"n_items": 0, "containment": 0.0})
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mix the sources by weight and return each document's sampled word count along with its source's target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = mix_sources(
        doc_sizes,
        source_weights,
        sources=F.array("source"),
        size=F.col("size"),
        seed=seed,
    )
    # The quotas are safe to broadcast because ``mix_sources`` has validated the number of sources.
    return null_safe_join(mix.decisions(), F.broadcast(mix.quotas), ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        F.size("taken_for").alias("copies"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.95 and flag each group's lowest id as ``kept``."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts and licence notices in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Train a quality model on the labels that are not held out, then score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    weights = train_quality_model(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~is_held_out()),
        seed=seed,
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, weights).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate from each document, defined as lines that occur in five or more sources."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return remove_boilerplate(docs).drop("source")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training text with a loss mask over the assistant's messages."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def shard_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard and a slot within it, balancing bytes across 24 shards.

    Identical texts are co-located unless they would overflow the shard. ``law`` is the balancing metric.
    ``grown_shard`` is null because resharding depends on the persisted slot map rather than on the id.
    The result and the slot map are written under ``output_dir``, and later runs update the map.
    """
    derived_columns = {
        "size": record_bytes("text"),
        "text_crc32": F.crc32("text"),
        "text_hash": F.xxhash64("text"),
    }
    docs = read_corpus_table(spark, data_dir, "documents")
    records = materialize(
        docs.withColumns(derived_columns).select("doc_id", *derived_columns)
    )
    slot_map_dir = output_path(spark, output_dir, "slot_map")
    assignments = assign_shards(
        records, N_SHARDS, slot_map_dir, size=F.col("size"), group=["text_hash"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )
    return publish_table(assignments, output_dir, "shard_assignments")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language ID model on the documents that are not held out, then identify each document's languages."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "lang_shares"
    )
