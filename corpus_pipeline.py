"""Pipeline that turns raw documents into sharded training data using the ``seqgrid.llm`` operators.

Each stage reads the full output of the previous stage. Results are materialized as Parquet under
``spark.checkpoint.dir``, so losing an executor never recomputes an earlier stage.

Every stage processes untruncated text, returns empty output for empty input, accepts nulls in any column
and passes extra columns through. Only the last stage adds columns, overwriting any with the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.llm.decontamination import drop_contaminated
from seqgrid.llm.jobs import N_SHARDS, source_weights
from seqgrid.llm.language import filter_by_language_score, train_language_model
from seqgrid.llm.mixing import mix_sources, word_count
from seqgrid.llm.sharding import assign_shards, file_address, record_bytes
from seqgrid.llm.simhash import drop_near_duplicates
from seqgrid.llm.tables import is_held_out, read_corpus_table
from seqgrid.plans.scratch import materialize, new_scratch_dir


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, including null texts and texts without letters."""
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~is_held_out()))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Null is treated as its own source."""
    return mix_sources(
        docs, source_weights, sources=F.array("source"), size=word_count("text")
    ).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a unique position within it. Upsampled copies are spread out."""
    return assign_shards(
        docs,
        N_SHARDS,
        new_scratch_dir(spark, "slot_map"),
        size=record_bytes("text"),
        identity=["doc_id", "text"],
        address=file_address(docs),
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
