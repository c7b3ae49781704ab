"""License detection by matching digests of normalized text.

Copies of a license can differ in case, punctuation, layout, list numbering, copyright lines and
spelling. Normalization removes these differences, broadly following the SPDX matching guidelines.
The SHA-256 digest of the full text is then joined to the digests of known licenses. Each paragraph
and line is matched the same way to detect notices embedded in longer documents.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.llm import license_texts
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import with_costly_columns

# Maps spelling variants to their canonical form. Entries are stems without spaces or hyphens.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# These patterns expect lowercase text with a newline before every line, including the first.
_INDENT = r"\n[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_MARK = r"copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{]y)|©|\(c\)[ \t]*+\d{4}"
_COPYRIGHT_LINE = rf"(?:{_COPYRIGHT_MARK})[^\n]*+(?:{_INDENT}all rights reserved)?"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t]++\p{L})"
_PUNCTUATION = r"[^\p{L}\p{N}\n]++"

# Nearly every license text contains one of these stems. Spelling normalization cannot introduce them.
_LICENSE_KEYWORDS = ("licen", "under", "right", "warrant")
_MAX_BROADCAST_DIGESTS = 500_000
# The text after this marker only explains how to apply the license, and many copies omit it.
_APPENDIX = r"(?s)(?<=END OF TERMS AND CONDITIONS).*"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in full texts, file headers and one-line notices as ``(license, text)`` rows."""
    notices = F.transform(
        F.lit(license_texts.notice_prefixes()), lambda prefix: F.concat(prefix, "text")
    )
    notices_df = _create_license_df(spark, license_texts.names()).withColumn(
        "text", F.explode(notices)
    )
    return notices_df.union(_create_license_df(spark, license_texts.full_texts()))


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(license, text)`` rows from files named ``<license>`` or ``<license>.txt``, as in the SPDX list.

    A text with an appendix produces a second row with the appendix removed.
    """
    return spark.read.text(folder, wholetext=True).select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license"),
        F.explode(
            F.array_distinct(F.array("value", F.regexp_replace("value", _APPENDIX, "")))
        ).alias("text"),
    )


def scan_licenses(
    docs: DataFrame,
    reference_df: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its id, canonical ``digest``, ``text_license`` and ``licenses``.

    ``text_license`` is the license matching the full text, or null. On a full-text match, ``licenses``
    excludes embedded notices, since the license only quotes them. Otherwise it is the sorted list
    of licenses matching any paragraph or line. If several licenses share the same text, all are
    listed and the first is used as ``text_license``.

    ``reference_df`` has the columns ``license`` and ``text`` and defaults to ``known_licenses``.
    Precomputed digests of long licenses, such as the GPL, are always included.

    Null text is treated as empty and matches nothing. Texts are never truncated. Rows are
    deduplicated by id (including null) and digest. Other columns are ignored, and empty input
    returns no rows.
    """
    licenses_df = (
        known_licenses(docs.sparkSession) if reference_df is None else reference_df
    ).select("license", "text")
    licenses_df = with_costly_columns(
        licenses_df,
        text=_normalize_spelling(_remove_newlines(_normalize_lines(F.col("text")))),
    )
    lookup_df = materialize(
        licenses_df.filter(F.col("license").isNotNull() & (F.col("text") != ""))
        .select(
            "license",
            _digest(F.col("text")).alias("passage"),
            _has_license_keyword(F.col("text")).alias("has_cue"),
        )
        .union(
            _create_license_df(
                docs.sparkSession, license_texts.long_text_digests()
            ).withColumn("has_cue", F.lit(True))
        )
        .distinct()
    )
    n_digests, all_have_keywords = lookup_df.agg(
        F.count("*"), F.bool_and("has_cue")
    ).first()

    paragraphs = F.transform(F.split("lines", r"\n\n++"), _remove_newlines)
    passages = F.array_distinct(F.concat(paragraphs, F.split("lines", "\n")))
    if all_have_keywords:
        # Passages without a keyword cannot match, so skip spelling normalization and hashing for them.
        passages = F.when(
            _has_license_keyword(F.col("whole")),
            F.filter(passages, _has_license_keyword),
        ).otherwise(F.array())
    digests = F.concat(
        F.array("digest"),
        F.transform(passages, lambda passage: _digest(_normalize_spelling(passage))),
    )

    normalized_df = with_costly_columns(
        docs.select(id_column, text).toDF("id", "lines"),
        lines=_normalize_lines(F.col("lines")),
    )
    normalized_df = with_costly_columns(
        normalized_df, whole=_remove_newlines(F.col("lines"))
    )
    full_text_matches = F.collect_set(
        F.when(F.col("passage") == F.col("digest"), F.col("license"))
    )
    return (
        with_costly_columns(
            normalized_df, digest=_digest(_normalize_spelling(F.col("whole")))
        )
        .select("id", "digest", F.explode(digests).alias("passage"))
        .join(
            lookup_df.hint(
                "broadcast" if n_digests <= _MAX_BROADCAST_DIGESTS else "shuffle_hash"
            ),
            "passage",
            "left",
        )
        .groupBy("id", "digest")
        .agg(
            F.array_min(full_text_matches),
            F.sort_array(
                F.when(F.size(full_text_matches) > 0, full_text_matches).otherwise(
                    F.collect_set("license")
                )
            ),
        )
        .toDF(id_column, "digest", "text_license", "licenses")
    )


def _create_license_df(
    spark: SparkSession, rows: Iterable[tuple[str, str]]
) -> DataFrame:
    structs = (
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
        for name, text in rows
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list numbers, and keep only letters, digits and newlines."""
    lowercased = F.replace(
        F.lower(F.concat_ws("", F.lit("\n"), text)), F.lit("&"), F.lit("and")
    )
    body = F.regexp_replace(
        lowercased, f"{_INDENT}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})", "\n"
    )
    return F.regexp_replace(body, _PUNCTUATION, "")


def _remove_newlines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def _normalize_spelling(text: Column) -> Column:
    normalized = text
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return normalized


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, map(text.contains, _LICENSE_KEYWORDS))


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)
