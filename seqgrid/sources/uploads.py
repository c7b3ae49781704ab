"""Parse the JSON bodies that devices upload after offline play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.functions.arrays import let
from seqgrid.functions.scalars import null_as_false
from seqgrid.functions.times import from_epoch_millis
from seqgrid.plans.shapes import with_costly_columns

# Action types logged by the page.
ACTION_KINDS = ("left", "right", "load", "tab", "restart", "blur", "focus")

# The last millisecond of the year 9999.
_LATEST_EPOCH_MILLIS = 253_402_300_799_999
_FIELDS = ("seq", "t", "kind", "tab", "r", "c", "mines")
# Also match escaped backslashes, so that a quote following one is not treated as escaped.
_ESCAPED_QUOTES = r'\\(\\|"|u0022)'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per uploaded action, with the upload's columns, ``pos``, ``status`` and the typed fields.

    ``status`` is ``ok``, ``bad_action`` or ``bad_body``. A malformed body produces a single ``bad_body`` row
    with ``pos`` -1. Typed fields are populated only for ``ok`` rows, and ``raw_text`` only for the others.
    """
    # Parse actions as variants to distinguish 7, 7.0 and "7". Variants do not allow duplicate keys at
    # any depth, so for bodies that contain them, fall back to reading only the known fields.
    body = F.col("body")
    action_texts = _parse_actions_array(body, "string")
    without_inner_quotes = _parse_actions_array(
        F.regexp_replace(body, _ESCAPED_QUOTES, "_"), "string"
    )
    actions = F.coalesce(
        _parse_actions_array(body, "variant"),
        F.zip_with(action_texts, without_inner_quotes, _extract_known_fields),
    )
    parsed_df = with_costly_columns(
        uploads, _action=F.transform(actions, _parse_action)
    )

    has_bad_action = F.exists("_action", lambda action: action.isNull())
    passthrough_columns = [name for name in uploads.columns if name != "body"]
    elements_df = parsed_df.filter(~null_as_false(F.size("_action") == 0)).select(
        *passthrough_columns,
        F.when(F.col("_action").isNull(), F.col("body")).alias("_bad_body"),
        F.arrays_zip(
            "_action",
            F.when(has_bad_action, action_texts).otherwise(F.array()).alias("text"),
        ).alias("_elements"),
    )
    action = F.col("_element._action")
    is_bad_body = F.col("pos").isNull()
    raw_action = F.coalesce("_element.text", F.lit("null"))
    return elements_df.select(
        *passthrough_columns,
        "_bad_body",
        F.posexplode_outer("_elements").alias("pos", "_element"),
    ).select(
        *passthrough_columns,
        F.coalesce("pos", F.lit(-1)).cast("long").alias("pos"),
        F.when(is_bad_body, "bad_body")
        .when(action.isNull(), "bad_action")
        .otherwise("ok")
        .alias("status"),
        "_element._action.*",
        F.when(is_bad_body, F.col("_bad_body"))
        .when(action.isNull(), raw_action)
        .alias("raw_text"),
    )


def _parse_action(action: Column) -> Column:
    """Parse an action into a struct, or return null if it lacks a valid ``seq``, timestamp or kind."""

    def get_field(name: str, data_type: str = "variant") -> Column:
        return F.try_variant_get(action, f"$.{name}", data_type)

    def parse_timestamp(millis: Column) -> Column:
        return F.when(
            millis.between(0, _LATEST_EPOCH_MILLIS), from_epoch_millis(millis)
        )

    def null_if_invalid(fields: Column) -> Column:
        return F.when(
            fields.seq.isNotNull()
            & fields.ts.isNotNull()
            & fields.kind.isin(*ACTION_KINDS),
            fields,
        )

    fields = F.struct(
        _variant_to_long(get_field("seq")).alias("seq"),
        let(_variant_to_long(get_field("t")), parse_timestamp).alias("ts"),
        F.lower(F.trim(_variant_to_string(get_field("kind")))).alias("kind"),
        _variant_to_string(get_field("tab")).alias("tab"),
        _variant_to_long(get_field("r")).alias("r"),
        _variant_to_long(get_field("c")).alias("c"),
        F.transform(get_field("mines", "array<variant>"), _variant_to_long).alias(
            "mine_offsets"
        ),
    )
    return let(fields, null_if_invalid)


def _extract_known_fields(text: Column, without_inner_quotes: Column) -> Column:
    """Return an element's known fields as a variant, or null if it is not an object or duplicates a known field.

    When read as text, a JSON string containing an object is indistinguishable from the object itself.
    Only an actual object still contains quotes after the escaped quotes inside strings are removed.
    """
    known_keys = F.filter(F.json_object_keys(text), lambda key: key.isin(*_FIELDS))
    has_unique_keys = let(
        known_keys, lambda keys: F.size(keys) == F.size(F.array_distinct(keys))
    )
    fields = F.from_json(
        text, ", ".join(f"{name} variant" for name in _FIELDS), _STRICT_JSON
    )
    return F.when(
        without_inner_quotes.contains('"') & has_unique_keys,
        F.to_variant_object(fields),
    )


def _parse_actions_array(body: Column, element_type: str) -> Column:
    """Return the ``actions`` array if the body is exactly one JSON object, otherwise null.

    Spark stops parsing after the first JSON value and ignores trailing text. To detect such text, the body
    is wrapped in an array with a trailing sentinel, and is accepted only if the parser reaches the sentinel.
    """
    sentinel = F.xxhash64("body")
    wrapped_body = F.concat(
        F.lit("["), body, F.lit(',{"seal":'), sentinel.cast("string"), F.lit("}]")
    )
    return let(
        F.from_json(
            wrapped_body,
            f"array<struct<actions: array<{element_type}>, seal: bigint>>",
            _STRICT_JSON,
        ),
        lambda items: F.when(F.get(items, 1).seal == sentinel, items[0].actions),
    )


def _variant_to_long(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def _variant_to_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))
