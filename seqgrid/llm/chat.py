"""Format conversations as training text, with round-trip validation against the chat template.

Turns are first rendered without escaping and parsed back. If the parsed turns differ from the input
because a message contains template markup, the conflicting turns are escaped and the check is
repeated. Messages without a conflict are left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqgrid.operators.arguments import require_at_least
from seqgrid.plans.scratch import materialize
from seqgrid.plans.shapes import (
    null_safe_join,
    register_pickle_by_value,
    repartition_by_keys,
)
from seqgrid.plans.slices import SLICE_COLUMN, find_split_points

register_pickle_by_value(__name__)

_BATCH_CHARS = 1 << 22
_PART_FIELDS = """
    part bigint, is_whole boolean, text string, loss_spans array<struct<start: bigint, end: bigint>>,
    n_turns bigint, n_escaped bigint
"""


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class RenderedTurns(NamedTuple):
    """Rendered text, the code point span of each message within it, and the number of escaped turns."""

    text: str
    spans: list[tuple[int, int]]
    n_escaped: int


class ChatTemplate:
    """A template that renders conversation turns with role markers and parses them back.

    ``markers`` maps each known role to its opening and closing strings. Any other role is rendered
    with the three ``other_role`` strings around its role and text. Escaping replaces the first
    character of a control string with a numeric entity such as ``&#60;``, so an escaped message
    contains nothing that a tokenizer would treat as a special token.
    """

    def __init__(
        self,
        begin: str,
        markers: Mapping[str, tuple[str, str]],
        other_role: tuple[str, str, str],
    ) -> None:
        self._begin = begin
        self._markers = dict(markers)
        self._other_role = other_role
        self._role_of = {opening: role for role, (opening, _) in markers.items()}
        controls = sorted(
            {
                begin,
                *other_role,
                *(marker for pair in markers.values() for marker in pair),
            },
            reverse=True,
        )
        if (
            "" in controls
            or len({begin, other_role[0], *self._role_of}) < len(markers) + 2
        ):
            raise ValueError(
                "markers must not be empty, and every role needs an opening marker of its own"
            )
        self._character_of = {
            _escape_as_entity(char): char for char in ["&", *(c[0] for c in controls)]
        }
        self._control = re.compile(f"({'|'.join(map(re.escape, controls))})")
        self._entity = re.compile("|".join(self._character_of))
        self._conflict = re.compile(
            f"(?={self._control.pattern}|{self._entity.pattern}).", re.DOTALL
        )

    def render(self, turns: Sequence[Turn], *, begins: bool = True) -> RenderedTurns:
        """Render turns so that ``parse`` recovers them exactly. Pass ``begins=False`` to continue a conversation."""
        for escape_indices in self._choices_to_escape(turns):
            rendered = self._write(turns, escape_indices, begins)
            if self._reads_as(rendered.text, turns):
                return rendered
        raise ValueError(
            "the template's markers overlap in a way that escaping cannot resolve"
        )

    def parse(self, text: str) -> list[Turn]:
        """Parse a formatted conversation, or one part of it, into turns. Raise ``ValueError`` on malformed input."""
        unparsed_text, *rest = self._control.split(text.removeprefix(self._begin))
        tokens, turns = zip(rest[::2], rest[1::2]), []

        def consume_marker(expected: str) -> str:
            marker, following_text = next(tokens, (None, ""))
            if marker != expected:
                raise ValueError(f"expected {expected!r} but found {marker!r}")
            return following_text

        for opening, content in tokens:
            if opening in self._role_of:
                role = self._role_of[opening]
                closing = self._markers[self._role_of[opening]][1]
            elif opening == self._other_role[0]:
                role = self.unescape(content)
                content = consume_marker(self._other_role[1])
                closing = self._other_role[2]
            else:
                raise ValueError(f"{opening!r} opens no turn")
            unparsed_text += consume_marker(closing)
            turns.append(Turn(role, self.unescape(content)))
        if unparsed_text:
            raise ValueError("there is text outside the turns")
        return turns

    def escape(self, text: str) -> str:
        """Escape all control strings and existing escape sequences in a message."""
        return self._conflict.sub(lambda match: _escape_as_entity(match[0]), text)

    def unescape(self, text: str) -> str:
        """Decode the entities produced by ``escape``."""
        return self._entity.sub(lambda match: self._character_of[match[0]], text)

    def _choices_to_escape(self, turns: Sequence[Turn]) -> Iterator[Collection[int]]:
        """Yield candidate turn indices to escape: none, then those that fail the round trip individually, then all."""
        yield ()
        yield {
            i
            for i, turn in enumerate(turns)
            if not self._reads_as(self._write([turn], (), False).text, [turn])
        }
        yield range(len(turns))

    def _reads_as(self, text: str, turns: Sequence[Turn]) -> bool:
        try:
            return self.parse(text) == list(turns)
        except ValueError:
            return False

    def _write(
        self, turns: Sequence[Turn], escape_indices: Collection[int], begins: bool
    ) -> RenderedTurns:
        segments = [self._begin if begins else ""]
        spans, offset = [], len(segments[0])
        for index, turn in enumerate(turns):
            role, text = map(self.escape, turn) if index in escape_indices else turn
            prefix, separator, suffix = self._other_role
            opening, closing = self._markers.get(
                turn.role, (prefix + role + separator, suffix)
            )
            segments.append(opening + text + closing)
            spans.append((offset + len(opening), offset + len(opening) + len(text)))
            offset += len(segments[-1])
        return RenderedTurns("".join(segments), spans, len(escape_indices))


def _escape_as_entity(character: str) -> str:
    return f"&#{ord(character)};"


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    markers={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other_role=("[ROLE]", "[TEXT]", "[/ROLE]"),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    loss_roles: Collection[str] = ("assistant",),
    part_chars: int = 1 << 22,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one formatted ``text`` per conversation.

    ``loss_spans`` holds the end-exclusive code point ranges of messages whose role is in ``loss_roles``.
    ``n_turns`` is the number of turns and ``n_escaped`` is the number that required escaping.

    A conversation exceeding roughly ``part_chars`` characters or ``spark.seqgrid.sliceRows`` turns is
    split at turn boundaries into multiple rows, which can be formatted by separate tasks. These rows
    have ``is_whole`` set to false; concatenate their text in ``part`` order to get the full conversation.

    Turns are ordered by ``turn`` with nulls last, then by role and text. A null role or text is treated
    as empty, duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    require_at_least(1, part_chars=part_chars)
    normalized = turns.select(
        "conv_id",
        F.struct(F.col("turn").isNull().alias("is_last"), "turn").alias("place"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in Turn._fields),
    )
    order_by = ["place", *Turn._fields]
    schema = StructType(
        [normalized.schema["conv_id"], *StructType.fromDDL(_PART_FIELDS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def render_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        ordered = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (conv_id, slice_id, begins), group in groupby(ordered, itemgetter(0, 1, 2)):
            for index, (chunk, is_last) in enumerate(
                _chunk_turns((Turn(*row[3:]) for row in group), part_chars)
            ):
                rendered = template.render(chunk, begins=begins and index == 0)
                yield {
                    "conv_id": conv_id,
                    "part": (slice_id or 0) << 32 | index,
                    "is_whole": slice_id is None and index == 0 and is_last,
                    "text": rendered.text,
                    "loss_spans": [
                        span
                        for span, turn in zip(rendered.spans, chunk)
                        if turn.role in loss_roles
                    ],
                    "n_turns": len(chunk),
                    "n_escaped": rendered.n_escaped,
                }

    def render_slices(df: DataFrame) -> DataFrame:
        ordered = repartition_by_keys(
            df, ["conv_id", SLICE_COLUMN]
        ).sortWithinPartitions("conv_id", SLICE_COLUMN, *order_by)
        return ordered.select(
            "conv_id", SLICE_COLUMN, "begins", *Turn._fields
        ).mapInArrow(
            lambda batches: _to_record_batches(render_parts(batches), arrow_schema),
            schema,
        )

    unsliced, sliced = find_split_points(normalized, "conv_id", order_by).split(
        normalized
    )
    formatted = render_slices(
        unsliced.withColumns(
            {SLICE_COLUMN: F.lit(None).cast("int"), "begins": F.lit(True)}
        )
    )
    return (
        formatted
        if sliced is None
        else formatted.unionByName(render_slices(_flag_first_slice(sliced)))
    )


def _flag_first_slice(sliced: DataFrame) -> DataFrame:
    """Flag the rows in each conversation's first slice, whose ID is not necessarily 0."""
    first_slices = sliced.groupBy("conv_id").agg(
        F.min(SLICE_COLUMN).alias("first_slice")
    )
    return null_safe_join(sliced, materialize(first_slices), ["conv_id"]).withColumn(
        "begins", F.col(SLICE_COLUMN) == F.col("first_slice")
    )


def _chunk_turns(
    turns: Iterable[Turn], part_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Group consecutive turns into chunks of roughly ``part_chars`` characters, yielding ``(chunk, is_last)``."""
    chunk, n_chars = [], 0
    for turn in turns:
        if n_chars >= part_chars:
            yield chunk, False
            chunk, n_chars = [], 0
        chunk.append(turn)
        n_chars += len(turn.role) + len(turn.text) + 1
    yield chunk, True


def _to_record_batches(
    parts: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, n_chars = [], 0
    for part in parts:
        batch.append(part)
        n_chars += len(part["text"])
        if n_chars >= _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
