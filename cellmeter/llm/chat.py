"""Chat formatting with round-trip validation.

Rendered text is parsed and compared with the input turns. Turns that fail the round trip are
rendered again with stricter escaping until all pass. This prevents a message from injecting a turn
or shifting the loss mask, while text that needs no escaping, backslashes included, is unchanged.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cellmeter.llm.documents import text
from cellmeter.llm.tasks import Batches, map_batches, slice_batches
from cellmeter.sources.scratch import materialize

_BATCH_BYTES = 4 << 20
_LAST_BLOCK = (1 << 63) - 1

_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class Turn(NamedTuple):
    role: str
    text: str


class GrammarError(ValueError):
    """Raised when text cannot be parsed as a sequence of turns."""


class _EscapeMode(IntEnum):
    NONE = 0
    CONTROLS = 1
    CONTROLS_AND_BACKSLASHES = 2


@dataclass(frozen=True)
class ChatTemplate:
    r"""A chat template with the grammar ``(opener role separator text closer "\n")*``.

    Backslashes are special only immediately before a control string. There, each pair encodes one
    literal backslash, and an unpaired backslash escapes the control string. The separator is a
    control string only within a role.
    """

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>"

    def __post_init__(self):
        if any(
            not control or "\\" in control
            for control in (self.opener, self.separator, self.closer)
        ):
            raise ValueError("control strings must not be empty or hold a backslash")

    def render(self, turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return text that parses back to exactly ``turns``, and each turn's content span."""
        rendered = [self._write(turn, _EscapeMode.NONE) for turn in turns]
        fallback_modes = iter(
            (_EscapeMode.CONTROLS, _EscapeMode.CONTROLS_AND_BACKSLASHES)
        )
        while (spans := self._spans_if_faithful("".join(rendered), turns)) is None:
            if (escape_mode := next(fallback_modes, None)) is None:
                raise GrammarError(f"{self} is ambiguous: its control strings overlap")
            rendered = [
                (
                    prev
                    if self._spans_if_faithful(prev, [turn])
                    else self._write(turn, escape_mode)
                )
                for prev, turn in zip(rendered, turns)
            ]
        return "".join(rendered), spans

    def parse(self, rendered: str) -> tuple[list[Turn], list[tuple[int, int]]]:
        """Parse rendered text into turns and their content spans in one left-to-right pass."""
        turns, spans, pos = [], [], 0
        while pos < len(rendered):
            pos = _consume_expected(self.opener, rendered, pos)
            role, pos = _read_field(rendered, pos, self._in_role, self.separator)
            start = pos + len(self.separator)
            content, end = _read_field(rendered, start, self._in_text, self.closer)
            pos = _consume_expected("\n", rendered, end + len(self.closer))
            turns.append(Turn(role, content))
            spans.append((start, end))
        return turns, spans

    def unescape(self, escaped: str) -> str:
        """Unescape the rendered content of a single turn."""
        return _read_field(escaped + self.closer, 0, self._in_text, self.closer)[0]

    def _spans_if_faithful(
        self, rendered: str, turns: list[Turn]
    ) -> list[tuple[int, int]] | None:
        try:
            parsed_turns, spans = self.parse(rendered)
        except GrammarError:
            return None
        return spans if parsed_turns == turns else None

    def _write(self, turn: Turn, escape_mode: _EscapeMode) -> str:
        role = _escape(turn.role, self._in_role, escape_mode)
        content = _escape(turn.text, self._in_text, escape_mode)
        return f"{self.opener}{role}{self.separator}{content}{self.closer}\n"

    @cached_property
    def _in_role(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, (self.opener, self.closer, self.separator)))
        )

    @cached_property
    def _in_text(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, (self.opener, self.closer))))


def format_conversations(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    block_turns: int = 4096,
    part_chars: int = 1 << 22,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``block``, ``part``, ``text``, ``loss_spans`` (the code point ranges of
    ``trained_role`` messages) and ``whole``. A conversation produces one row, marked ``whole``,
    unless it exceeds ``block_turns`` turns or ``part_chars`` characters. Longer conversations are
    partitioned into blocks of ``block_turns`` turn numbers. Each block is split into parts at turn
    boundaries, ending a part once it reaches ``part_chars`` characters. Concatenating the parts in
    order reconstructs the conversation.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are all rendered. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """

    def render_parts(batches: Batches) -> Iterator[tuple[tuple, int]]:
        records = _iter_records(batches, ["conv_id", "block", "role", "text"])
        for key, block in groupby(records, itemgetter(0, 1)):
            sized_turns = (
                (Turn(role, content), len(role) + len(content) + 1)
                for *_, role, content in block
            )
            for part_index, part in enumerate(_chunk_by_size(sized_turns, part_chars)):
                rendered, spans = template.render(part)
                loss_spans = [
                    span for span, turn in zip(spans, part) if turn.role == trained_role
                ]
                yield (*key, part_index, rendered, loss_spans), len(rendered)

    def format_blocks(turns_df: DataFrame, block: Column, whole: bool) -> DataFrame:
        sort_cols = ["conv_id", "block", asc_nulls_last("turn"), "role", "text"]
        partitioned_df = (
            turns_df.drop("key")
            .withColumn("block", block)
            .repartition("conv_id", "block")
        )
        sorted_df = partitioned_df.sortWithinPartitions(*sort_cols)
        schema = from_arrow_schema(_PART_SCHEMA)
        rendered_df = map_batches(
            sorted_df,
            lambda b: _to_record_batches(render_parts(b), _PART_SCHEMA),
            schema,
        )
        return rendered_df.withColumn("whole", lit(whole))

    role = make_valid_utf8(coalesce(col("role").cast("string"), lit("")))
    id_cols = (col(name).cast("long") for name in ("conv_id", "turn"))
    # Wrap the join key in a struct to make the joins null-safe.
    turns_df = df.select(*id_cols, role.alias("role"), text()).withColumn(
        "key", struct("conv_id")
    )
    total_chars = F.sum(length("role") + length("text") + 1)
    too_long = (count("*") > block_turns) | (total_chars > part_chars)
    oversized_df = materialize(
        turns_df.groupBy("key").agg(too_long.alias("too_long")).where("too_long")
    )
    block = coalesce(floor(col("turn") / block_turns), lit(_LAST_BLOCK))
    whole_df = format_blocks(
        turns_df.join(oversized_df, "key", "left_anti"), lit(0), whole=True
    )
    return whole_df.unionByName(
        format_blocks(
            turns_df.join(oversized_df, "key", "left_semi"), block, whole=False
        )
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    r"""Compute counts and checksums per conversation from its rendered text and loss masks alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, ``\n``, text and ``\n`` per turn),
    ``loss_chars`` and ``loss_sha256`` (of the unescaped text in the loss spans) and
    ``formatted_chars``. Whole conversations need no shuffle. Hashing is sequential, so all parts
    of a split conversation are streamed through a single task.
    """

    def summarize(batches: Batches) -> Iterator[tuple[tuple, int]]:
        records = _iter_records(batches, ["conv_id", "text", "loss_spans"])
        for conv_id, parts in groupby(records, itemgetter(0)):
            turns_hash, loss_hash = sha256(), sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, rendered, spans in parts:
                turns, _ = template.parse(rendered)
                loss_text = "".join(
                    template.unescape(rendered[s["start"] : s["end"]]) for s in spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(rendered)
            turns_hex = turns_hash.hexdigest()
            loss_hex = loss_hash.hexdigest()
            summary = (
                conv_id,
                n_turns,
                turns_hex,
                loss_chars,
                loss_hex,
                formatted_chars,
            )
            yield summary, len(turns_hex) + len(loss_hex)

    whole_df, split_df = (
        formatted_df.where(cond).select(_PART_SCHEMA.names)
        for cond in ("whole", "NOT whole")
    )
    sorted_parts_df = split_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "part"
    )
    combined_df = whole_df.union(sorted_parts_df)
    schema = from_arrow_schema(_SUMMARY_SCHEMA)
    return map_batches(
        combined_df, lambda b: _to_record_batches(summarize(b), _SUMMARY_SCHEMA), schema
    )


def _escape(field: str, control_pattern: re.Pattern, escape_mode: _EscapeMode) -> str:
    if escape_mode == _EscapeMode.NONE:
        return field
    segments = control_pattern.split(field)
    if escape_mode == _EscapeMode.CONTROLS_AND_BACKSLASHES:
        segments = [
            segment + "\\" * _count_trailing_backslashes(segment)
            for segment in segments
        ]
    pairs = zip(segments, control_pattern.findall(field))
    return "".join(f"{segment}\\{control}" for segment, control in pairs) + segments[-1]


def _read_field(
    rendered: str, pos: int, control_pattern: re.Pattern, terminator: str
) -> tuple[str, int]:
    """Return the unescaped field starting at ``pos`` and the position of its terminator."""
    segments = []
    for match in control_pattern.finditer(rendered, pos):
        segment = rendered[pos : match.start()]
        num_pairs, is_escaped = divmod(_count_trailing_backslashes(segment), 2)
        segments.append(segment.rstrip("\\") + "\\" * num_pairs)
        if not is_escaped:
            if match[0] != terminator:
                raise GrammarError(f"unexpected {match[0]!r} at {match.start()}")
            return "".join(segments), match.start()
        segments.append(match[0])
        pos = match.end()
    raise GrammarError(f"no {terminator!r} after {pos}")


def _consume_expected(expected: str, rendered: str, pos: int) -> int:
    if not rendered.startswith(expected, pos):
        raise GrammarError(f"expected {expected!r} at {pos}")
    return pos + len(expected)


def _count_trailing_backslashes(segment: str) -> int:
    return len(segment) - len(segment.rstrip("\\"))


def _iter_records(batches: Batches, columns: list[str]) -> Iterator[tuple]:
    for batch in slice_batches(batches, _BATCH_BYTES):
        yield from zip(*(batch[name].to_pylist() for name in columns))


def _chunk_by_size(
    sized_items: Iterable[tuple[tuple, int]], target_size: int
) -> Iterator[list]:
    """Yield chunks of consecutive items, ending each once its size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item, size in sized_items:
        chunk.append(item)
        chunk_size += size
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _to_record_batches(
    sized_records: Iterable[tuple[tuple, int]], schema: pa.Schema
) -> Batches:
    for records in _chunk_by_size(sized_records, _BATCH_BYTES):
        yield pa.record_batch([list(column) for column in zip(*records)], schema=schema)
