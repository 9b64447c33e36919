r"""Format conversations as training text with a loss mask, by copying bytes into one Arrow buffer per batch.

Each turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. To prevent special token injection, a backslash is
inserted after every ``<`` that is followed by ``|`` or a backslash, and a newline in a role is escaped as ``<\n``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    when,
)

from chalkline.llm.arrays import (
    TextBuffer,
    lengths_to_offsets,
    concat_ranges,
    to_span_list_array,
)
from chalkline.llm.tasks import (
    Columns,
    iter_group_slices,
    map_batches,
    map_groups,
    to_valid_utf8,
)
from chalkline.operators.lookup import lookup
from chalkline.operators.ordered import build_ordered_groups
from chalkline.scratch import materialize

TURN_START = "<|im_start|>"
HEADER_END = "\n"
TURN_END = "<|im_end|>\n"
PART_BYTES = 4 << 20

_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, is_whole boolean, n_turns bigint, text string, "
    "loss_spans array<struct<start: int, end: int>>"
)
_PARSED_SCHEMA = (
    "conv_id bigint, part bigint, is_whole boolean, n_turns bigint, turns string, loss_chars bigint, loss string, "
    "formatted_chars bigint"
)
_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (TURN_START, HEADER_END, TURN_END))), re.DOTALL
)


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return one row per conversation: ``conv_id``, ``part``, ``is_whole``, ``n_turns``, ``text`` and ``loss_spans``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``. Turns are sorted by ``turn`` (nulls last),
    then by role and text; duplicate rows are kept. Null roles and texts are treated as empty strings, rows with
    a null ``conv_id`` form one conversation, and empty input returns no rows. ``loss_spans`` covers the escaped
    text of each ``trained_role`` turn, as end-exclusive code point offsets.

    A conversation larger than ``part_bytes`` has ``is_whole`` set to false and is split at turn boundaries into
    parts of roughly that size, built by separate tasks. Concatenate them in ``part`` order to get the full text.
    """
    normalized = turns.select(
        col("conv_id").cast("bigint"),
        "turn",
        to_valid_utf8("role").alias("role"),
        to_valid_utf8("text").alias("text"),
    )
    order_by = [isnull("turn"), "turn", "role", "text"]

    def assemble(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        return (
            _assemble_conversations(*group_slice, trained_role)
            for group_slice in iter_group_slices(batch, offsets)
        )

    return map_groups(
        _assign_parts(normalized, order_by, part_bytes),
        ["conv_id", "part"],
        order_by,
        assemble,
        _FORMATTED_SCHEMA,
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse formatted text back into its original ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def unescape(escaped: str) -> str:
    """Restore an escaped role or text to its original value."""
    return escaped.replace("<\\n", "\n").replace("<\\", "<")


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums for each formatted conversation, to reconcile a dataset with its source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` describe the unescaped text covered by the loss spans. The parts of a split conversation
    are hashed incrementally in order, so the full text never has to be held in memory.
    """

    def parse_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        parsed_rows = []
        for text, spans in zip(
            batch["text"].to_pylist(), batch["loss_spans"].to_pylist()
        ):
            turns, loss_text = parse_turns(text), "".join(
                unescape(text[span["start"] : span["end"]]) for span in spans
            )
            parsed_rows.append(
                (
                    len(turns),
                    "".join(f"{r}\n{t}\n" for r, t in turns),
                    len(loss_text),
                    loss_text,
                    len(text),
                )
            )
        yield batch["conv_id"], batch["part"], batch["is_whole"], *zip(*parsed_rows)

    def hash_if_whole(column: str) -> Column:
        return when(col("is_whole"), sha2(column, 256)).otherwise(col(column))

    parts = map_batches(formatted, parse_batch, _PARSED_SCHEMA)
    parts = parts.withColumns(
        {column: hash_if_whole(column) for column in ("turns", "loss")}
    )
    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_merge_parts, _DIGEST_SCHEMA)
    )


def _assign_parts(
    turns: DataFrame, order_by: list[Column | str], part_bytes: int
) -> DataFrame:
    """Add ``part`` and ``is_whole`` columns. Running totals are only computed for oversized conversations."""
    turn_bytes = (
        octet_length("role")
        + octet_length("text")
        + len(TURN_START + HEADER_END + TURN_END)
    )
    keyed = turns.withColumn("key", coalesce(col("conv_id").cast("string"), lit("")))
    sizes = keyed.groupBy("key").agg(F.sum(turn_bytes).alias("size"))
    oversized_keys = materialize(sizes.where(col("size") > part_bytes).select("key"))
    unsplit = keyed.withColumns({"part": lit(0).cast("bigint"), "is_whole": lit(True)})
    if oversized_keys.isEmpty():
        return unsplit.drop("key")
    unsplit = lookup(
        unsplit, oversized_keys, "key", "left_anti", spread_by="turn", stored=True
    )
    oversized = lookup(
        keyed, oversized_keys, "key", "left_semi", spread_by="turn", stored=True
    )
    oversized = materialize(oversized.withColumn("row", monotonically_increasing_id()))
    split = (
        build_ordered_groups(oversized, ["key"], [*order_by, "row"])
        .totals_before(before=turn_bytes)
        .rows()
    )
    split = split.withColumns(
        {"part": floor(col("before") / part_bytes), "is_whole": lit(False)}
    )
    return unsplit.unionByName(split.drop("row", "before")).drop("key")


def _assemble_conversations(
    turns: pa.RecordBatch, offsets: np.ndarray, trained_role: str
) -> Columns:
    """Concatenate the five segments of every turn into one buffer and split it at conversation boundaries."""
    roles = TextBuffer.of(pc.replace_substring(_escape(turns["role"]), "\n", "<\\n"))
    segments = [
        _repeat_marker(TURN_START, len(turns)),
        roles,
        _repeat_marker(HEADER_END, len(turns)),
    ]
    segments += [
        TextBuffer.of(_escape(turns["text"])),
        _repeat_marker(TURN_END, len(turns)),
    ]
    lengths = np.column_stack([np.diff(segment.offsets) for segment in segments])
    segment_offsets = lengths_to_offsets(lengths.ravel())
    starts = segment_offsets[:-1].reshape(lengths.shape)
    buffer = np.frombuffer(pa.allocate_buffer(segment_offsets[-1]), np.uint8)
    for i, segment in enumerate(segments):
        buffer[concat_ranges(starts[:, i], lengths[:, i])] = segment.data
    texts = TextBuffer(buffer, segment_offsets[len(segments) * offsets])

    trained_turns = np.flatnonzero(pc.equal(turns["role"], trained_role))
    text_starts = texts.offsets[np.searchsorted(offsets, trained_turns, "right") - 1]
    spans = texts.characters_before(
        starts[trained_turns, -2:].T
    ) - texts.characters_before(text_starts)
    keys = turns.select(["conv_id", "part", "is_whole"]).take(offsets[:-1])
    return (
        *keys.columns,
        np.diff(offsets),
        texts.to_arrow(),
        to_span_list_array(np.searchsorted(trained_turns, offsets), *spans),
    )


def _escape(strings: pa.Array) -> pa.Array:
    return pc.replace_substring(
        pc.replace_substring(strings, "<\\", "<\\\\"), "<|", "<\\|"
    )


def _repeat_marker(marker: str, count: int) -> TextBuffer:
    return TextBuffer.of(pa.repeat(marker, count))


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass unsplit conversations through, and merge the parts of split ones by summing counts and hashing text."""
    column_names = [
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    ]
    accumulators: dict[int | None, dict] = {}
    for batch in batches:
        stats = batch.drop_columns(["part", "is_whole"]).rename_columns(column_names)
        yield stats.filter(batch["is_whole"])
        for part in stats.filter(pc.invert(batch["is_whole"])).to_pylist():
            acc = accumulators.setdefault(part.pop("conv_id"), {})
            for name, value in part.items():
                if isinstance(value, str):
                    acc.setdefault(name, hashlib.sha256()).update(value.encode())
                else:
                    acc[name] = acc.get(name, 0) + value
    for conv_id, acc in accumulators.items():
        row = {
            name: value if isinstance(value, int) else value.hexdigest()
            for name, value in acc.items()
        }
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, **row}], stats.schema)
