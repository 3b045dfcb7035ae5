"""Token-level chat formatting, with a loss mask over the assistant's messages.

A turn is formatted as ``<|im_start|>`` role, newline, text, ``<|im_end|>``, newline. Roles and
texts are encoded separately and the control tokens are inserted as reserved ids, so content cannot
inject a control token and no token crosses a mask boundary. Content is also escaped, for consumers
that decode the ids and re-tokenize: a backslash is inserted between the two characters of ``<|``,
including pairs that are already separated by backslashes.

Rows are ordered by ``turn`` with nulls first, then by role and text; duplicate rows are kept as
separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
conversation. Texts are never truncated. An oversized conversation is never collected into one task:
regardless of its turn numbering, it is split at turn boundaries into multiple rows across multiple
tasks. Empty input produces an empty result. Other columns are never read.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.frames import has_rows
from yearloom.llm import tables
from yearloom.llm.encoding import Encoder, read_tokenizer, get_vocab_size
from yearloom.llm.words import (
    counts_to_offsets,
    to_list_array,
    concat_ranges,
    slice_by_size,
    iter_text_chunks,
)
from yearloom.sources.storage import materialize, scratch_folder

START, END = "<|im_start|>", "<|im_end|>"

_BATCH_TOKENS = 1 << 18
_KEY_COLUMNS = "conv_id", "part", "piece"
_KEY_SCHEMA = "conv_id bigint, part bigint, piece bigint"


@dataclass(frozen=True)
class ChatFormat:
    """Options for the loss mask and for splitting a conversation into multiple rows.

    The mask covers the texts of ``learned_roles`` and, with ``learn_end``, their end tokens, which
    teaches the model to stop. Each range of ``turns_per_part`` turn numbers forms a ``part`` handled
    by one task. Within a part, a new ``piece`` starts at the first turn after every
    ``tokens_per_piece`` tokens. If null, negative or duplicate turn numbers would put more than
    ``turns_per_part`` rows in a part, that conversation is split by row count instead.
    """

    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False
    turns_per_part: int = 4096
    tokens_per_piece: int = 1 << 20


class _Turn(NamedTuple):
    place: tuple[int | None, int, int]
    ids: np.ndarray
    mask: np.ndarray


class _ChatTemplate:
    """A tokenizer with start and end tokens. Missing ones get the first ids past the vocabulary."""

    def __init__(self, tokenizer_json: str) -> None:
        self.encoder = Encoder(tokenizer_json, plain=True, cache_slots=1 << 20)
        self.tokenizer = tokenizer = self.encoder.tokenizer
        unused_ids = itertools.count(get_vocab_size(tokenizer))
        control_ids = tokenizer.token_to_id(START), tokenizer.token_to_id(END)
        self.start, self.end = (
            next(unused_ids) if token_id is None else token_id
            for token_id in control_ids
        )
        self.line_feed = tokenizer.encode("\n", add_special_tokens=False).ids

    def assemble(
        self, turns: pa.RecordBatch, learn_end: bool
    ) -> tuple[np.ndarray, ...]:
        """Encode turns and return the concatenated token ids, the loss mask and the turn offsets."""
        num_turns = len(turns)

        def repeat_per_turn(ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
            return np.tile(ids, num_turns), np.full(num_turns, len(ids))

        role = self.encoder.encode(turns["role"])
        text = self.encoder.encode(turns["text"])
        line_feed = repeat_per_turn(self.line_feed)
        segments = (
            repeat_per_turn([self.start]),
            role,
            line_feed,
            text,
            repeat_per_turn([self.end]),
            line_feed,
        )
        offsets = counts_to_offsets(
            np.column_stack([lengths for _, lengths in segments]).ravel()
        )
        starts = offsets[:-1].reshape(num_turns, len(segments)).T
        ids = np.empty(offsets[-1], np.int32)
        for segment_starts, (values, lengths) in zip(starts, segments):
            ids[concat_ranges(segment_starts, lengths)] = values

        is_learned = turns["learned"].to_numpy(zero_copy_only=False)
        text_starts, text_ends = starts[3:5, is_learned]
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[text_starts] += 1
        mask_deltas[text_ends + learn_end] -= 1
        return ids, np.cumsum(mask_deltas[:-1]) > 0, offsets[:: len(segments)]

    def read(self, ids: np.ndarray, mask: np.ndarray) -> dict[str, object]:
        """Decode one row into its turns, the texts covered by its loss mask and its full text."""
        starts = np.flatnonzero(ids == self.start)
        ends = np.flatnonzero(ids == self.end)
        bodies = self._decoded(ids, starts + 1, ends)
        separators = self._decoded(ids, ends + 1, np.append(starts[1:], len(ids)))
        mask_edges = np.flatnonzero(
            np.diff(mask & (ids != self.end), prepend=False, append=False)
        )
        split_bodies = (body.partition("\n") for body in bodies)
        return {
            "turns": [
                (_unescape_role(role), unescape_control_tokens(text))
                for role, _, text in split_bodies
            ],
            "learned": [
                unescape_control_tokens(text)
                for text in self._decoded(ids, mask_edges[0::2], mask_edges[1::2])
            ],
            "formatted": "".join(
                f"{START}{body}{END}{separator}"
                for body, separator in zip(bodies, separators)
            ),
        }

    def _decoded(
        self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[str]:
        spans = zip(starts.tolist(), ends.tolist())
        return [
            self.tokenizer.decode(ids[start:end].tolist(), False)
            for start, end in spans
        ]


def escape_control_tokens(text: Column) -> Column:
    """Escape every ``<|`` so that the text cannot contain a control token."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_control_tokens(text: str) -> str:
    """Reverse :func:`escape_control_tokens`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_chats(
    turns_df: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize ``conv_id, turn, role, text`` into ``conv_id, part, piece, input_ids, loss_mask``.

    A typical conversation produces one row, with ``part`` and ``piece`` 0. The tokenizer must
    round-trip text losslessly, as byte-level tokenizers do.
    """
    return format_parts(
        assign_parts(turns_df, chat_format), chat_format, tokenizer_file
    )


def assign_parts(
    turns_df: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Return ``conv_id, part, turn, role, text``, with at most ``turns_per_part`` rows per part."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    part = F.floor(F.greatest(F.col("turn"), F.lit(0)) / chat_format.turns_per_part)
    parts_df = turns_df.select(
        F.col("conv_id").cast("bigint"), part, "turn", role, text
    )
    parts_df = parts_df.toDF("conv_id", "part", "turn", "role", "text")

    part_sizes_df = parts_df.groupBy("conv_id", "part").count()
    oversized_ids_df = (
        part_sizes_df.filter(F.col("count") > chat_format.turns_per_part)
        .select("conv_id")
        .distinct()
    )
    oversized_ids_df = materialize(oversized_ids_df)
    if not has_rows(oversized_ids_df):
        return parts_df
    regular_df, oversized_df = split_conversations(parts_df, oversized_ids_df)
    return regular_df.unionByName(
        _assign_parts_by_rank(oversized_df, chat_format.turns_per_part)
    )


def split_conversations(
    df: DataFrame, conv_ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows by a null-safe ``conv_id`` join to ``conv_ids_df``.

    Materialize ``conv_ids_df`` first, so that adaptive query execution can split skewed partitions
    if it is too large to broadcast.
    """
    join_key = F.struct("conv_id").alias("key")
    keyed_df = df.select(join_key, "*")
    keys_df = conv_ids_df.select(join_key)
    if tables.fits_broadcast(keys_df):
        keys_df = F.broadcast(keys_df)
    return keyed_df.join(keys_df, "key", "anti").drop("key"), keyed_df.join(
        keys_df, "key", "semi"
    ).drop("key")


def format_parts(
    parts_df: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize the output of :func:`assign_parts`, with the same result as :func:`format_chats`."""
    get_template = tables.cache_per_worker(
        parts_df.sparkSession, _ChatTemplate, read_tokenizer(tokenizer_file)
    )

    def iter_encoded_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[_Turn]:
        current_key, token_offset = None, 0
        for chunk in iter_text_chunks(batches):
            ids, mask, offsets = get_template().assemble(chunk, chat_format.learn_end)
            part_keys = zip(chunk["conv_id"].to_pylist(), chunk["part"].to_pylist())
            for part_key, (start, end) in zip(
                part_keys, itertools.pairwise(offsets.tolist())
            ):
                if part_key != current_key:
                    current_key, token_offset = part_key, 0
                piece = token_offset // chat_format.tokens_per_piece
                yield _Turn((*part_key, piece), ids[start:end], mask[start:end])
                token_offset += end - start

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_tokens = [], 0
        for _, piece_turns in itertools.groupby(
            iter_encoded_turns(batches), key=lambda turn: turn.place
        ):
            rows.append(list(piece_turns))
            buffered_tokens += sum(len(turn.ids) for turn in rows[-1])
            if buffered_tokens >= _BATCH_TOKENS:
                yield _to_record_batch(rows)
                rows, buffered_tokens = [], 0
        if rows:
            yield _to_record_batch(rows)

    sorted_df = parts_df.repartition("conv_id", "part").sortWithinPartitions(
        *parts_df.columns
    )
    escaped_df = tables.configure_small_batches(sorted_df).select(
        "conv_id",
        "part",
        F.col("role").isin(*chat_format.learned_roles).alias("learned"),
        _escape_role(F.col("role")).alias("role"),
        escape_control_tokens(F.col("text")).alias("text"),
    )
    return escaped_df.mapInArrow(
        format_batches, f"{_KEY_SCHEMA}, input_ids array<int>, loss_mask array<boolean>"
    )


def decode_chats(
    formatted_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Decode the output of :func:`format_chats`, to validate or inspect the training data.

    Returns ``conv_id, part, piece``, the original ``turns`` (``role, text``), the original texts
    covered by the loss mask as ``learned``, and the ``formatted`` text including control tokens
    and escapes.
    """
    get_template = tables.cache_per_worker(
        formatted_df.sparkSession, _ChatTemplate, read_tokenizer(tokenizer_file)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_type = pa.string()
        turn_type = pa.struct({"role": text_type, "text": text_type})
        column_types = {
            "turns": pa.list_(turn_type),
            "learned": pa.list_(text_type),
            "formatted": text_type,
        }
        for batch in batches:
            for row_slice in slice_by_size(
                batch["input_ids"].value_lengths().to_numpy(), _BATCH_TOKENS
            ):
                chunk = batch[row_slice]
                decoded_rows = [
                    get_template().read(np.asarray(ids.values), np.asarray(mask.values))
                    for ids, mask in zip(chunk["input_ids"], chunk["loss_mask"])
                ]
                columns = {name: chunk[name] for name in _KEY_COLUMNS}
                for name, data_type in column_types.items():
                    columns[name] = pa.array(
                        [row[name] for row in decoded_rows], data_type
                    )
                yield pa.record_batch(columns)

    turns_schema = "turns array<struct<role: string, text: string>>"
    return formatted_df.mapInArrow(
        decode_batches,
        f"{_KEY_SCHEMA}, {turns_schema}, learned array<string>, formatted string",
    )


def _assign_parts_by_rank(df: DataFrame, part_size: int) -> DataFrame:
    """Start a new ``part`` every ``part_size`` rows, without moving a conversation to one task."""
    # Duplicate rows are interchangeable, but without a tiebreaker they would all land in one range
    # partition. The tiebreaker is materialized so that a retried task sees the same values.
    with_tiebreaker_df = df.withColumn("copy", F.monotonically_increasing_id())
    with scratch_folder(df.sparkSession) as scratch_dir:
        sort_columns = "conv_id", "turn", "role", "text", "copy"
        ranked_df = tables.with_row_numbers(
            materialize(with_tiebreaker_df, scratch_dir), "rank", sort_columns
        )
    ranked_df = ranked_df.withColumn("key", F.struct("conv_id"))
    min_ranks_df = materialize(
        ranked_df.groupBy("key").agg(F.min("rank").alias("first"))
    )
    joined_df = tables.skew_safe_left_join(ranked_df, min_ranks_df, ["key"], ["rank"])
    part = F.floor((F.col("rank") - F.col("first")) / part_size)
    return joined_df.withColumn("part", part).select(df.columns)


def _escape_role(role: Column) -> Column:
    """Escape control tokens in a role, and also newlines, since the first one terminates it."""
    backslash_escaped = F.replace(role, F.lit("\\"), F.lit("\\\\"))
    return escape_control_tokens(
        F.replace(backslash_escaped, F.lit("\n"), F.lit("\\n"))
    )


def _unescape_role(role: str) -> str:
    return re.sub(
        r"\\(.)",
        lambda match: match[1].replace("n", "\n"),
        unescape_control_tokens(role),
    )


def _to_record_batch(rows: list[list[_Turn]]) -> pa.RecordBatch:
    turns = list(itertools.chain.from_iterable(rows))
    lengths = np.array([sum(len(turn.ids) for turn in row) for row in rows])
    key_arrays = [
        pa.array(values, pa.int64()) for values in zip(*(row[0].place for row in rows))
    ]
    ids = to_list_array(lengths, np.concatenate([turn.ids for turn in turns]))
    mask = to_list_array(lengths, np.concatenate([turn.mask for turn in turns]))
    return pa.record_batch(
        [*key_arrays, ids, mask], [*_KEY_COLUMNS, "input_ids", "loss_mask"]
    )
