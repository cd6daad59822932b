"""Format conversations as training windows that fit a token budget without splitting turns."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stationflow.llm import chat_template
from stationflow.llm.arrays import slice_by_text_size
from stationflow.llm.corpus import staged, sanitize_text
from stationflow.llm.encoding import Encoder
from stationflow.operators.joins import lookup_join
from stationflow.operators.partitions import assign_ordered_ids

# Values of the `use` column, in sort order: copied system turn, copied history, section's own turn.
_SYSTEM, _HISTORY, _OWN = range(3)

_ROWS_PER_BATCH = 128

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for splitting a conversation into windows.

    A window has at most `tokens` tokens. Before its new turns it repeats the system turn and up to
    `history_turns` of the most recent turns, capped at `history_tokens`. A new window always starts
    every `section_turns` turns, so that very long conversations can be processed in parallel.
    """

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    section_turns: int = 256

    def __post_init__(self) -> None:
        if self.tokens < 1 or self.history_tokens < 0:
            raise ValueError("the budget must be positive and its history not negative")
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("the history must be shorter than a section")


class _Turn(NamedTuple):
    conv_id: int
    section: int
    use: int
    role: str
    parts: tuple[str, str, str]
    ids: list[np.ndarray]


def format_chats(
    conversations: DataFrame,
    tokenizer: str,
    budget: WindowBudget = WindowBudget(),
    learn_end: bool = False,
) -> DataFrame:
    """Format rows (`conv_id`, `turn`, `role`, `text`) as training windows using `chat_template`.

    Every turn is new in exactly one window, and the loss mask covers assistant text only in that
    window; `learn_end` also includes its closing marker. The system turn is the first turn of a
    conversation, if it has the system role. Returns one row per window with:

    - `conv_id` and `first_turn`, the zero-based index of its first new turn;
    - `n_repeated`, the number of turns repeated as context;
    - `text`, and `loss_spans` as zero-based, end-exclusive character offsets;
    - `input_ids` and `loss_mask`; markers and bodies are encoded separately, so no token spans both;
    - `over_budget`, true if one new turn plus the system turn is too long. It is not truncated.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows count as separate turns. Rows with a null `conv_id` are
    dropped, other columns are ignored, and empty input returns no rows.
    """
    broadcast_encoder = conversations.sparkSession.sparkContext.broadcast(
        Encoder(tokenizer)
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bos_ids, _ = broadcast_encoder.value.encode(pa.array([chat_template.BEGIN]))
        sections = groupby(
            _encode_turns(batches, broadcast_encoder.value),
            attrgetter("conv_id", "section"),
        )
        rows = (
            _split_into_windows(list(turns), bos_ids, budget, learn_end)
            for _, turns in sections
        )
        return _to_record_batches(chain.from_iterable(rows), _WINDOW_SCHEMA)

    turns_df = conversations.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(make_valid_utf8("role"), lit("")).alias("role"),
        sanitize_text(),
    )
    return (
        _assign_sections(turns_df, budget)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "use", *turns_df.columns[1:])
        .mapInArrow(format_partition, from_arrow_schema(_WINDOW_SCHEMA))
    )


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Reconstruct conversations from their windows and hash them for comparison with the source.

    Returns one row per conversation with `n_turns`, `turns_sha256` over the newline-terminated role
    and text of each turn, `loss_chars` and `loss_sha256` of the unescaped text in the loss spans,
    `formatted_chars` and `n_windows`. Hashing is sequential, so each conversation streams through
    a single task.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_by_text_size(batches)
        )
        audits = (
            _audit_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        return _to_record_batches(audits, _AUDIT_SCHEMA)

    return (
        windows_df.select("conv_id", "first_turn", "n_repeated", "text", "loss_spans")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))
    )


def _assign_sections(turns_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a `section`, and copy into each section the context turns it may repeat.

    Most conversations fit in one section. Only the longer ones are ranked, by a distributed sort.
    """
    section_size = budget.section_turns
    long_convs_df = staged(
        turns_df.groupBy("conv_id").count().where(col("count") > section_size)
    )

    def with_section(df: DataFrame, section_expr: str, use: int) -> DataFrame:
        return df.selectExpr(
            *turns_df.columns, f"{section_expr} AS section", f"{use} AS use"
        )

    # The last sort key is only a tiebreaker, so that duplicate rows can span range partitions.
    long_turns_df = lookup_join(
        turns_df.withColumn("row", monotonically_increasing_id()),
        long_convs_df,
        ["conv_id"],
    )
    numbered_df = assign_ordered_ids(
        long_turns_df, [*turns_df.columns, "row"], 0, "number"
    )
    offsets_df = numbered_df.groupBy("conv_id").agg(F.min("number").alias("origin"))
    ranked_df = staged(
        lookup_join(numbered_df, offsets_df, ["conv_id"]).withColumns(
            {
                "rank": expr("number - origin"),
                "last": expr(f"(count - 1) div {section_size}"),
            }
        )
    )
    history_df = ranked_df.where(
        f"rank % {section_size} >= {section_size - budget.history_turns}"
    )
    system_df = ranked_df.where("rank = 0 AND role = 'system'")
    return (
        with_section(
            lookup_join(turns_df, long_convs_df, ["conv_id"], "left_anti"), "0L", _OWN
        )
        .union(with_section(ranked_df, f"rank div {section_size}", _OWN))
        .union(
            with_section(
                history_df.where(f"rank div {section_size} < last"),
                f"rank div {section_size} + 1",
                _HISTORY,
            )
        )
        .union(with_section(system_df, "explode(sequence(1L, last))", _SYSTEM))
    )


def _encode_turns(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[_Turn]:
    for batch in slice_by_text_size(batches):
        fields = [
            batch[name].to_pylist() for name in ("conv_id", "section", "use", "role")
        ]
        rendered = list(
            map(chat_template.render, fields[-1], batch["text"].to_pylist())
        )
        ids, offsets = encoder.encode(
            pa.array(chain.from_iterable(rendered), pa.string())
        )
        ids_by_part = np.split(ids, offsets[1:-1])
        yield from map(
            _Turn, *fields, rendered, zip(*(ids_by_part[i::3] for i in range(3)))
        )


def _split_into_windows(
    turns: list[_Turn], bos_ids: np.ndarray, budget: WindowBudget, learn_end: bool
) -> Iterator[dict]:
    """Greedily pack one section's turns into windows, using prefix sums of their token counts."""
    head = turns[0]
    n_system = int(head.use == _SYSTEM or (head.section == 0 and head.role == "system"))
    prefix_sums = list(
        accumulate((sum(map(len, turn.ids)) for turn in turns), initial=0)
    )
    start = section_start = sum(turn.use != _OWN for turn in turns)
    while start < len(turns):
        system_end = min(n_system, start)
        available_tokens = budget.tokens - len(bos_ids) - prefix_sums[system_end]
        history_budget = min(
            budget.history_tokens,
            available_tokens - (prefix_sums[start + 1] - prefix_sums[start]),
        )
        min_history_start = max(system_end, start - budget.history_turns)
        history_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, min_history_start, start
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        context_turns = turns[:system_end] + turns[history_start:start]
        window = _build_window(context_turns, turns[start:end], bos_ids, learn_end)
        yield window | {
            "conv_id": head.conv_id,
            "first_turn": head.section * budget.section_turns + start - section_start,
            "over_budget": len(window["input_ids"]) > budget.tokens,
        }
        start = end


def _build_window(
    context_turns: list[_Turn],
    new_turns: list[_Turn],
    bos_ids: np.ndarray,
    learn_end: bool,
) -> dict:
    parts = [chat_template.BEGIN]
    ids = [bos_ids]
    loss_flags = [False]
    loss_spans = []
    char_offset = len(chat_template.BEGIN)
    for i, turn in enumerate(context_turns + new_turns):
        is_target = i >= len(context_turns) and turn.role == "assistant"
        opening_len, body_len, closing_len = map(len, turn.parts)
        if is_target:
            start = char_offset + opening_len
            loss_spans.append(
                {"start": start, "end": start + body_len + closing_len * learn_end}
            )
        parts += turn.parts
        ids += turn.ids
        loss_flags += [False, is_target, is_target and learn_end]
        char_offset += opening_len + body_len + closing_len
    return {
        "n_repeated": len(context_turns),
        "text": "".join(parts),
        "loss_spans": loss_spans,
        "input_ids": np.concatenate(ids).astype(np.int32),
        "loss_mask": np.repeat(loss_flags, list(map(len, ids))),
    }


def _audit_conversation(conv_id: int, windows: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in islice(
            chat_template.parse(window["text"]), window["n_repeated"], None
        ):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            loss_text = chat_template.unescape(
                window["text"][span["start"] : span["end"]]
            )
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
