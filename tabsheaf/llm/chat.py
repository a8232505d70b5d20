"""Chat formatting with role rotation: each conversation is rendered once per participant as the assistant.

In each example, that participant's turns become `assistant` messages and are the only ones included
in the loss. Every other participant becomes a named `user`, and system turns keep their role:

    <|im_start|>user name="ana"
    Lunch?<|im_end|>
    <|im_start|>assistant
    At noon.<|im_end|>
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabsheaf.llm.corpus import TEXT_JOIN_BROADCAST_BYTES, text_or_empty
from tabsheaf.llm.tokenizing import load_byte_bpe
from tabsheaf.llm.workers import prepare_workers
from tabsheaf.plans.joins import lookup_join
from tabsheaf.plans.numbering import with_sorted_prefix_sum
from tabsheaf.plans.scratch import materialize

START, END = "<|im_start|>", "<|im_end|>"

_EXAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "speaker": pa.string(),
        "n_turns": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
# Approximate markup overhead per turn, added to the size of its text.
_BYTES_PER_TURN = 64
_CHARACTERS_PER_BATCH = 2 << 20


@dataclass(frozen=True)
class ChatFormat:
    """Tokenization and splitting options for chat examples.

    `ranks_path` is a byte-level BPE rank file. The start and end tokens take the two ids after its
    first unused id.

    Turns whose role is `system_role` belong to no participant. Conversations are split at turn boundaries
    into parts of about `part_bytes`. Each later part repeats about `context_share` of that size from the
    preceding turns, and the same amount from the conversation's first system turns. Both amounts are
    rounded up to whole turns.
    """

    ranks_path: str
    system_role: str = "system"
    part_bytes: int = 256 << 10
    context_share: float = 0.125


def render_speaker_examples(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Render `(conv_id, turn, role, text)` once per participant, where `role` identifies the speaker.

    Returns one row per conversation, `part` and `speaker` in that part, with `n_turns`, the rendered
    `text` and its `input_ids`. `loss_spans` (code points, end exclusive) and `loss_mask` (per token)
    cover the speaker's own text and end tokens. Special tokens appearing literally in a turn are encoded
    as ordinary text. Parts are numbered from 0, with gaps after very long turns. Turns are never split
    or dropped.

    Each later part starts with context: earlier system turns and at least one immediately preceding
    turn. Context turns are excluded from the loss and from `n_turns`, and do not add a `speaker`.

    Turns are ordered by `turn` (nulls last), then by role and text hash. Duplicate rows are dropped.
    Null text is treated as empty, null roles as one unnamed participant, and null ids as one
    conversation. A part with only system turns produces one row with a null speaker and no loss.
    Other columns are ignored, and empty input produces no rows.
    """

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, n_characters = [], 0
        for batch in batches:
            for conv_id, part, dialogue in zip(
                batch["conv_id"].to_pylist(), batch["part"].to_pylist(), batch["turns"]
            ):
                for example in _render_part_examples(dialogue.as_py(), chat_format):
                    examples.append({"conv_id": conv_id, "part": part, **example})
                    n_characters += len(example["text"])
                    if n_characters >= _CHARACTERS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_SCHEMA)
                        examples, n_characters = [], 0
        if examples:
            yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_SCHEMA)

    prepare_workers(turns.sparkSession)
    sorted_turns = F.sort_array(F.collect_set(F.struct("place", "text", "is_context")))
    dialogue = F.transform(
        sorted_turns,
        lambda turn: turn.withField("role", turn.place.role).dropFields("place"),
    )
    parts = (
        _assign_parts(turns, chat_format)
        .groupBy("conv_id", "part")
        .agg(dialogue.alias("turns"))
    )
    return parts.mapInArrow(render_batches, from_arrow_schema(_EXAMPLE_SCHEMA))


def _assign_parts(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Return one row per turn and part that includes it, computing the assignments from turn sizes alone.

    Most turns appear only in part 0 and need no entry in the lookup table.
    """
    conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
    text = text_or_empty()
    sort_key = F.struct(
        conv_id,
        F.isnull("turn").alias("late"),
        "turn",
        "role",
        F.xxhash64(text).alias("text_hash"),
    )
    rows = turns.select(conv_id, sort_key.alias("place"), text.alias("text"))
    turn_bytes = (
        F.octet_length(F.concat_ws("", "place.role", "text")).cast("bigint")
        + _BYTES_PER_TURN
    )
    sizes = materialize(
        rows.select("conv_id", "place", turn_bytes.alias("weight")).distinct()
    )
    turn_offsets = with_sorted_prefix_sum(
        sizes, "before", weight="weight", group="conv_id", order=["place"]
    )
    placements = materialize(_compute_turn_placements(turn_offsets, chat_format))
    joined = lookup_join(
        rows,
        placements,
        ["place"],
        "left",
        spread_by=["place"],
        max_broadcast_bytes=TEXT_JOIN_BROADCAST_BYTES,
    )
    return joined.fillna({"part": 0, "is_context": False})


def _compute_turn_placements(
    turn_offsets: DataFrame, chat_format: ChatFormat
) -> DataFrame:
    """Return every `(place, part, is_context)` for the turns that can appear in a part after the first."""
    part_bytes = chat_format.part_bytes
    context_bytes = int(chat_format.context_share * chat_format.part_bytes)
    is_system = F.col("place.role") == chat_format.system_role
    candidates = materialize(
        turn_offsets.selectExpr(
            "struct(conv_id) as conversation",
            "place",
            "weight",
            f"before div {part_bytes} as own_part",
            f"(before + weight) div {part_bytes} as part_of_next",
            f"(before + weight + {context_bytes}) div {part_bytes} as last_part",
        ).where((F.col("last_part") > 0) | is_system)
    )
    context_part = F.explode(F.sequence("part_of_next", "last_part")).alias("part")
    recent_context = candidates.where("last_part > own_part").select(
        "place", "own_part", context_part
    )

    later_turns = candidates.where("own_part > 0").withColumn("part", F.col("own_part"))
    later_parts = later_turns.select("conversation", "part").distinct()
    system_turns = candidates.where(is_system).join(
        later_turns.select("conversation").distinct(), "conversation", "left_semi"
    )
    system_turns = with_sorted_prefix_sum(
        system_turns, "before", weight="weight", group="conversation", order=["place"]
    )
    system_prompts = system_turns.where(F.col("before") <= context_bytes).select(
        "conversation", "place", "own_part"
    )
    system_context = lookup_join(
        later_parts, system_prompts, ["conversation"], spread_by=["part"]
    ).drop("conversation")

    context_turns = recent_context.unionByName(system_context).where("part > own_part")
    with_own_part = context_turns.select(
        "place", "own_part", F.explode(F.array("own_part", "part")).alias("part")
    )
    placements = with_own_part.unionByName(
        later_turns.select("place", "own_part", "part")
    )
    return placements.selectExpr(
        "place", "part", "part > own_part as is_context"
    ).distinct()


def _render_part_examples(
    dialogue: list[dict], chat_format: ChatFormat
) -> Iterator[dict]:
    """Yield one example per speaker in a part. Each turn is tokenized once and reused across speakers."""
    non_context_roles = [turn["role"] for turn in dialogue if not turn["is_context"]]
    if not non_context_roles:
        # A very long turn spans this entire part, leaving only context turns and nothing new to render.
        return
    speakers = [
        role
        for role in dict.fromkeys(non_context_roles)
        if role != chat_format.system_role
    ]
    encoding = load_byte_bpe(chat_format.ranks_path)
    start_id = encoding.max_token_value + 2
    end_id = encoding.max_token_value + 3
    roles = dict.fromkeys(turn["role"] for turn in dialogue)
    encoded_turns = [
        np.array([*encoding.encode_ordinary(turn["text"]), end_id], np.int32)
        for turn in dialogue
    ]

    def build_header(label: str) -> tuple[str, np.ndarray, bool]:
        return (
            f"{START}{label}\n",
            np.array([start_id, *encoding.encode_ordinary(f"{label}\n")], np.int32),
            False,
        )

    headers_by_role = {
        role: build_header(_format_speaker_label(role, chat_format)) for role in roles
    }
    assistant_header = build_header("assistant")
    newline = ("\n", np.array(encoding.encode_ordinary("\n"), np.int32), False)
    for speaker in speakers or [None]:
        segments = []
        for turn, token_ids in zip(dialogue, encoded_turns):
            is_assistant = bool(speakers) and turn["role"] == speaker
            header = assistant_header if is_assistant else headers_by_role[turn["role"]]
            segments += [
                header,
                (
                    turn["text"] + END,
                    token_ids,
                    is_assistant and not turn["is_context"],
                ),
                newline,
            ]
        texts, ids, loss_flags = zip(*segments)
        ends = np.cumsum([len(text) for text in texts]).tolist()
        yield {
            "speaker": speaker,
            "n_turns": len(non_context_roles),
            "text": "".join(texts),
            "loss_spans": [
                (end - len(text), end)
                for text, end, has_loss in zip(texts, ends, loss_flags)
                if has_loss
            ],
            "input_ids": np.concatenate(ids),
            "loss_mask": np.repeat(loss_flags, [len(segment) for segment in ids]),
        }


def _format_speaker_label(role: str | None, chat_format: ChatFormat) -> str:
    """Return the header label for a non-assistant turn. Names are JSON-quoted to keep the header on one line."""
    if role == chat_format.system_role:
        return "system"
    return (
        "user" if role is None else f"user name={json.dumps(role, ensure_ascii=False)}"
    )
