"""Format conversations and build loss masks for supervised fine-tuning."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hireloom.llm.corpus import SPAN_TYPE
from hireloom.llm.template import ChatTemplate, compile_template, unescape
from hireloom.operators.joins import lookup
from hireloom.operators.ordering import add_row_numbers
from hireloom.operators.sizing import broadcast_if_small

CHATML_SPECIAL_TOKENS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
CHATML_TEMPLATE = r"""
{%- for message in messages -%}
    {{ '<|im_start|>' + message.role + '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ '<|im_end|>' + '\n' }}
{%- endfor -%}
{% if add_generation_prompt %}{{ '<|im_start|>assistant\n' }}{% endif -%}
"""

_CHATML_TURN_PATTERN = re.compile(
    r"<\|im_start\|>((?:\\.|[^\\\n])*+)\n(.*?)<\|im_end\|>\n", re.DOTALL
)
_BATCH_ROWS = 256
_FORMATTED_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int64()),
        ("is_whole", pa.bool_()),
        ("text", pa.string()),
        ("loss_spans", pa.list_(SPAN_TYPE)),
    ]
)
_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def build_chatml_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Compile the ChatML template, with the loss mask covering assistant messages."""
    return compile_template(
        CHATML_TEMPLATE,
        CHATML_SPECIAL_TOKENS,
        add_generation_prompt=add_generation_prompt,
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate | None = None, part_turns: int = 1024
) -> DataFrame:
    """Render rows of integer ``conv_id``, ``turn``, ``role`` and ``text``, by default as ChatML.

    The result has ``conv_id``, ``part``, ``is_whole``, ``text`` and ``loss_spans`` (code point
    offsets into ``text``, end-exclusive). Each conversation produces one row, unless it has more
    than ``part_turns`` turns. Longer conversations are split into parts of up to that many turns,
    numbered from 0, whose texts concatenate to the full conversation. This keeps a task from ever
    holding an unbounded conversation in memory.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept. A
    null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input returns an empty result.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    message = struct(
        isnull("turn").alias("unplaced"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    messages_df = turns_df.select(col("conv_id").cast("long"), message.alias("message"))
    sorted_messages = sort_array(collect_list("message")).alias("messages")

    def group_by_conversation(df: DataFrame) -> DataFrame:
        grouped_df = df.groupBy("conv_id").agg(sorted_messages)
        return grouped_df.selectExpr("*", "0L AS part", "0L AS before", "0L AS after")

    def group_by_part(df: DataFrame) -> DataFrame:
        part = expr(f"(row_number - 1) div {part_turns} AS part")
        turns_before = (F.min("row_number") - 1).alias("before")
        turns_after = F.min(col("group_rows") - col("row_number")).alias("after")
        numbered_df = add_row_numbers(df, ["conv_id"], ["message"])
        return numbered_df.groupBy("conv_id", part).agg(
            sorted_messages, turns_before, turns_after
        )

    def render_parts(parts_df: DataFrame, is_whole: bool) -> DataFrame:
        render = partial(_render_batches, template or build_chatml_template())
        rendered_df = parts_df.mapInArrow(render, from_arrow_schema(_FORMATTED_SCHEMA))
        # Using a literal lets Spark prune the other union branch when filtering on is_whole.
        return rendered_df.withColumn("is_whole", lit(is_whole))

    oversized_ids_df = (
        messages_df.groupBy("conv_id")
        .count()
        .where(col("count") > part_turns)
        .select("conv_id")
    )
    if oversized_ids_df.isEmpty():
        return render_parts(group_by_conversation(messages_df), True)
    join_oversized = partial(
        lookup,
        messages_df,
        broadcast_if_small(oversized_ids_df),
        ["conv_id"],
        match_nulls=True,
    )
    whole_df = render_parts(group_by_conversation(join_oversized("left_anti")), True)
    return whole_df.unionByName(
        render_parts(group_by_part(join_oversized("left_semi")), False)
    )


def parse_chatml(text: str) -> list[tuple[str, str]]:
    """Parse text rendered by :func:`build_chatml_template` into one (role, content) pair per turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _CHATML_TURN_PATTERN.findall(text)
    ]


def audit_chatml(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums to verify their turns and loss masks.

    Each ``conv_id`` gets ``n_turns``, ``turns_sha256`` (over role, newline, content, newline for
    each turn), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans) and
    ``formatted_chars``. Hashing is order-dependent, so the parts of a split conversation are
    streamed through a single task in small batches. Unsplit conversations are not shuffled.
    """
    parts_df = formatted_df.where("NOT is_whole").repartition("conv_id")
    ordered_df = formatted_df.where("is_whole").unionByName(
        parts_df.sortWithinPartitions("conv_id", "part")
    )
    return ordered_df.mapInArrow(_audit_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(offset, _BATCH_ROWS).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in batched(rows, _BATCH_ROWS)
    )


def _render_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def render_row(row: dict) -> dict:
        turns = [(message["role"], message["text"]) for message in row["messages"]]
        text, spans = template.render(turns, row["before"], row["after"])
        return {
            "conv_id": row["conv_id"],
            "part": row["part"],
            "text": text,
            "loss_spans": spans,
        }

    return _to_record_batches(map(render_row, _rows(batches)), _FORMATTED_SCHEMA)


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            text = part["text"]
            turns = parse_chatml(text)
            loss_text = "".join(
                unescape(text[s["start"] : s["end"]]) for s in part["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(_DIGEST_SCHEMA.names, values))

    conversations = groupby(_rows(batches), itemgetter("conv_id"))
    return _to_record_batches(
        (compute_digest(*conversation) for conversation in conversations),
        _DIGEST_SCHEMA,
    )
