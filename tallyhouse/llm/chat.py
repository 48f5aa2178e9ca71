"""Format conversations for training and parse them back, using only built-in Spark functions.

A turn is rendered as ``<|role|>``, a newline, its text, and ``</s>``. Within a role or text, the first character
of every control string is escaped as a numeric character reference. This prevents content from terminating or
injecting a turn, and is always reversible.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.chat_layouts import LAYOUTS, Layout, with_turns
from tallyhouse.llm.corpus import evaluate_once

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>"
TRAINED_ROLE = "assistant"
# "&#" must be escaped first so that existing character references survive a round trip. The last three are not part
# of this chat template, but common tokenizers would treat them as special tokens.
CONTROL_STRINGS = ("&#", "<|", "|>", "</s>", "<s>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    for control in CONTROL_STRINGS:
        text = F.replace(
            text, F.lit(control), F.lit(f"&#{ord(control[0])};{control[1:]}")
        )
    return text


def unescape(text: Column) -> Column:
    for character in reversed(dict.fromkeys(control[0] for control in CONTROL_STRINGS)):
        text = F.replace(text, F.lit(f"&#{ord(character)};"), F.lit(character))
    return text


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode records into one row per ``turn``, with ``conv_id``, ``position``, ``layout`` and ``place``.

    ``place`` is the turn's index within its record. A record without turns produces one row with a null turn. No
    aggregation is performed, so this can be combined with ``render_turn`` for conversations too long for one string.
    """
    turns_df = with_turns(records.select("conv_id", "position", "record"), layouts)
    return turns_df.select(
        "conv_id",
        "position",
        "layout",
        F.posexplode_outer("turns").alias("place", "turn"),
    )


def render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(ROLE_START),
        escape(turn["role"]),
        F.lit(ROLE_END),
        escape(turn["text"]),
        F.lit(TURN_END),
    )


def format_conversations(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the formatted ``text``, ``loss_spans`` and ``n_unmapped`` (records matching no layout) per ``conv_id``.

    ``records`` must have ``conv_id``, ``position`` and ``record``, a JSON document with one or more turns. Turns are
    ordered by position (nulls last), index within the record, role and text. Duplicate rows produce duplicate
    turns, rows with a null ``conv_id`` form one conversation, and other columns are ignored.

    Each loss span covers the text of one assistant turn, using zero-based offsets: ``start`` and ``length`` in code
    points, and ``byte_start`` and ``byte_length`` in UTF-8 bytes.
    """
    sort_keys = (F.asc_nulls_last("position"), "place", "turn")
    cumulative_window = (
        Window.partitionBy("conv_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def build_span_fields(
        length_fn: Callable[[str], Column], prefix: str
    ) -> list[Column]:
        start = (
            F.sum(length_fn("piece")).over(cumulative_window)
            - length_fn("body")
            - len(TURN_END)
        )
        return [
            start.cast("int").alias(f"{prefix}start"),
            length_fn("body").alias(f"{prefix}length"),
        ]

    spans_df = (
        normalize_turns(records, layouts)
        .repartition("conv_id")
        .withColumns(
            {"piece": render_turn(F.col("turn")), "body": escape(F.col("turn.text"))}
        )
        .withColumn(
            "span",
            F.struct(
                *build_span_fields(F.length, ""),
                *build_span_fields(F.octet_length, "byte_"),
            ),
        )
    )
    rendered_turns = F.collect_list(F.struct("span.start", "piece"))
    return spans_df.groupBy("conv_id").agg(
        F.concat_ws("", F.sort_array(rendered_turns)["piece"]).alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("turn.role") == TRAINED_ROLE, F.col("span")))
        ).alias("loss_spans"),
        F.count_if(F.col("layout").isNull()).alias("n_unmapped"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of structs with ``role`` and ``text``."""

    def parse_turn(rendered_turn: Column) -> Column:
        parts = F.split(
            F.substr(rendered_turn, F.lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2
        )
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and checksums of each conversation's parsed turns and loss-span text for source reconciliation."""

    def extract_loss_text(text_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                F.substring(
                    text_bytes, span["byte_start"] + 1, span["byte_length"]
                ).cast("string")
            )

        return F.concat_ws("", F.transform("loss_spans", extract_span))

    text = F.col("text")
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns(text),
            "trained": evaluate_once(text.cast("binary"), extract_loss_text),
        }
    )
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
    )
