r"""Format conversations as training text with a loss mask, and parse them back, in Spark SQL.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. To prevent special token injection, a backslash
is added between any ``<`` and ``|`` separated by zero or more backslashes. Roles are URL-encoded.
Both escapes are lossless and leave ordinary texts and roles unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from kerbline.llm.documents import TEXT
from kerbline.llm.expressions import excerpt, with_excerpts
from kerbline.llm.reply_trees import BUNDLE_KEY, select_best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_conversations(
    messages: DataFrame,
    branches: int | None = 1,
    trained_roles: Collection[str] = ("assistant",),
    replies: DataFrame | None = None,
) -> DataFrame:
    """Format one row per path chosen by ``select_best_paths`` from ``messages`` and ``replies``.

    Returns ``conv_id``, ``branch``, ``path_score``, the ``formatted`` text, and a ``loss_mask``
    with the ``start`` and ``end`` code point offsets of every text from ``trained_roles``. Null
    roles and texts are treated as empty.
    """
    path_columns = [*BUNDLE_KEY, "branch", "path_score"]
    encoded_role = url_encode(coalesce("role", lit("")))
    turns = select_best_paths(messages, branches, replies).select(
        *path_columns,
        "turn",
        concat(lit(TURN_START), encoded_role, lit("\n")).alias("header"),
        regexp_replace(expr(TEXT), r"<(\\*+)\|", r"<\\$1|").alias("body"),
        col("role").isin(list(trained_roles)).alias("trained"),
    )
    turn_length = length("header") + length("body") + len(TURN_END)
    turn_window = Window.partitionBy(*BUNDLE_KEY, "branch").orderBy("turn")
    with_offsets = turns.withColumn(
        "end", F.sum(turn_length).over(turn_window) - len(TURN_END)
    )
    formatted_turn = struct(
        "turn", concat("header", "body", lit(TURN_END)).alias("text")
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    conversations = with_offsets.groupBy(path_columns).agg(
        array_join(sort_array(collect_list(formatted_turn))["text"], "").alias(
            "formatted"
        ),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_mask"),
    )
    return conversations.drop("bundle")


def parse_turns(formatted: str = "formatted") -> Column:
    """Parse a column of formatted conversations into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        text = _unescape(substr(turn, length(header) + 2))
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_trained_texts(
    formatted: str = "formatted", loss_mask: str = "loss_mask"
) -> Column:
    """Return the unescaped texts covered by a conversation's loss mask."""
    span_texts = f"transform({loss_mask}, span -> {excerpt('span.start', 'span.end')})"
    return transform(expr(with_excerpts(formatted, span_texts)), _unescape)


def _unescape(body: Column) -> Column:
    return regexp_replace(body, r"<\\(\\*+)\|", "<$1|")
