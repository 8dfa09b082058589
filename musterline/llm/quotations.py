"""Reconstruct conversations from messages that quote one another, as in mailing lists and forums.

A line's quote level is its number of leading ``>`` markers. Quoted and unquoted text is split into
sentences, which are hashed ignoring case, punctuation and line breaks, so a quote still matches
after being trimmed or rewrapped. A message's parent is the earlier message that contributed most of
its outermost quoted text. The resulting reply trees are flattened into conversations that contain
only each author's unquoted text.
"""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.llm.arrays import slice_batches
from musterline.llm.frames import attach, never_null, stored, text_digest, sanitize_text
from musterline.llm.quote_sources import find_quote_sources
from musterline.llm.reply_trees import depth_first_order
from musterline.llm.shipping import ship_library
from musterline.operators.numbering import with_row_numbers

TURNS_PER_PART = 256
TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
_SENTENCE_END = re.compile(r"[.!?]\s|[。！？]|\n\s*\n")
_NON_WORD_CHARS = re.compile(r"[\W_]+")
_PASSAGE_TYPE = pa.struct(
    {"passage": pa.int64(), "level": pa.int32(), "size": pa.int64()}
)


def _hash_passages(lines: list[str]) -> Iterator[tuple[int, int]]:
    """Yield the hash and length of each normalized sentence in ``lines``."""
    for sentence in _SENTENCE_END.split("\n".join(lines)):
        if normalized := _NON_WORD_CHARS.sub(
            "", unicodedata.normalize("NFKC", sentence).casefold()
        ):
            yield xxhash.xxh3_64_intdigest(normalized.encode()) - (1 << 63), len(
                normalized
            )


def parse_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the unquoted text and each passage as (hash, quote level, size); level 0 is unquoted.

    Attribution lines that introduce a quote, such as "Kim wrote:", are excluded from both.
    """
    prefixed_lines = ((_QUOTE_MARKS.match(line)[0], line) for line in text.split("\n"))
    blocks = [
        (level, [line[len(prefix) :] for prefix, line in lines])
        for level, lines in itertools.groupby(
            prefixed_lines, lambda pair: pair[0].count(">")
        )
    ]
    for (level, lines), (next_level, _) in itertools.pairwise(blocks):
        while lines and not lines[-1].strip():
            lines.pop()
        if next_level > level and lines and _ATTRIBUTION.search(lines[-1]):
            lines.pop()
    unquoted_parts = (
        "\n".join(lines).strip("\r\n") for level, lines in blocks if level == 0
    )
    passages = {
        (key, level, size)
        for level, lines in blocks
        for key, size in _hash_passages(lines)
    }
    return "\n".join(part for part in unquoted_parts if part.strip()), list(passages)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        unquoted_texts, passages = zip(*map(parse_message, batch["text"].to_pylist()))
        parsed_batch = batch.drop_columns(["text"]).append_column(
            "text", pa.array(unquoted_texts, pa.string())
        )
        yield parsed_batch.append_column(
            "passages", pa.array(passages, pa.list_(_PASSAGE_TYPE))
        )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Return each message with a ``row`` id, its unquoted ``text`` and its ``passages``."""
    normalized_df = messages.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"),
        text_digest(sanitize_text()).alias("digest"),
        sanitize_text(),
    )
    schema = (
        "conv_id long, turn long, role string, digest binary, text string, "
        "passages array<struct<passage long, level int, size long>>"
    )
    return normalized_df.mapInArrow(_parse_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _assign_node_ids(parsed_df: DataFrame) -> DataFrame:
    """Assign consecutive ``node`` ids to messages, ordered by ``conv_id`` and ``turn``.

    Only one row per set of duplicates gets an id, which deduplicates without shuffling the text.
    """
    order_by = ["conv_id", F.col("turn").asc_nulls_last(), "role", "digest"]
    distinct_keys = (
        parsed_df.groupBy("conv_id", "turn", "role", "digest")
        .agg(F.min("row").alias("row"))
        .withColumn("all", F.lit(0))
    )
    return with_row_numbers(distinct_keys, "node", ["all"], order_by).select(
        "row", "node", "turn", never_null(F.col("conv_id")).alias("scope")
    )


def _find_quoted_parents(parsed_df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``quoted`` parent of each ``node`` whose quotes match a source message."""
    unquoted_df = parsed_df.selectExpr(
        "row", "filter(passages, it -> it.level = 0).passage AS passages"
    )
    quoted_df = parsed_df.selectExpr(
        "row", "filter(passages, it -> it.level > 0) AS passages"
    )
    quoted_passages = attach(quoted_df, nodes, ["row"]).select(
        "scope", "node", F.inline("passages")
    )
    source_passages = attach(unquoted_df, nodes, ["row"]).select(
        "scope", "node", F.explode("passages").alias("passage")
    )
    return find_quote_sources(quoted_passages, source_passages)


def link_quotations(messages: DataFrame, follow_on: bool = True) -> DataFrame:
    """Link each message (``conv_id``, ``turn``, ``role``, ``text``) to the one it replies to.

    ``conv_id`` identifies the list, forum or chat within which messages may quote one another, and
    ``turn`` is their chronological order. If the outermost quote matches no message, deeper levels
    are tried. A sentence found in several messages counts toward each with a lower weight, and ties
    go to the later message. A message with no matched quote is linked to the previous message, or
    starts a new thread if ``follow_on`` is false.

    Returns one row per message: the four input columns, with quotes removed from ``text``, an
    arbitrary ``thread_id``, the position (``place``) and ``depth`` in the thread, the parent's turn
    (``reply_to``), and whether the link came from a quote (``by_quote``). Positions are in
    depth-first order. Rows are deduplicated, a null ``conv_id`` is treated as a regular key, and
    null turns sort last. Messages with the same turn are ordered by role, then by text hash. Null
    text is treated as empty, other columns are ignored, and empty input returns no rows.
    """
    ship_library(messages.sparkSession)
    parsed_df = stored(_parse_messages(messages))
    nodes = stored(_assign_node_ids(parsed_df))
    previous_nodes = nodes.selectExpr("scope", "node + 1 AS node", "node AS previous")
    replies = stored(
        nodes.join(_find_quoted_parents(parsed_df, nodes), "node", "left")
        .join(previous_nodes.where(F.lit(follow_on)), ["scope", "node"], "left")
        .selectExpr(
            "row",
            "node",
            "ifnull(quoted, previous) AS parent",
            "quoted IS NOT NULL AS by_quote",
        )
    )
    threaded_df = (
        replies.join(depth_first_order(replies.select("node", "parent")), "node")
        .withColumn("answered", F.coalesce("parent", "node"))
        .transform(
            attach,
            nodes.selectExpr("node AS answered", "turn AS reply_to"),
            ["answered"],
        )
    )
    return attach(parsed_df, stored(threaded_df), ["row"]).select(
        "conv_id",
        "turn",
        "role",
        "text",
        F.col("root").alias("thread_id"),
        "place",
        "depth",
        F.when(F.col("parent").isNotNull(), F.col("reply_to")).alias("reply_to"),
        "by_quote",
    )


def format_conversations(
    linked_df: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    template: str = TURN_TEMPLATE,
) -> DataFrame:
    """Aggregate each ``link_quotations`` thread into ``messages`` in reply order and one ``text``.

    Threads longer than ``turns_per_part`` messages are split across rows, numbered by ``part``.
    ``template`` is formatted with each message's role (``unknown`` if null) and text. Messages with
    no unquoted text are included in ``messages`` but not rendered.
    """
    message = F.struct("place", "turn", "reply_to", "depth", "by_quote", "role", "text")
    non_empty_messages = F.filter("messages", lambda msg: msg["text"] != "")
    rendered_turns = F.transform(
        non_empty_messages,
        lambda msg: F.format_string(
            template, F.coalesce(msg["role"], F.lit("unknown")), msg["text"]
        ),
    )
    return (
        linked_df.groupBy(
            "conv_id", "thread_id", F.expr(f"place div {turns_per_part}").alias("part")
        )
        .agg(F.sort_array(F.collect_list(message)).alias("messages"))
        .withColumn("text", F.array_join(rendered_turns, ""))
    )
