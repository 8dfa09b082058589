"""Tests for reconstructing threads from quotes, using hand-computed cases. All messages are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from musterline.llm import frames, quote_sources
from musterline.llm.quotations import (
    format_conversations,
    link_quotations,
    parse_message,
)
from musterline.llm.reply_trees import depth_first_order
from tests.llm.support import LONG_TEXT, make_df
from tests.support import to_sorted_rows

MESSAGE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def test_parses_quote_levels_and_matches_quotes_regardless_of_line_wrapping():
    unquoted_text, passages = parse_message(
        "On Monday, Kim wrote:\n> > Deep.\n>Tea is\n> READY!\n\nGood."
    )
    assert unquoted_text == "Good."
    [(sentence_key, _, _)] = parse_message("Tea is ready.")[1]
    assert sorted((level, size) for _, level, size in passages) == [
        (0, 4),
        (1, 10),
        (2, 4),
    ]
    assert (sentence_key, 1, 10) in passages
    unquoted_text, _ = parse_message("Options:\n> one\nmine\n\n> two\n  also mine")
    assert unquoted_text == "Options:\nmine\n  also mine"


def test_replies_are_threaded_under_quoted_messages(spark, at_scale):
    texts = [
        "Shall we paint the shed? It looks grey.",
        "Who has the ladder?",
        "Ann wrote:\n> shall we paint\n> the shed\nYes, in blue.",
        "> Who has the ladder?\nI do.",
        "> It looks grey.\nGrey is fine.",
        "> > Shall we paint the shed? It looks grey.\n> Yes, in blue.\nToo dark.",
        "> > Who has the ladder?\n> A message that was lost.\nFound it.",
        "> Written later.\nToo early.",
        "Written later.",
        "> I do.",
    ]
    rows = [(1, turn, f"user{turn}", text) for turn, text in enumerate(texts)]
    rows.append((2, 20, "guest", "> Who has the ladder?\nAnother list."))
    linked_df = link_quotations(make_df(spark, rows, MESSAGE_SCHEMA), follow_on=False)
    threads = (
        format_conversations(linked_df, template="%s: %s\n")
        .orderBy("thread_id")
        .collect()
    )
    assert [
        [(msg.turn, msg.reply_to, msg.depth) for msg in thread.messages]
        for thread in threads
    ] == [
        [(0, None, 0), (2, 0, 1), (5, 2, 2), (4, 0, 1)],
        [(1, None, 0), (3, 1, 1), (9, 3, 2), (6, 1, 1)],
        [(7, None, 0)],
        [(8, None, 0)],
        [(20, None, 0)],
    ]
    assert (
        threads[1].text
        == "user1: Who has the ladder?\nuser3: I do.\nuser6: Found it.\n"
    )


def find_quoted_turns(spark, *conversations):
    """Map each (conv_id, turn) linked by a quote to the turn it quotes."""
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    linked_df = link_quotations(
        make_df(spark, rows, MESSAGE_SCHEMA), follow_on=False
    ).where("by_quote")
    return {(row.conv_id, row.turn): row.reply_to for row in linked_df.collect()}


def test_quoted_sentence_counts_for_every_message_containing_it(spark):
    # All turns are synthetic.
    template = "Dear team, the release is delayed because the tests fail. See you %s."
    revised = [
        template % "Monday",
        "Monday is a holiday.",
        template % "Friday",
        "> " + template % "Friday",
    ]
    overlapping = [
        "Thanks.",
        "It still fails.",
        "Thanks. It still fails.",
        "It still fails.",
    ]
    overlapping += ["> Thanks. It still fails.", "Thanks. It still fails."]
    repeated = [
        "Any news?",
        "> Any news?",
        "Any news?",
        "> Any news?\nAny news?",
        "Any news?",
    ]
    assert find_quoted_turns(spark, revised, overlapping, repeated) == {
        (0, 3): 2,
        (1, 4): 2,
        (2, 1): 0,
        (2, 3): 2,
    }


def test_quote_links_match_brute_force(spark, at_scale, monkeypatch):
    monkeypatch.setattr(quote_sources, "NODES_PER_BLOCK", 7)
    rng = random.Random(8)

    # Generate synthetic turns from a small sentence pool to force overlaps and ties.
    def generate_message(pool_size):
        def generate_line(quote_prefix, max_sentences):
            sentence_ids = rng.sample(
                range(pool_size), rng.randint(0, min(max_sentences, pool_size))
            )
            return quote_prefix + " ".join(
                f"{'la' * (i % 3)} {i:03}." for i in sentence_ids
            )

        return "\n".join(
            [generate_line("> > ", 2), generate_line("> ", 9), generate_line("", 4)]
        )

    conversations = [
        [generate_message(pool_size) for _ in range(80)]
        for pool_size in (2, 5, 15, 60, 400)
    ]
    expected = {}
    for conv_id, texts in enumerate(conversations):
        passages_by_turn = [parse_message(text)[1] for text in texts]
        unquoted_keys = [
            {key for key, level, _ in passages if level == 0}
            for passages in passages_by_turn
        ]
        source_counts = Counter(key for keys in unquoted_keys for key in keys)
        for turn, passages in enumerate(passages_by_turn):
            scores = Counter()
            for key, level, size in passages:
                for source_turn in (
                    i for i in range(turn) if level and key in unquoted_keys[i]
                ):
                    scores[level, source_turn] += 1024 * size // source_counts[key]
            if candidates := [
                (-level, score, i) for (level, i), score in scores.items()
            ]:
                expected[conv_id, turn] = max(candidates)[2]
    assert find_quoted_turns(spark, *conversations) == expected


def test_frequent_sentence_is_matched_without_row_explosion(spark, monkeypatch):
    row_counts = []

    def store_and_record_count(df):
        row_counts.append((stored_df := frames.stored(df)).count())
        return stored_df

    monkeypatch.setattr(quote_sources, "stored", store_and_record_count)
    # All turns are synthetic.
    texts, expected = [], {}
    for turn in range(0, 5500, 5):
        texts += [
            f"K. Build {turn}.",
            f"Build {turn}.",
            f"> K. Build {turn}.",
            "K.",
            "> K.",
        ]
        expected |= {(0, turn + 2): turn, (0, turn + 4): turn + 3}
    assert find_quoted_turns(spark, texts) == expected
    assert max(row_counts) < 2 * len(texts)


def test_links_edge_case_rows_sequentially_and_splits_long_threads(spark):
    rows = [(None, 2, None, None), (None, None, "b", ""), (None, 1, "a", LONG_TEXT)]
    rows += [(None, 2, "a", "tie"), (None, 2, "a", "tie"), (0, 9, None, "%s")]
    linked_df = link_quotations(make_df(spark, rows, MESSAGE_SCHEMA))
    assert to_sorted_rows(
        linked_df, "conv_id", "place", "turn", "reply_to", "by_quote", "text"
    ) == [
        (None, 0, 1, None, False, LONG_TEXT),
        (None, 1, 2, 1, False, ""),
        (None, 2, 2, 2, False, "tie"),
        (None, 3, None, 2, False, ""),
        (0, 0, 9, None, False, "%s"),
    ]
    parts = to_sorted_rows(
        format_conversations(linked_df, turns_per_part=2), "conv_id", "part", "text"
    )
    assert parts[1:] == [
        (None, 1, "<|a|>\ntie<|end|>\n"),
        (0, 0, "<|unknown|>\n%s<|end|>\n"),
    ]


@pytest.mark.parametrize("nodes_per_block", [7, 1000])
def test_order_matches_recursive_dfs_for_deep_wide_and_random_trees(
    spark, nodes_per_block
):
    rng = random.Random(6)
    parents = [None, *range(40), *[5] * 40]
    for node in range(len(parents), 200):
        parents.append(None if node % 50 == 0 else rng.randrange(node))

    def walk(node, depth):
        yield node, depth
        for child in (i for i, parent in enumerate(parents) if parent == node):
            yield from walk(child, depth + 1)

    roots = [node for node, parent in enumerate(parents) if parent is None]
    expected = [
        (n, root, position, depth)
        for root in roots
        for position, (n, depth) in enumerate(walk(root, 0))
    ]
    replies_df = spark.createDataFrame(
        pa.table({"node": range(200), "parent": parents})
    )
    assert to_sorted_rows(depth_first_order(replies_df, nodes_per_block)) == sorted(
        expected
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(
        link_quotations(make_df(spark, [], MESSAGE_SCHEMA))
    ).isEmpty()
