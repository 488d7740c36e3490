"""Tests for chat threading. All chat turns are synthetic."""

import re
import textwrap
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit

from jobsieve.llm import queries
from jobsieve.llm.chat_threads import format_chats, thread_messages
from jobsieve.llm.short_threads import MAX_MESSAGES
from tests.support import collect_rows, read_table_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"

parametrize_short_limit = pytest.mark.parametrize(
    "short_limit", [MAX_MESSAGES, 0], ids=["whole", "spread"]
)


def thread_rows(spark, rows: list[tuple], short_limit: int):
    return thread_messages(spark.createDataFrame(rows, SCHEMA), short_limit=short_limit)


@parametrize_short_limit
def test_replies_are_threaded_under_quoted_message(spark, short_limit):
    rows = [
        (
            1,
            0,
            "user",
            "How do I boil an egg? It keeps cracking on me.\nAlso tell me about toast",
        ),
        (
            1,
            1,
            "assistant",
            "On Monday, Ana wrote:\r\n> HOW do I\r\n>   boil an egg?\r\n\r\nUse cold water first.",
        ),
        (1, 2, "assistant", "> Also tell me about toast\nTwo minutes a side. 3 > 2"),
        (
            1,
            3,
            "user",
            ">> How do I boil an egg?\n> Use cold water first.\nThanks, that worked.",
        ),
        (
            1,
            4,
            "user",
            " > > Use cold water first.\n> A reply that was lost.\nShe wrote:\nnothing",
        ),
        (1, 5, "user", "> Words from the future.\n> ok\nNo source."),
        (1, 6, "user", "Words from the future.\nok"),
        (2, 0, "user", "> Use cold water first.\nAnother conversation."),
    ]
    threaded_df = thread_rows(spark, rows, short_limit).orderBy("conv_id", "position")
    actual_df = threaded_df.select(
        "turn", "position", "depth", "reply_to", "quote_level", "body"
    )
    assert list(map(tuple, actual_df.collect())) == [
        (0, 0, 0, None, None, rows[0][3]),
        (1, 1, 1, 0, 1, "Use cold water first."),
        (3, 2, 2, 1, 1, "Thanks, that worked."),
        (4, 3, 2, 1, 2, "She wrote:\nnothing"),
        (2, 4, 1, 0, 1, "Two minutes a side. 3 > 2"),
        (5, 5, 0, None, None, "No source."),
        (6, 6, 0, None, None, "Words from the future.\nok"),
        (0, 0, 0, None, None, "Another conversation."),
    ]
    [part] = collect_rows(
        format_chats(threaded_df, "[%s] %s\n", messages_per_part=2).where(
            "conv_id = 1 and part = 1"
        )
    )
    assert (part["turns"], part["replies_to"]) == ([3, 4], [1, 1])
    assert part["chat"] == "[user] Thanks, that worked.\n[user] She wrote:\nnothing\n"


@parametrize_short_limit
def test_short_and_repeated_quotes_resolve_to_correct_parent(spark, short_limit):
    # Each synthetic conversation is paired with the expected parent turn of each message.
    question = "Shall we skip the eggs?"
    long_text = "Thanks a lot for this. It worked very well."
    answer = "Yes, please go ahead."
    other_question = "Shall I drop the old table?"
    conversations = [
        (["Why not?", "> WHY  not?\nBecause."], [None, 0]),
        (["为什么？", "> 为什么？\n因为。"], [None, 0]),
        (["Hi. Why not?", "> Hi.\n>\n> Why not?\nBecause."], [None, 0]),
        (["Hi.\nWhy not?", "> Hi.\nHello.\n> Why not?\nBecause."], [None, 0]),
        (
            [
                question,
                f"Ana wrote:\n> {question}\nWhy?",
                f">> {question}\n> Why?\nBecause.",
            ],
            [None, 0, 1],
        ),
        (
            [
                question,
                f"Al wrote:\n> {question}\nNo",
                f"> Al wrote:\n>> {question}\n> No\nFine.",
            ],
            [None, 0, 1],
        ),
        (["Why not?", "When?", "> Why not?\nBecause.\n> When?\nNow."], [None, None, 0]),
        (
            [
                f"{long_text}\nBye.",
                f"{long_text}\nMore?",
                f"> {long_text}\n> More?\nYes.",
            ],
            [None, None, 1],
        ),
        (
            ["ok", f"{question}\nSay so.\nok", f"> {question}\nYes.\n> ok\nGood."],
            [None, None, 1],
        ),
        ([f"{question}\nok", "ok", "> ok\nGood."], [None, None, 1]),
        ([f"{question}\nok", "> ok\nGood.", f"{long_text}\nok"], [None, 0, None]),
        ([f"{question}\nok", f"{long_text}\nok", "> ok\nGood."], [None, None, None]),
        (["I am stuck on this. Why not?", "> Why not?\nBecause."], [None, 0]),
        (["ok", "> A message that was lost.\n> ok\nGood."], [None, 0]),
        (
            [
                question,
                answer,
                other_question,
                answer,
                f">> {other_question}\n> {answer}\nDone.",
            ],
            [None, None, None, None, 3],
        ),
        (
            [
                question,
                f"> {question}\n{answer}",
                other_question,
                f"> {other_question}\n{answer}",
                f">> {question}\n> {answer}\nDone.",
            ],
            [None, 0, None, 2, 1],
        ),
        (["> Why not?\nBecause.", "Why not?"], [None, None]),
        (["", ">\nNothing."], [None, None]),
    ]
    rows = [
        (n, turn, "user", text)
        for n, (texts, _) in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]
    actual = [[] for _ in conversations]
    for row in thread_rows(spark, rows, short_limit).orderBy("turn").collect():
        actual[row.conv_id].append(row.reply_to)
    assert actual == [expected_parents for _, expected_parents in conversations]


@parametrize_short_limit
def test_fenced_code_is_not_parsed_as_quote_and_unmatched_quotes_are_counted(
    spark, short_limit
):
    code = "Try it:\n```python\n>>> 1 + 1\n\n2\n```"
    quoted_code = "\n".join(f"> {line}".strip() for line in code.split("\n"))
    texts = [
        code,
        f"{quoted_code}\nIt works.",
        "~~~\n> out\n~~~\n> Lost.\n>\n> Lost too.\nHm.",
        "```a``` b\n> It works.",
    ]
    rows = [
        (1, turn, "user", text)
        for turn, text in enumerate([*texts, "```\n> never closed"])
    ]
    threaded_df = thread_rows(spark, rows, short_limit).orderBy("turn")
    assert [
        (row.body, row.reply_to, row.n_unmatched) for row in threaded_df.collect()
    ] == [
        (code, None, 0),
        ("It works.", 0, 0),
        ("~~~\n> out\n~~~\nHm.", None, 2),
        ("```a``` b", 1, 0),
        ("```\n> never closed", None, 0),
    ]


def reference_parents(thread: list[dict[int, list[str]]]) -> list[int | None]:
    """Return each message's parent turn by comparing its lines, keyed by quote level, with every earlier message."""

    def extract_passages(lines: list[str]) -> set[tuple[bool, str]]:
        lines = [line.lower() for line in lines]
        full_text = " ".join(lines)
        return {
            (True, full_text),
            *((False, part) for part in [*lines, *re.split(r"(?<=[.!?]) ", full_text)]),
        }

    def find_best_match(turn: int, level: int, preferred: set[int]) -> int | None:
        scores = Counter()
        for is_full_text, text in extract_passages(thread[turn][level]):
            matches = {
                other
                for other in range(turn)
                if (is_full_text, text) in extract_passages(thread[other][0])
            }
            if matches and (is_full_text or len(text) >= 10 or len(matches) == 1):
                scores[max(matches & preferred or matches)] += (
                    len(text) + 10**6 * is_full_text
                )
        return max(scores, key=lambda other: (scores[other], other), default=None)

    matched_levels = [
        sorted(n for n in message if n and find_best_match(turn, n, set()) is not None)
        for turn, message in enumerate(thread)
    ]
    initial_parents = [
        find_best_match(turn, levels[0], set()) if levels else None
        for turn, levels in enumerate(matched_levels)
    ]
    parents = list(initial_parents)
    for turn, levels in (
        (turn, levels) for turn, levels in enumerate(matched_levels) if levels[1:]
    ):
        ancestor = find_best_match(turn, levels[1], set())
        parents[turn] = find_best_match(
            turn,
            levels[0],
            {
                other
                for other, parent in enumerate(initial_parents)
                if parent == ancestor
            },
        )
    return parents


@parametrize_short_limit
def test_parents_match_reference_on_repeated_partial_and_rewrapped_quotes(
    spark, short_limit
):
    rng, rows, expected = Random(5), [], []
    sentences = [
        "Ok.",
        "Why not?",
        "Yes, please go ahead.",
        *(f"This is point number {n} of mine." for n in range(9)),
    ]
    for conv_id in range(40):
        bodies, parents, thread = [], [], []
        for turn in range(12):
            bodies.append(rng.sample(sentences, rng.choice([1, 1, 2, 3])))
            parents.append(rng.choice([None, *range(turn)]))
            levels, quoted_turn = {0: [" ".join(bodies[turn])]}, parents[turn]
            while quoted_turn is not None and len(levels) < 4:
                excerpt = " ".join(
                    bodies[quoted_turn][rng.randrange(len(bodies[quoted_turn])) :]
                )
                levels[len(levels)] = textwrap.wrap(
                    rng.choice([excerpt, excerpt.upper()]), rng.choice([20, 45, 200])
                )
                quoted_turn = parents[quoted_turn]
            thread.append(levels)
            text = "\n".join(
                "> " * level + line
                for level in reversed(levels)
                for line in levels[level]
            )
            rows.append((conv_id, turn, "user", text))
        expected += reference_parents(thread)
    threaded_df = thread_rows(spark, rows, short_limit).orderBy("conv_id", "turn")
    assert [row.reply_to for row in threaded_df.collect()] == expected


@pytest.mark.parametrize("n_turns", [MAX_MESSAGES, 120, 400])
def test_large_tree_is_ordered_depth_first(spark, as_if_large, n_turns):
    rng, replies = Random(0), defaultdict(list)
    parents = {
        turn: rng.choice([0, turn - 1, rng.randrange(turn)])
        for turn in range(1, n_turns)
    }
    for turn, parent in parents.items():
        replies[parent].append(turn)
    rows = [
        (7, turn, "user", f"> This is turn {parents.get(turn)}.\nThis is turn {turn}.")
        for turn in range(n_turns)
    ]
    expected, stack = [], [(0, 0)]
    while stack:
        expected.append(stack.pop())
        stack += [
            (reply, expected[-1][1] + 1) for reply in reversed(replies[expected[-1][0]])
        ]
    threaded_df = thread_messages(spark.createDataFrame(rows, SCHEMA)).orderBy(
        "position"
    )
    assert [(row.turn, row.depth) for row in threaded_df.collect()] == expected


@parametrize_short_limit
def test_handles_null_duplicate_and_oversized_rows(spark, short_limit):
    long_text = "\n".join(f"Line number {number} of many." for number in range(30_000))
    rows = [
        (None, None, None, None),
        (None, 0, "user", ""),
        (1, 0, "user", long_text),
        (1, 0, "user", long_text),
    ]
    rows += [
        (1, 0, "assistant", ">" * 20_000),
        (1, 1, "user", "> Line number 29999 of many."),
    ]
    messages_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"message": lit("mine"), "body": lit(0)}
    )
    threaded_df = thread_messages(messages_df, short_limit=short_limit)
    chats = {
        row["conv_id"]: row for row in collect_rows(format_chats(threaded_df, "%s:%s;"))
    }
    assert (chats[None]["turns"], chats[None]["chat"]) == ([0, None], "user:;unknown:;")
    assert (chats[1]["replies_to"], chats[1]["chat"]) == (
        [None, None, 0],
        f"assistant:;user:{long_text};user:;",
    )


def test_threads_reply_chains_above_and_below_short_limit_in_one_table(spark):
    turns = [
        (length, turn)
        for length in (1, MAX_MESSAGES, MAX_MESSAGES + 1)
        for turn in range(length)
    ]
    rows = [
        (length, turn, "user", f"> This is turn {turn - 1}.\nThis is turn {turn}.")
        for length, turn in turns
    ]
    actual_df = thread_rows(spark, rows, MAX_MESSAGES).select(
        "conv_id", "turn", "position", "depth", "reply_to"
    )
    expected = [
        (length, turn, turn, turn, turn - 1 if turn else None) for length, turn in turns
    ]
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_rejects_short_limit_above_bitmask_width(spark):
    with pytest.raises(ValueError, match="short_limit"):
        thread_rows(spark, [], MAX_MESSAGES + 1)


def test_empty_input_returns_no_rows(spark):
    assert (
        format_chats(thread_messages(spark.createDataFrame([], SCHEMA))).collect() == []
    )


def test_conversations_without_quotes_preserve_turn_order(spark, sample_dir):
    expected = defaultdict(str)
    for row in sorted(
        read_table_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        expected[
            row["conv_id"]
        ] += f"<|im_start|>{row['role']}\n{row['text'].strip()}<|im_end|>\n"
    assert {
        row.conv_id: row.chat
        for row in queries.formatted_chats(spark, sample_dir).collect()
    } == expected
