"""All messages and authors in this module are synthetic test data."""

from collections import Counter

from castlake.llm import quotations
from tests.llm.samples import generate_text, with_conflicting_columns

MESSAGE_SCHEMA = "message_id long, sent_at long, role string, text string"


def collect_conversations(spark, rows):
    return quotations.build_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    ).collect()


def test_reconstructs_branching_thread_and_strips_quotes(spark):
    rows = [
        (
            50,
            1,
            "ana",
            "Where do we meet? I can bring the maps,\nif anyone wants them.",
        ),
        (
            40,
            2,
            "bo",
            "At the mill.\r\n\r\nOn Monday, Ana wrote:\r\n> WHERE do we meet?",
        ),
        (
            30,
            3,
            "cy",
            "> I can bring\n> the maps, if anyone\n> wants them.\n\nYes, please: 2 > 1.",
        ),
        (
            20,
            4,
            "ana",
            "> At the mill.\n>\n> > Where do we meet? I can bring the maps, if anyone wants them.\nFine.",
        ),
        (10, 5, "di", "> This message was lost.\n>> Yes, please: 2 > 1.\nMe too."),
        (60, 6, "ed", "> Nobody here wrote this.\nA new subject."),
    ]
    actual = sorted((*row[:5], row.text) for row in collect_conversations(spark, rows))
    assert actual == [
        (50, 0, 0, 50, None, rows[0][3]),
        (50, 1, 1, 40, 50, "At the mill."),
        (50, 2, 1, 30, 50, "Yes, please: 2 > 1."),
        (50, 3, 2, 20, 40, "Fine."),
        (50, 4, 2, 10, 30, "Me too."),
        (60, 0, 0, 60, None, "A new subject."),
    ]


def test_ambiguous_quote_resolves_to_latest_message_unless_longer_match_exists(spark):
    rows = [
        (n, n, "user", "> Hello there.\nHi." if n % 2 else "Hello there.")
        for n in range(400)
    ]
    question = "Hello there. My own long question."
    rows += [
        (500, -1, "user", f"{question} And more."),
        (501, 900, "user", f"> {question}"),
    ]
    parents = {
        row.message_id: row.reply_to for row in collect_conversations(spark, rows)
    }
    assert parents == {n: n - 1 if n % 2 else None for n in (*range(400), 500, 501)}


def test_long_reply_chain(spark):
    rows = [(-n, n, "user", f"> Step {n - 1}.\nStep {n}.") for n in range(70)]
    actual = sorted(
        (row.conversation_id, row.position, row.depth, row.text)
        for row in collect_conversations(spark, rows)
    )
    assert actual == [(0, n, n, f"Step {n}.") for n in range(70)]


def test_edge_case_messages(spark):
    long_text = generate_text(0, 50_000).strip()
    rows = [
        (1, None, None, "Undated."),
        (2, 5, "a", None),
        (3, 5, "a", ""),
        (4, 5, "a", "> Undated.\nTwice."),
        (4, 5, "a", "> Undated.\nTwice."),
        (None, 6, "a", "> Twice."),
        (6, 7, "a", "Echo.\n> Echo."),
        (7, 8, "a", long_text),
        (8, 8, "a", "> " + long_text.replace("\n", "\n> ")),
        (9, 9, "a", "> " * 20_000 + "Echo."),
    ]
    assert Counter(
        (row.message_id, row.reply_to, row.conversation_id, row.text)
        for row in collect_conversations(spark, rows)
    ) == {
        (1, None, 1, "Undated."): 1,
        (2, None, 2, ""): 1,
        (3, None, 3, ""): 1,
        (4, 1, 1, "Twice."): 2,
        (None, 4, 1, ""): 1,
        (6, None, 6, "Echo."): 1,
        (7, None, 7, long_text): 1,
        (8, 7, 7, ""): 1,
        (9, 6, 6, ""): 1,
    }


def test_empty_input(spark):
    assert collect_conversations(spark, []) == []
