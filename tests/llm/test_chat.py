"""Test chat example formatting against Python string concatenation. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.llm import chat
from orderlake.llm.datasets import CONVERSATIONS
from tests.llm.support import make_df, with_clashing_columns

TURNS = [
    *[
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi 🙂"),
        (1, 2, "assistant", "Hello"),
        (1, 9, "user", "Bye"),
    ],
    *[
        (2, 0, "user", "Anyone?"),
        (3, -5, "assistant", None),
        (3, None, "assistant", "last"),
        (3, 4, None, ""),
    ],
    *[
        (4, 0, "user", "b"),
        (4, 0, "user", "a"),
        (4, 1, "assistant", "twice"),
        (4, 1, "assistant", "twice"),
    ],
    *[(5, n, ("user", "assistant")[n % 2], f"line {n}\nmore") for n in range(40)],
    *[
        (6, 0, "assistant", "long " * 200_000),
        (None, 0, "assistant", "of no conversation"),
    ],
]


def expected_examples(keep_unanswered):
    conversations, examples = defaultdict(list), {}
    for conv_id, turn, role, text in TURNS[:-1]:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        formatted = ""
        for n, (*_, role, text) in enumerate(sorted(turns), 1):
            formatted += f"<|{role}|>\n{text}</s>\n"
            if role == "assistant" or (keep_unanswered and n == len(turns)):
                examples[conv_id, n, n == len(turns)] = [
                    formatted,
                    text if role == "assistant" else "",
                ]
    return examples


@pytest.mark.parametrize(
    ("keep_unanswered", "turns_per_part"), [(False, 256), (True, 256), (True, 3)]
)
def test_each_reply_yields_one_example_with_full_history(
    spark, keep_unanswered, turns_per_part
):
    turns_df = with_clashing_columns(make_df(spark, CONVERSATIONS.schema, TURNS))
    examples = defaultdict(lambda: ["", ""])
    for row in sorted(
        chat.expand_replies(
            turns_df, keep_unanswered, turns_per_part=turns_per_part
        ).collect()
    ):
        examples[row.conv_id, row.n_turns, row.is_whole][0] += row.text
        examples[row.conv_id, row.n_turns, row.is_whole][1] += row.text[
            row.loss_start : row.loss_end
        ]
    assert examples == expected_examples(keep_unanswered)


def test_loss_span_can_include_end_marker(spark):
    (row,) = chat.expand_replies(
        make_df(spark, CONVERSATIONS.schema, TURNS[:4]), train_end_marker=True
    ).collect()
    assert row.text[row.loss_start : row.loss_end] == "Hello</s>"


def test_control_strings_cannot_inject_turns(spark):
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        *"<|>\\\n$[",
        "/s>",
        "INST]",
        "<\\|",
        "[\\\\/INST]",
        "assistant",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(2000)]
    rows = [
        row
        for n, text in enumerate(texts)
        for row in ((n, 0, f"{text}|", text), (n, 1, "assistant", text))
    ]
    turns_df = make_df(spark, CONVERSATIONS.schema, rows)
    for (escaped,) in turns_df.select(chat.escape(F.col("text"))).collect():
        assert not any(control in escaped for control in chat.CONTROL_STRINGS)
    parsed_df = chat.expand_replies(turns_df).select(
        "conv_id", chat.parse_turns(F.col("text")), chat.extract_target_text()
    )
    expected = [
        (n, [(f"{text}|", text), ("assistant", text)], text)
        for n, text in enumerate(texts)
    ]
    assert sorted(map(tuple, parsed_df.collect())) == expected


def test_ordinary_text_is_not_escaped(spark):
    text = r"a < b | c, <b>[1]</b> \n &amp;"
    assert spark.range(1).select(chat.escape(F.lit(text))).first()[0] == text
