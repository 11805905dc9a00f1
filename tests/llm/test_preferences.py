"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

import random
import re
from itertools import takewhile

from stayframe.llm.preferences import ChatTemplate, format_preferences
from stayframe.workspace import create_small_table
from tests.llm.corpus import TABLE_SCHEMAS, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan

TEMPLATE = ChatTemplate(opening="<", after_role=">", closing="</>", separator="\n")


def format_pairs(spark, chosen, rejected, **options):
    dfs = [
        with_conflicting_columns(
            create_small_table(spark, rows, TABLE_SCHEMAS["conversations"])
        )
        for rows in (chosen, rejected)
    ]
    return format_preferences(*dfs, TEMPLATE, **options)


def render_turns(turns):
    return "".join(f"<{role}>{text}</>\n" for role, text in turns)


def get_masked_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_pairs_match_brute_force_with_and_without_chunking(spark):
    rng = random.Random(11)

    def generate_turns(max_turns):
        roles = ["user", "assistant"]
        texts = ["é🙂", "", "</>\n<user>"]
        return [
            (rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    pairs = {
        conv_id: (prefix + generate_turns(6), prefix + generate_turns(6))
        for conv_id in range(80)
        if (prefix := generate_turns(8))
    }
    rows_by_side = [
        [
            (conv_id, turn, *message)
            for conv_id, pair in pairs.items()
            for turn, message in enumerate(pair[side])
        ]
        for side in (0, 1)
    ]
    rng.shuffle(rows_by_side[0])
    for turns_per_row in (1000, 3):
        rows = sorted(
            format_pairs(spark, *rows_by_side, turns_per_row=turns_per_row).collect()
        )
        assert (len(rows) == len(pairs)) == (turns_per_row == 1000)
        for conv_id, pair in pairs.items():
            chunks = [row for row in rows if row.conv_id == conv_id]
            prefix_length = len(
                list(
                    takewhile(
                        lambda turn_pair: turn_pair[0] == turn_pair[1],
                        zip(*pair, strict=False),
                    )
                )
            )
            assert sum(row.prompt_turns for row in chunks) == prefix_length
            assert "".join(row.prompt for row in chunks) == render_turns(
                pair[0][:prefix_length]
            )
            for side, turns in zip(("chosen", "rejected"), pair, strict=True):
                assert "".join(row[side] for row in chunks) == render_turns(
                    turns[prefix_length:]
                )
                expected_spans = [
                    f"{text}</>"
                    for role, text in turns[prefix_length:]
                    if role == "assistant"
                ]
                assert [
                    span for row in chunks for span in get_masked_spans(row, side)
                ] == expected_spans


def test_handles_nulls_duplicates_and_unpaired_conversations(spark):
    long_text = "word " * 50_000
    prompt_rows = [
        (None, None, None, None),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
    ]
    chosen = [
        *prompt_rows,
        (None, 6, "assistant", long_text),
        (2, 0, "user", "same"),
        (3, 0, "assistant", "alone"),
    ]
    rejected = [*prompt_rows[:3], (None, 9, "assistant", None), (2, 0, "user", "same")]
    result_df = format_pairs(spark, chosen, rejected)
    assert_same_rows(
        result_df.select("conv_id", "prompt", "chosen", "rejected", "usable"),
        [
            (
                None,
                "<unknown></>\n<user>a</>\n<user>b</>\n",
                f"<assistant>{long_text}</>\n",
                "<assistant></>\n",
                True,
            ),
            (2, "<user>same</>\n", "", "", False),
            (3, "", "<assistant>alone</>\n", "", False),
        ],
    )
    assert not re.search("Python|Arrow", physical_plan(result_df))


def test_handles_empty_input(spark):
    assert format_pairs(spark, [], []).isEmpty()
