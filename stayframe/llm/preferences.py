"""Format conversation pairs for preference training using only DataFrame operations.

The common prefix of a chosen and a rejected conversation is rendered once, as the prompt. The
remaining turns on each side form its completion, with a character-level loss mask. Concatenating
the prompt and a completion reproduces the rendered conversation exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.llm.columns import column, sanitise_text
from stayframe.operators.rows import join_null_safe
from stayframe.workspace import materialize_lookup_table

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, `after_role`, text, `closing` and `separator`.

    The loss mask covers the text and `closing` of turns whose role is in `trained_roles`.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of (`role`, `text`) structs as a single string."""
        suffix = F.lit(self.closing + self.separator)
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self._header(turn), turn["text"], suffix)
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for `render(turns)` as spans of code point offsets, end exclusive.

        Offsets are computed from turn lengths, so special tokens inside the text cannot shift them.
        """

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            end = start + F.length(turn["text"]) + len(self.closing)
            appended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(
                turn["role"].isin(*self.trained_roles), appended_spans
            ).otherwise(acc["spans"])
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        initial = F.expr(
            "cast(struct(0, array()) AS struct<length: int, spans: array<struct<start: int, end: int>>>)"
        )
        return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_row: int = 1000,
    id_col: str = "conv_id",
) -> DataFrame:
    """Build one training example per id from two DataFrames with columns `id_col`, `turn`, `role` and `text`.

    The result has the id, `part`, `prompt_turns`, `prompt`, the completions `chosen` and `rejected`,
    their `chosen_mask` and `rejected_mask`, and `usable`, which is true when both masks are non-empty.
    Turns are ordered by turn number and compared by role and text.

    A pair normally produces one row, with `part` 0. To bound task memory, a pair with more than
    `turns_per_row` rows on either side is split into one row per range of that many turn numbers; both
    sides must then use the same numbers for their shared turns. Concatenating the strings in `part`
    order gives the full example.

    Identical rows are deduplicated. Ties on turn number are broken by role and text, and null turn
    numbers sort first. Null text is treated as empty, a null role becomes the template's `unknown_role`,
    and null ids match each other. A side that is missing or has only prompt turns gets an empty completion.
    """

    def normalise_turns(turns: DataFrame, side: str) -> DataFrame:
        role = F.coalesce(F.col("role").cast("string"), F.lit(template.unknown_role))
        message = F.struct(
            role.alias("role"), sanitise_text(F.col("text")).alias("text")
        )
        turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(-(2**62)))
        return turns.select(column(id_col), F.lit(side), turn_number, message).toDF(
            "pair", "side", "turn", "message"
        )

    def collect_messages(side: str) -> Column:
        distinct_turns = F.collect_set(
            F.when(F.col("side") == side, F.struct("turn", "message"))
        )
        return F.sort_array(distinct_turns)["message"].alias(side)

    turns = normalise_turns(chosen, "chosen").unionByName(
        normalise_turns(rejected, "rejected")
    )
    oversized_pairs = materialize_lookup_table(
        turns.groupBy("pair", "side")
        .count()
        .filter(F.col("count") > turns_per_row)
        .select("pair")
        .distinct()
    )
    part_index = F.expr(f"(turn - pmod(turn, {turns_per_row})) div {turns_per_row}")
    divergence_points = materialize_lookup_table(
        join_null_safe(turns, oversized_pairs, ["pair"], "left_semi")
        .groupBy("pair", part_index.alias("part"))
        .agg(*map(collect_messages, _SIDES))
        .groupBy("pair")
        .agg(
            F.expr(
                "coalesce(min(part) FILTER (WHERE chosen != rejected), max(part)) AS fork"
            )
        )
    )

    # zip_with pads the shorter side with nulls, so the common prefix stops where that side ends.
    turn_matches = F.array_append(
        F.zip_with("chosen", "rejected", lambda left, right: left.eqNullSafe(right)),
        False,
    )
    prefix_length = (
        F.when(F.col("part") > F.col("fork"), 0)
        .otherwise(F.array_position(turn_matches, False) - 1)
        .cast("int")
    )
    completions = [
        F.slice(side, F.col("shared") + 1, F.size(side)).alias(side) for side in _SIDES
    ]
    return (
        join_null_safe(turns, divergence_points, ["pair"], "left")
        .groupBy(
            "pair",
            "fork",
            F.when(F.col("fork").isNull(), 0).otherwise(part_index).alias("part"),
        )
        .agg(*map(collect_messages, _SIDES))
        .withColumn("shared", prefix_length)
        .select(
            "pair",
            "part",
            "shared",
            F.slice("chosen", 1, F.col("shared")).alias("prompt"),
            *completions,
        )
        .select(
            F.col("pair").alias(id_col),
            "part",
            F.col("shared").alias("prompt_turns"),
            *[template.render(F.col(name)).alias(name) for name in ("prompt", *_SIDES)],
            *[template.mask(F.col(side)).alias(f"{side}_mask") for side in _SIDES],
        )
        .withColumn(
            "usable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
        )
    )
