"""Render chosen and rejected conversations as examples for preference training.

The common prefix of both conversations is rendered once, as the prompt. The remaining turns of each
form its completion, with a loss mask over the assistant's responses. Only built-in Spark
expressions are used, and the text of a single-part conversation is shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import floor_divide
from reeltally.operators.joins import lookup_join, union_labelled
from reeltally.operators.ordered import add_row_number
from reeltally.sources.scratch import materialize, materialized

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1_000


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML.

    Each turn is ``before_role``, the role, ``after_role``, the text, ``end`` and ``separator``.
    The loss mask covers the text and ``end`` of turns whose role is ``learner``.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    learner: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered_turns = F.transform(
            turns,
            lambda t: F.concat(
                self._header(t), t["text"], F.lit(self.end + self.separator)
            ),
        )
        return F.array_join(rendered_turns, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as zero-based, half-open code point spans of the rendered text."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            end = start + F.length(turn["text"]) + len(self.end)
            updated_spans = F.array_append(
                acc["spans"], _named_struct(start=start, end=end)
            )
            spans = F.when(turn["role"] == self.learner, updated_spans).otherwise(
                acc["spans"]
            )
            return _named_struct(length=end + len(self.separator), spans=spans)

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        return F.aggregate(
            turns, _named_struct(length=F.lit(0), spans=empty_spans), accumulate_spans
        )["spans"]

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build preference pairs from two tables of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``; ``part``; the ``prompt`` and its ``n_prompt_turns``; the completions
    ``chosen`` and ``rejected``; and ``chosen_mask`` and ``rejected_mask`` (see ``ChatTemplate``).
    Each conversation normally yields one row, with part 0. Longer ones are split into rows of
    ``turns_per_part`` turns so that no task holds the whole conversation. Concatenate each
    column's parts in order to reassemble it.

    Turns are sorted by turn number (nulls last), then by role and text, and are compared on role
    and text only. Input rows are deduplicated. Null text is treated as empty and a null role as
    'unknown'. Texts are rendered verbatim. Identical conversations have empty completions. If a
    conversation is missing from one side, the prompt and that side's completion are empty. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    turn_struct = _named_struct(
        is_unnumbered=F.col("turn").isNull(),
        turn=F.col("turn").cast("long"),
        role=F.coalesce("role", F.lit("unknown")),
        text=F.coalesce("text", F.lit("")),
    ).alias("item")
    turns_by_side = {
        side: df.select("conv_id", turn_struct)
        for side, df in zip(SIDES, [chosen, rejected])
    }
    sorted_turns = [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("item")))).alias(
            side
        )
        for side in SIDES
    ]
    parts = (
        _assign_parts(union_labelled(turns_by_side, "side"), turns_per_part)
        .groupBy("conv_id", "part", "has_diverged")
        .agg(*sorted_turns)
    )
    matches = F.array_append(F.zip_with(*SIDES, _turns_equal), False)
    prefix_length = F.when(F.col("has_diverged"), 0).otherwise(
        F.array_position(matches, False) - 1
    )
    n_prompt = F.col("n_prompt_turns")
    completions = {side: F.slice(side, n_prompt + 1, F.size(side)) for side in SIDES}
    return parts.withColumn("n_prompt_turns", prefix_length.cast("int")).select(
        "conv_id",
        "part",
        template.render(F.slice("chosen", 1, n_prompt)).alias("prompt"),
        "n_prompt_turns",
        *[template.render(turns).alias(side) for side, turns in completions.items()],
        *[
            template.mask(turns).alias(f"{side}_mask")
            for side, turns in completions.items()
        ],
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``has_diverged`` (whether the two sides differ in an earlier part)."""
    turn_counts = turns.groupBy("conv_id", "side").count()
    long_conv_ids = materialize(
        turn_counts.filter(F.col("count") > turns_per_part).select("conv_id")
    )
    single_part_cols = {"part": F.lit(0), "has_diverged": F.lit(False)}
    if long_conv_ids.isEmpty():
        return turns.withColumns(single_part_cols)

    long_conv_turns = lookup_join(
        turns, long_conv_ids, "conv_id", "left_semi"
    ).distinct()
    with materialized(turns.sparkSession, long_conv_turns) as materialized_turns:
        numbered = materialize(
            add_row_number(materialized_turns, "place", ["conv_id", "side"], ["item"])
        )
    turns_with_part = numbered.withColumn(
        "part", floor_divide(F.col("place") - 1, turns_per_part).cast("int")
    )
    content = F.struct("item.role", "item.text")
    first_divergence = (
        turns_with_part.groupBy("conv_id", "part", "place")
        .agg(
            ((F.count("*") == 1) | (F.min(content) != F.max(content))).alias("differs")
        )
        .filter("differs")
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    has_diverged = (
        (F.col("part") > F.col("fork")).eqNullSafe(True).alias("has_diverged")
    )
    multi_part = lookup_join(turns_with_part, first_divergence, "conv_id").select(
        *turns.columns, "part", has_diverged
    )
    single_part = lookup_join(turns, long_conv_ids, "conv_id", "left_anti").withColumns(
        single_part_cols
    )
    return single_part.unionByName(multi_part)


def _turns_equal(one: Column, other: Column) -> Column:
    return one["role"].eqNullSafe(other["role"]) & one["text"].eqNullSafe(other["text"])


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
