"""Formatting of chosen/rejected conversation pairs as prompts and completions with loss masks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    least,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from starloom.llm.columns import evaluate_once, text_or_empty
from starloom.operators.lookup import Lookup, attach

SIDES = ("chosen", "rejected")

_REPLACEMENT_CHAR = "\ufffd"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``start + role + after_role + text + end + separator``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def _harmless(self, content: Column) -> Column:
        """Replace template markers in ``content`` so that it cannot inject another turn."""
        for marker in filter(None, (self.start, self.end)):
            content = replace(content, lit(marker), lit(_REPLACEMENT_CHAR))
        return content

    def _head(self, turn: Column) -> Column:
        return concat(
            lit(self.start), self._harmless(turn["role"]), lit(self.after_role)
        )

    def _body(self, turn: Column) -> Column:
        return concat(self._harmless(turn["text"]), lit(self.end))

    def render(self, turns: Column) -> Column:
        """Render an array of ``role, text`` structs as a single string."""
        rendered = transform(
            turns,
            lambda turn: concat(
                self._head(turn), self._body(turn), lit(self.separator)
            ),
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as spans of the rendered text: each ``trained_role`` turn's text and end marker."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["at"] + length(self._head(turn))
            end = start + length(self._body(turn))
            extended_spans = concat(
                acc["spans"], array(struct(start.alias("start"), end.alias("end")))
            )
            spans = when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return struct((end + len(self.separator)).alias("at"), spans.alias("spans"))

        initial_state = struct(
            lit(0).alias("at"),
            array().cast("array<struct<start int, end int>>").alias("spans"),
        )
        return aggregate(turns, initial_state, accumulate_spans)["spans"]


def _pair_turns(turns: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys``, collect each side's turns in order, and compute the length of their common prefix."""

    def collect_sorted_turns(side: str) -> Column:
        side_turns = collect_set(
            when(col("side") == side, struct("turn", "role", "text"))
        )
        return transform(
            sort_array(side_turns), lambda turn: turn.dropFields("turn")
        ).alias(side)

    turn_matches = array_append(
        zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    n_common = (array_position(turn_matches, False) - 1).cast("int")
    return (
        turns.groupBy(*keys)
        .agg(*map(collect_sorted_turns, SIDES))
        .withColumn("n_common", evaluate_once(n_common))
    )


def _find_divergence_points(turns: DataFrame) -> Lookup:
    """Find the first part in which the chosen and rejected turns differ, for each multi-part conversation."""
    multipart_ids = Lookup.of_keys(turns.filter(col("part") > 0), "conv_id")
    parts = _pair_turns(
        attach(turns, multipart_ids, how="left_semi", null_safe=True), "conv_id", "part"
    )
    divergent_parts = parts.filter(col("n_common") < greatest(*map(size, SIDES)))
    return Lookup.computed(
        divergent_parts.groupBy("conv_id").agg(F.min("part").alias("fork")), "conv_id"
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build one training example per conversation from two tables of ``conv_id, turn, role, text``.

    ``turn`` is zero-based. The longest common prefix of turns, compared by role and text, is rendered once as
    ``prompt``, with its length in ``n_prompt_turns``. The remaining turns are rendered as ``chosen`` and
    ``rejected``. ``chosen_mask`` and ``rejected_mask`` list their loss spans, in code points with exclusive
    ends. ``usable`` is true when both masks are non-empty, so it is false if the sides are identical or one is missing.

    To avoid collecting a very long conversation in one task, it is split into rows of ``turns_per_part`` turns,
    numbered by ``part``. Concatenating the parts gives the full prompt and completions.

    Duplicate rows count once, and ties in ``turn`` are broken by role and text. A null turn sorts first,
    a null role or text is treated as empty, and null ids form one conversation. Other columns are ignored.
    """

    def normalize_turns(df: DataFrame, side: str) -> DataFrame:
        part = floor(greatest("turn", lit(0)) / turns_per_part)
        content = coalesce("role", lit("")), text_or_empty()
        return df.select("conv_id", part, lit(side), "turn", *content)

    turns = normalize_turns(chosen, SIDES[0]).union(normalize_turns(rejected, SIDES[1]))
    turns = turns.toDF("conv_id", "part", "side", "turn", "role", "text")
    parts = _pair_turns(
        attach(turns, _find_divergence_points(turns), null_safe=True),
        "conv_id",
        "part",
        "fork",
    )

    n_prompt_turns = when(col("part") > col("fork"), 0).otherwise(col("n_common"))
    completions = {
        side: F.slice(side, n_prompt_turns + 1, size(side)) for side in SIDES
    }
    examples = parts.select(
        "conv_id",
        "part",
        n_prompt_turns.alias("n_prompt_turns"),
        template.render(F.slice(SIDES[0], 1, n_prompt_turns)).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )
    return examples.withColumn(
        "usable", least(*(size(f"{side}_mask") for side in SIDES)) > 0
    )
