"""Format turns as training text with a loss mask, and parse them back, using only Spark SQL."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.spans import extract_span_texts

PART_POSITIONS = 256

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, role, ``separator``, text, ``end``, newline.

    Roles and texts are escaped to prevent turn injection. Backslashes are doubled, and a backslash
    is inserted after the first character of each marker and each ``reserved`` string (the control
    tokens of other templates).
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(len(token) < 2 or _ESCAPE in token for token in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        for token in (_ESCAPE, *self.controls):
            text = F.replace(text, F.lit(token), F.lit(token[0] + _ESCAPE + token[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"(?s){re.escape(_ESCAPE)}(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into the original (role, text) turns."""

        def parse_turn(segment: Column) -> Column:
            body = F.substring_index(
                F.substring_index(segment, self.separator, -1), self.end, 1
            )
            role = F.substring_index(segment, self.separator, 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        segments = F.split(formatted, re.escape(self.start), -1)
        return F.transform(F.filter(segments, lambda _, index: index > 0), parse_turn)

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate the text of all loss spans, without a separator, and unescape it."""
        return self.unescape(
            F.array_join(extract_span_texts(formatted, loss_spans), "")
        )


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: tuple[str, ...] = ("assistant",),
    loss_on_end: bool = False,
    part_positions: int | None = PART_POSITIONS,
) -> DataFrame:
    """Format ``normalize_turns`` output as ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    The spans cover the text of each turn whose role is in ``loss_roles``, plus its end marker if
    ``loss_on_end`` is set. Conversations are split into parts of ``part_positions`` positions so
    that a very long one is not collected in a single task; None disables splitting. Concatenating
    the parts in order gives the full text. Requires one shuffle.

    Records with the same position, including duplicates, are all retained and ordered by the roles
    and texts of their turns. Null positions sort last, and records with a null ``conv_id`` form one
    conversation. Records that matched no layout are dropped. Turns with empty text are retained,
    long texts are not truncated, and empty input returns an empty result.
    """
    position = F.coalesce(F.col("position").cast("long"), F.lit(2**63 - 1))
    part = (
        F.floor(position / part_positions) if part_positions else F.lit(0).cast("long")
    )
    part_window = Window.partitionBy("conv_id", "part")
    matched = records.filter(F.col("turns").isNotNull()).withColumn("part", part)
    numbered = matched.withColumn(
        "record", F.row_number().over(part_window.orderBy(position, "turns"))
    )
    turns = numbered.select(
        "conv_id", "part", "record", F.posexplode("turns").alias("no", "turn")
    )

    role = template.escape(turns.turn.role)
    body = template.escape(turns.turn.text)
    header = F.concat(F.lit(template.start), role, F.lit(template.separator))
    escaped = turns.withColumns({"head": header, "body": body})
    formatted = escaped.withColumn(
        "text", F.concat("head", "body", F.lit(template.end + "\n"))
    )
    cumulative_length = F.sum(F.length("text")).over(
        part_window.orderBy("record", "no")
    )
    with_offsets = formatted.withColumn("at", cumulative_length - F.length("text"))

    start = F.col("at") + F.length("head")
    end = start + F.length("body") + (len(template.end) if loss_on_end else 0)
    span = F.struct(start.alias("start"), end.alias("end"))
    spans = F.collect_list(F.when(with_offsets.turn.role.isin(*loss_roles), span))
    return with_offsets.groupBy("conv_id", "part").agg(
        F.array_join(
            F.array_sort(F.collect_list(F.struct("at", "text"))).text, ""
        ).alias("text"),
        F.array_sort(spans).alias("loss_spans"),
    )
