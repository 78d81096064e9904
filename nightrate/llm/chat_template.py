"""Rendering canonical turns as training text with a loss mask, and parsing that text back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from nightrate.llm.chat_layouts import turn


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders each turn as ``open_role``, its role, ``close_role``, its text and ``end_turn``.

    These markers and the ``reserved`` strings are the control strings. Inside a role or text, a
    control string is escaped by inserting a backslash after its first character: ``</s>`` becomes
    ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``. Other text is unchanged, and escaping is reversible.
    """

    open_role: str = "[INST]"
    close_role: str = "[/INST]"
    end_turn: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if min(map(len, self.controls)) < 2:
            raise ValueError("A control string needs at least two characters")
        first_chars = {control[0] for control in self.controls}
        for control in self.controls:
            is_prefix = sum(other.startswith(control) for other in self.controls) > 1
            if "\\" in control or first_chars & set(control[1:]) or is_prefix:
                raise ValueError(
                    f"{control!r} could overlap another control string or an escape"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.open_role, self.close_role, self.end_turn, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return regexp_replace(text, self._control_start, r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, self._control_start + r"\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse ``formatted`` back into its original turns."""
        markers = map(_quote_regex, (self.open_role, self.close_role, self.end_turn))
        pattern = lit("(?s)" + "(.*?)".join(markers))
        return zip_with(
            regexp_extract_all(formatted, pattern, 1),
            regexp_extract_all(formatted, pattern, 2),
            lambda role, text: turn(self.unescape(role), self.unescape(text)),
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return all text under the loss mask, unescaped and concatenated."""

        def extract_span(span: Column) -> Column:
            length = span["end"] - span["start"]
            return self.unescape(substring(formatted, span["start"] + 1, length))

        return array_join(transform(loss_spans, extract_span), "")

    @property
    def _control_start(self) -> str:
        """Regex that matches the first character of a control string at any level of escaping."""
        patterns = (
            rf"{_quote_regex(text[0])}(?=\\*+{_quote_regex(text[1:])})"
            for text in self.controls
        )
        return f"({'|'.join(patterns)})"


def format_turns(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace ``turns`` with the ``formatted`` text and its ``loss_spans``, keeping every row.

    Each span covers the escaped text of one trained turn, as 0-based code point offsets with an
    exclusive end. Empty ``turns`` produce an empty string and no spans; null ``turns`` produce
    nulls. Concatenating the texts of a conversation's parts gives the text of the full
    conversation. Other columns pass through unless they share a name with an output column.
    """

    def build_segment(message: Column) -> Column:
        role = template.escape(message["role"])
        return struct(
            concat(lit(template.open_role), role, lit(template.close_role)).alias(
                "header"
            ),
            template.escape(message["text"]).alias("body"),
            message["role"].isin(*template.trained_roles).alias("trained"),
        )

    def render_segment(segment: Column) -> Column:
        return concat(segment["header"], segment["body"], lit(template.end_turn))

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["length"] + F.length(segment["header"])
        end = start + F.length(segment["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(segment["trained"], extended_spans).otherwise(acc["spans"])
        return struct(
            (end + len(template.end_turn)).alias("length"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_acc = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    output_cols = {
        "formatted": array_join(transform("turns", render_segment), ""),
        "loss_spans": aggregate("turns", initial_acc, accumulate_spans)["spans"],
    }
    segments_df = conversations_df.withColumn(
        "turns", transform("turns", build_segment)
    )
    return segments_df.withColumns(output_cols).drop("turns")


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
