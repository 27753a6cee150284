"""Render conversations as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    col,
    concat,
    format_string,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from tidytill.llm.chat_layouts import LAYOUTS, Layout, parse_turns, make_turn
from tidytill.llm.expressions import cumulative_offsets, with_value


@dataclass(frozen=True)
class ChatTemplate:
    """Renders ``begin``, then ``turn_start``, role, ``role_end``, text and ``turn_end`` per turn.

    Roles and text are escaped to prevent injection of markers or ``reserved`` strings: a backslash
    follows the first character of each, and backslashes are doubled. :meth:`unescape` undoes this.
    """

    begin: str = "<s>"
    turn_start: str = "<|role|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )
        markers = (self.begin, self.turn_start, self.role_end, self.turn_end)
        prefixes = {
            marker[:size] for marker in markers for size in range(1, len(marker))
        }
        has_nested = sum(
            inner in outer for inner in markers for outer in markers
        ) > len(markers)
        if has_nested or any(marker.endswith(tuple(prefixes)) for marker in markers):
            raise ValueError(
                "markers that contain or overlap each other cannot be read back"
            )

    @property
    def controls(self) -> list[str]:
        return [
            self.begin,
            self.turn_start,
            self.role_end,
            self.turn_end,
            *self.reserved,
        ]

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of ``text`` and ``loss_spans`` (half-open UTF-8 byte ranges).

        The spans cover the escaped text of each trained turn, excluding the surrounding markers.
        """

        def escape_turn(turn: Column) -> Column:
            head = concat(
                lit(self.turn_start), self.escape(turn["role"]), lit(self.role_end)
            )
            is_trained = turn["role"].isin(*self.trained_roles).alias("is_trained")
            return struct(
                head.alias("head"), self.escape(turn["text"]).alias("body"), is_trained
            )

        def render_turn(part: Column) -> Column:
            return concat(part["head"], part["body"], lit(self.turn_end))

        def get_loss_span(part: Column, offset: Column) -> Column:
            start = offset + octet_length(part["head"])
            end = start + octet_length(part["body"])
            return when(
                part["is_trained"], struct(start.alias("start"), end.alias("end"))
            )

        def assemble(parts: Column) -> Column:
            text = concat(
                lit(self.begin), array_join(transform(parts, render_turn), "")
            )
            sizes = transform(parts, lambda part: octet_length(render_turn(part)))
            offsets = cumulative_offsets(sizes, start=len(self.begin.encode()))
            spans = array_compact(zip_with(parts, offsets, get_loss_span))
            return struct(text.alias("text"), spans.alias("loss_spans"))

        return with_value(transform(turns, escape_turn), assemble)

    def parse(self, text: Column) -> Column:
        """Parse rendered text back into its original turns."""

        def parse_turn(segment: Column) -> Column:
            role = substring_index(segment, self.role_end, 1)
            rest = substring_index(segment, self.role_end, -1)
            body = substring_index(rest, self.turn_end, 1)
            return make_turn(self.unescape(role), self.unescape(body))

        segments = split(text, re.escape(self.turn_start))
        return transform(F.filter(segments, lambda _, index: index > 0), parse_turn)

    def trained_text(self, text: Column, loss_spans: Column) -> Column:
        """Return the text covered by ``loss_spans``, unescaped and joined without a separator."""

        def extract_spans(data: Column) -> Column:
            return transform(
                loss_spans,
                lambda s: data.substr(s["start"] + 1, s["end"] - s["start"]).cast(
                    "string"
                ),
            )

        return self.unescape(
            array_join(with_value(text.cast("binary"), extract_spans), "")
        )


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Return the layout, training ``text`` and ``loss_spans`` per ``conv_id`` and JSON ``record``.

    The text and spans are null if the layout is not recognized. See :func:`parse_turns` for how
    null, oversized and duplicate records are handled.
    """
    return (
        parse_turns(records, layouts)
        .select(
            "conv_id",
            "fingerprint",
            "layout",
            template.render(col("turns")).alias("chat"),
        )
        .select("conv_id", "fingerprint", "layout", "chat.*")
    )


def chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests from formatted chats to audit them against a source."""
    text = col("text")
    parsed_df = formatted_df.select(
        "conv_id",
        "layout",
        template.parse(text).alias("turns"),
        template.trained_text(text, col("loss_spans")).alias("trained"),
        length(text).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda t: format_string("%s\n%s\n", t["role"], t["text"])
    )
    return parsed_df.select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )
