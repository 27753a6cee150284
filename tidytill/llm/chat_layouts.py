"""Normalize JSON chat records into canonical turns, detecting the layout by schema fingerprint.

A record's fingerprint is a hash of its nested field paths. Only paths declared by a layout are
hashed, so metadata, key order and message count do not affect it. Parsing uses only column
expressions, so it needs no shuffle and no Python UDFs.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

TURNS_TYPE = "array<struct<role: string, text: string>>"


def _get_string_field(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def make_turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct, replacing a null role or text with an empty string."""
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class MessageList:
    """A layout with a list of messages at ``path``, each with a ``role`` and a ``text`` field.

    The text may also be a list of parts, whose ``text`` fields are joined. ``roles`` maps source
    roles to canonical ones. ``beside`` lists other layouts' paths that a matching record may have.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    beside: Sequence[str] = ()

    @property
    def required(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = source_role = _get_string_field(message, self.role)
            for name, canonical in self.roles.items():
                role = when(source_role == name, canonical).otherwise(role)
            parts = try_variant_get(
                message, f"$.{self.text}", "array<struct<text: string>>"
            )
            joined_text = array_join(parts["text"], "")
            return make_turn(
                role, coalesce(joined_text, _get_string_field(message, self.text))
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Exchange:
    """A layout with one ``prompt`` and one ``answer``.

    Any non-empty text at ``context`` is appended to the prompt after a blank line.
    """

    prompt: str
    answer: str
    context: str | None = None
    beside: Sequence[str] = ()

    @property
    def required(self) -> list[str]:
        return [self.prompt, self.answer]

    def turns(self, record: Column) -> Column:
        parts = [_get_string_field(record, self.prompt)]
        if self.context:
            parts.append(nullif(_get_string_field(record, self.context), lit("")))
        return array(
            make_turn(lit("user"), concat_ws("\n\n", *parts)),
            make_turn(lit("assistant"), _get_string_field(record, self.answer)),
        )


Layout = MessageList | Exchange

_SPEAKER_ROLES = {"human": "user", "gpt": "assistant"}
LAYOUTS: Mapping[str, Layout] = {
    "messages": MessageList("messages", "role", "content", beside=["prompt"]),
    "speakers": MessageList("conversations", "from", "value", _SPEAKER_ROLES),
    "dialogue": MessageList("dialogue.turns", "author.role", "text"),
    "instruction": Exchange("instruction", "output", context="input"),
    "instruction_response": Exchange("instruction", "response", context="context"),
    "completion": Exchange("prompt", "completion"),
    "prompt_response": Exchange("prompt", "response"),
    "question": Exchange("question", "answer", context="context"),
}


def field_paths(value: Column, max_depth: int) -> Column:
    """Return a variant's distinct paths, such as ``.messages[].role``, up to ``max_depth``."""

    def node(path: Column, child: Column) -> Column:
        return struct(path.alias("path"), child.alias("value"))

    def get_children(parent: Column) -> Column:
        path = parent["path"]
        fields = map_entries(
            try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        items = try_variant_get(parent["value"], "$", "array<variant>")
        return coalesce(
            transform(
                fields, lambda f: node(concat(path, lit("."), f["key"]), f["value"])
            ),
            transform(items, lambda item: node(concat(path, lit("[]")), item)),
            array(),
        )

    def expand_level(state: Column, _: Column) -> Column:
        return struct(
            flatten(transform(state["nodes"], get_children)).alias("nodes"),
            array_union(state["paths"], state["nodes"]["path"]).alias("paths"),
        )

    initial_state = struct(get_children(node(lit(""), value)), array()).cast(
        "struct<nodes: array<struct<path: string, value: variant>>, paths: array<string>>"
    )
    return aggregate(
        array_repeat(lit(0), max_depth - 1),
        initial_state,
        expand_level,
        lambda state: array_union(state["paths"], state["nodes"]["path"]),
    )


def _fingerprint(paths: Column) -> Column:
    return xxhash64(sort_array(paths))


def _root_paths_array(paths) -> Column:
    return array(*(lit(f".{path}") for path in sorted(paths)))


def _path_sets(layout: Layout) -> Iterator[frozenset[str]]:
    for count in range(len(layout.beside) + 1):
        for optional_paths in combinations(layout.beside, count):
            yield frozenset([*layout.required, *optional_paths])


def parse_turns(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record`` to ``fingerprint``, ``layout`` and ``turns``, keeping ``conv_id``.

    A non-empty top-level ``system`` field becomes the first turn in any layout. Records that are
    null, are invalid JSON, have no messages, or match zero or multiple layouts are kept with a null
    layout and null turns. So are records with a single string over 20 million characters, which
    Spark's JSON parser rejects; shorter strings are not truncated. Null roles and texts become
    empty. Duplicate rows are kept, extra columns are ignored, and empty input returns no rows.
    """
    names_by_paths = {}
    for name, layout in layouts.items():
        for paths in _path_sets(layout):
            if names_by_paths.setdefault(paths, name) != name:
                raise ValueError(
                    f"the layouts {names_by_paths[paths]} and {name} look alike"
                )
    known_paths = frozenset().union(*names_by_paths)
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    names_by_fingerprint = map_from_arrays(
        array(*(_fingerprint(_root_paths_array(paths)) for paths in names_by_paths)),
        array(*map(lit, names_by_paths.values())),
    )

    record = col("record")
    detected = col("layout")
    fingerprint = _fingerprint(
        array_intersect(_root_paths_array(known_paths), field_paths(record, max_depth))
    )
    system_turns = F.filter(
        array(make_turn(lit("system"), _get_string_field(record, "system"))),
        lambda t: t["text"] != "",
    )
    branches = (
        when(detected == name, layout.turns(record)) for name, layout in layouts.items()
    )
    turns = coalesce(*branches)
    return (
        records.select("conv_id", try_parse_json(record.cast("string")).alias("record"))
        .withColumn("fingerprint", fingerprint)
        .withColumn("layout", try_element_at(names_by_fingerprint, "fingerprint"))
        .select(
            "conv_id",
            "fingerprint",
            "layout",
            concat(system_turns, turns).alias("turns"),
        )
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into ordered turns per ``conv_id``.

    Null turn numbers sort last, and ties are broken by role and then text. Duplicate rows are
    kept, and rows with a null ID form one conversation. Each conversation is one training example,
    so it must fit in a single row.
    """
    turn_number = col("turn")
    turn = make_turn(col("role").cast("string"), col("text").cast("string")).alias(
        "own"
    )
    sorted_turns = sort_array(
        collect_list(struct(turn_number.isNull(), turn_number, turn))
    )
    return df.groupBy("conv_id").agg(sorted_turns["own"].alias("turns"))
