"""Normalize chat records with different layouts into canonical turns, using only built-in Spark functions.

Each record is a JSON document. Its nested field paths, limited to those referenced by any layout, are hashed into a
schema fingerprint that selects the layout. Layouts are declarative mappings from fields to turns, so one table can
mix exports from many tools, and supporting a new format only requires a new entry in the layout list.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import evaluate_once


@dataclass(frozen=True)
class FixedRoleTurn:
    """Concatenates the non-empty texts at ``paths`` into one turn with a fixed ``role``, or no turn if all are null."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        texts = F.array_compact(
            F.array(*(_extract_text(record, path) for path in self.paths))
        )
        turn = _build_turn(
            F.lit(self.role), F.concat_ws("\n\n", F.array_remove(texts, ""))
        )
        return F.when(F.size(texts) > 0, F.array(turn)).otherwise(F.array())


@dataclass(frozen=True)
class Messages:
    """Maps each object at ``path`` to a turn. An empty path selects the record itself. ``aliases`` renames roles."""

    path: str
    role: str = "role"
    text: str = "content"
    aliases: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(
            f"{self.path}.{field}".lstrip(".") for field in (self.role, self.text)
        )

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = _extract_text(message, self.role)
            canonical_role = F.coalesce(
                *(F.when(role == alias, name) for alias, name in self.aliases), role
            )
            return _build_turn(canonical_role, _extract_text(message, self.text))

        return F.transform(
            _as_array(_get_field(record, self.path, "variant")), parse_message
        )


@dataclass(frozen=True)
class Layout:
    """A record format whose turns come from ``parts``, in order. Their fields are required unless in ``optional``."""

    name: str
    parts: tuple[FixedRoleTurn | Messages, ...]
    optional: tuple[str, ...] = ()

    def field_sets(self) -> Iterator[tuple[str, ...]]:
        paths = {path for part in self.parts for path in part.paths}
        for count in range(len(self.optional) + 1):
            yield from (
                tuple(sorted(paths - set(omitted)))
                for omitted in combinations(self.optional, count)
            )


SYSTEM_TURN = FixedRoleTurn("system", ("system",))
LAYOUTS = (
    Layout("single_turn", (Messages("", text="text"),)),
    Layout("messages", (SYSTEM_TURN, Messages("messages")), ("system",)),
    Layout(
        "from_value",
        (
            SYSTEM_TURN,
            Messages(
                "conversations",
                "from",
                "value",
                (("human", "user"), ("gpt", "assistant")),
            ),
        ),
        ("system",),
    ),
    Layout("request_log", (Messages("request.messages"), Messages("response.message"))),
    Layout(
        "instruction",
        (
            SYSTEM_TURN,
            FixedRoleTurn("user", ("instruction", "input")),
            FixedRoleTurn("assistant", ("output",)),
        ),
        ("system", "input"),
    ),
    Layout(
        "completion",
        (
            SYSTEM_TURN,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("completion",)),
        ),
        ("system",),
    ),
    Layout(
        "question",
        (
            FixedRoleTurn("user", ("context", "question")),
            FixedRoleTurn("assistant", ("answer",)),
        ),
        ("context",),
    ),
)


def as_record(*columns: Column | str) -> Column:
    """Serialize typed columns, nested to any depth, into a JSON record. Null fields are kept and count as present."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def turns_to_records(turns: DataFrame) -> DataFrame:
    """Convert a table with one row per turn (``conv_id``, ``turn``, ``role`` and ``text``) into JSON records."""
    return turns.select(
        "conv_id",
        F.col("turn").alias("position"),
        as_record("role", "text").alias("record"),
    )


def with_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add or replace ``fingerprint``, ``layout`` and ``turns``, an array of ``role`` and ``text``, for each ``record``.

    Fields not referenced by any layout are ignored. A null role or text becomes an empty string. Records that are
    null, are invalid JSON or match no layout are retained, with null ``layout`` and ``turns``.
    """
    signatures = [
        (fields, layout.name) for layout in layouts for fields in layout.field_sets()
    ]
    if len(dict(signatures)) < len(signatures):
        raise ValueError("Two layouts claim records with the same fields.")
    known_paths = sorted({path for fields, _ in signatures for path in fields})
    max_depth = max(path.count(".") for path in known_paths) + 1
    record = F.try_parse_json("record")
    fields = F.sort_array(
        F.array_intersect(
            F.lit(known_paths),
            evaluate_once(record, lambda parsed: _get_field_paths(parsed, max_depth)),
        )
    )
    fingerprints = F.array(
        *(F.xxhash64(F.lit(list(field_set))) for field_set, _ in signatures)
    )
    layout_by_fingerprint = F.map_from_arrays(
        fingerprints, F.lit([name for _, name in signatures])
    )

    def extract_turns(parsed: Column) -> Column:
        layout_turns = (
            (layout.name, F.concat(*(part.turns(parsed) for part in layout.parts)))
            for layout in layouts
        )
        return F.coalesce(
            *(F.when(F.col("layout") == name, turns) for name, turns in layout_turns)
        )

    return (
        records.withColumn("fingerprint", F.xxhash64(fields))
        .withColumn("layout", layout_by_fingerprint[F.col("fingerprint")])
        .withColumn("turns", evaluate_once(record, extract_turns))
    )


def _get_field_paths(value: Column, max_depth: int) -> Column:
    """Return the dotted field paths in ``value``, up to ``max_depth`` segments. Arrays do not add a path segment."""

    def expand_field(field: Column) -> Column:
        if max_depth == 1:
            return F.array(field["key"])
        nested_paths = F.transform(
            _get_field_paths(field["value"], max_depth - 1),
            lambda path: F.concat_ws(".", field["key"], path),
        )
        return F.array_prepend(nested_paths, field["key"])

    entries = F.transform(
        _as_array(value),
        lambda element: F.map_entries(_get_field(element, "", "map<string,variant>")),
    )
    return F.flatten(F.transform(F.flatten(F.array_compact(entries)), expand_field))


def _get_field(value: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}".rstrip("."), data_type)


def _as_array(value: Column) -> Column:
    """Cast a variant to an array, wrapping a non-array value in a single-element array."""
    return F.coalesce(_get_field(value, "", "array<variant>"), F.array(value))


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``. If the content is a list of parts, concatenate those that have text."""
    parts = F.transform(
        _get_field(value, path, "array<variant>"),
        lambda part: _get_field(part, "text", "string"),
    )
    return F.coalesce(F.array_join(parts, ""), _get_field(value, path, "string"))


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
