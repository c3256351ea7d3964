"""Normalize chat records with different layouts into canonical turns, using only Spark SQL.

A record's fingerprint is the hash of its nested field paths, such as ``messages[].role``. The
fingerprint selects a ``Layout``, a declarative mapping from fields to turns. Supporting a new
source only requires declaring its layout.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import as_text

_TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Field:
    """A turn with a fixed ``role``. Text in the ``appendix`` field is appended as a paragraph."""

    path: str
    role: str
    optional: bool = False
    appendix: str | None = None

    def path_sets(self) -> list[set[str]]:
        with_appendix = [{self.path, self.appendix}] if self.appendix else []
        return [{self.path}, *with_appendix, *[set()] * self.optional]

    def turns(self, record: Column) -> Column:
        text = _extract_text(record, self.path)
        if self.appendix:
            text = F.concat_ws(
                "\n\n", text, F.nullif(_extract_text(record, self.appendix), F.lit(""))
            )
        turns = F.array(_make_turn(F.lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class Message:
    """A turn whose role and text are both read from record fields."""

    role: str
    text: str

    def path_sets(self) -> list[set[str]]:
        return [{self.role, self.text}]

    def turns(self, record: Column) -> Column:
        return F.array(
            _make_turn(
                _extract_text(record, self.role), _extract_text(record, self.text)
            )
        )


@dataclass(frozen=True)
class ForEach:
    """Turns extracted by applying ``parts`` to each element of the array at ``path``."""

    path: str
    parts: tuple["Field | Message | Each", ...]

    def path_sets(self) -> list[set[str]]:
        nested_path_sets = [
            {f"{self.path}[].{path}" for path in paths}
            for paths in _enumerate_path_sets(self.parts)
        ]
        return [*nested_path_sets, {self.path}]

    def turns(self, record: Column) -> Column:
        elements = F.try_variant_get(record, f"$.{self.path}", "array<variant>")
        turns = F.flatten(
            F.transform(elements, lambda element: _extract_turns(self.parts, element))
        )
        return F.coalesce(turns, F.array().cast(_TURNS_TYPE))


@dataclass(frozen=True)
class Layout:
    """A mapping from source fields to turns. ``roles`` holds (source, canonical) role pairs."""

    name: str
    parts: tuple[Field | Message | ForEach, ...]
    roles: tuple[tuple[str, str], ...] = ()

    def turns(self, record: Column) -> Column:
        turns = _extract_turns(self.parts, record)
        if not self.roles:
            return turns
        role_map = _literal_map(dict(self.roles))
        return F.transform(
            turns,
            lambda turn: _make_turn(
                F.coalesce(role_map[turn.role], turn.role), turn.text
            ),
        )


_SYSTEM = Field("system", "system", optional=True)

LAYOUTS = (
    Layout("turn", (Message("role", "text"),)),
    Layout("messages", (_SYSTEM, ForEach("messages", (Message("role", "content"),)))),
    Layout(
        "speakers",
        (_SYSTEM, ForEach("conversations", (Message("from", "value"),))),
        roles=(("human", "user"), ("gpt", "assistant"), ("bot", "assistant")),
    ),
    Layout(
        "completion",
        (_SYSTEM, Field("prompt", "user"), Field("completion", "assistant")),
    ),
    Layout(
        "response", (_SYSTEM, Field("prompt", "user"), Field("response", "assistant"))
    ),
    Layout(
        "instruction",
        (
            _SYSTEM,
            Field("instruction", "user", appendix="input"),
            Field("output", "assistant"),
        ),
    ),
    Layout(
        "exchanges",
        (
            _SYSTEM,
            ForEach(
                "dialog.rounds",
                (Field("question", "user"), Field("answer", "assistant")),
            ),
        ),
    ),
)


def normalize_turns(
    records: DataFrame,
    record: Column,
    *,
    position: Column | str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return ``conv_id``, ``position``, ``fingerprint``, ``layout`` and ``turns`` for each record.

    ``record`` is a variant column, e.g. from ``try_parse_json`` or ``to_variant_object``.
    ``position`` orders the records within a conversation. The fingerprint only includes paths
    declared by a layout, so metadata fields and extra columns are ignored. A field with a null
    value counts as present, and a null role or text becomes "".

    Null records and records that match no layout are retained with null ``layout`` and ``turns``;
    group them by fingerprint to identify missing layouts. Duplicate records are preserved, and
    empty input returns an empty result.
    """
    layout_by_fingerprint, known_paths = {}, set()
    for layout in layouts:
        for paths in map(_with_parent_paths, _enumerate_path_sets(layout.parts)):
            known_paths |= paths
            if (
                layout_by_fingerprint.setdefault(_hash_paths(paths), layout.name)
                != layout.name
            ):
                raise ValueError(f"two layouts have the fields {sorted(paths)}")

    position = F.lit(0) if position is None else position
    input_df = records.select("conv_id", position, record).toDF(
        "conv_id", "position", "record"
    )
    paths = F.array_sort(
        F.array_distinct(_field_paths(F.col("record"), "", known_paths))
    )
    with_fingerprint = input_df.withColumn(
        "fingerprint", F.sha2(F.array_join(paths, "\n"), 256)
    )
    with_layout = with_fingerprint.withColumn(
        "layout", _literal_map(layout_by_fingerprint)[F.col("fingerprint")]
    )
    turns = F.when(F.col("layout").isNull(), F.lit(None).cast(_TURNS_TYPE))
    for layout in layouts:
        turns = turns.when(
            F.col("layout") == layout.name, layout.turns(F.col("record"))
        )
    return with_layout.select(
        "conv_id", "position", "fingerprint", "layout", turns.alias("turns")
    )


def _field_paths(value: Column, prefix: str, known_paths: set[str]) -> Column:
    """Return the ``known_paths`` that are present under the object at ``prefix``."""
    empty_array = F.array().cast("array<string>")
    fields = F.try_variant_get(value, "$", "map<string, variant>")
    relative_paths = {
        path.removeprefix(prefix) for path in known_paths if path.startswith(prefix)
    }
    keys = sorted(
        path for path in relative_paths if "." not in path and not path.endswith("[]")
    )
    present_keys = F.array_intersect(F.map_keys(fields), F.lit(keys))
    path_arrays = [F.transform(present_keys, lambda key: F.concat(F.lit(prefix), key))]
    for key in keys:
        if any(path.startswith(f"{key}.") for path in relative_paths):
            path_arrays.append(
                _field_paths(fields[key], f"{prefix}{key}.", known_paths)
            )
        if any(path.startswith(f"{key}[].") for path in relative_paths):
            elements = F.try_variant_get(fields[key], "$", "array<variant>")
            element_path = f"{prefix}{key}[]"
            nested_paths = F.transform(
                elements, lambda x: _field_paths(x, f"{element_path}.", known_paths)
            )
            flattened_paths = F.array_append(F.flatten(nested_paths), element_path)
            path_arrays.append(
                F.when(F.size(elements) > 0, flattened_paths).otherwise(empty_array)
            )
    return F.coalesce(F.concat(*path_arrays), empty_array)


def _enumerate_path_sets(parts: Iterable[Field | Message | ForEach]) -> list[set[str]]:
    """Return every possible set of field paths for a record with these parts."""
    return [
        set().union(*combination)
        for combination in product(*(part.path_sets() for part in parts))
    ]


def _with_parent_paths(paths: set[str]) -> set[str]:
    split_paths = [path.split(".") for path in paths]
    prefixes = {
        ".".join(segments[: depth + 1])
        for segments in split_paths
        for depth in range(len(segments))
    }
    return prefixes | {prefix.removesuffix("[]") for prefix in prefixes}


def _hash_paths(paths: set[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _extract_turns(
    parts: Iterable[Field | Message | ForEach], record: Column
) -> Column:
    return F.concat(*(part.turns(record) for part in parts))


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(as_text(role).alias("role"), as_text(text).alias("text"))


def _extract_text(record: Column, path: str) -> Column:
    return F.try_variant_get(record, f"$.{path}", "string")


def _literal_map(entries: Mapping[str, str]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(entries.items())))
