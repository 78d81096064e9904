"""Where the features lie in a row, and their conversion to MLlib vectors."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

from nightrate.functions.sql import literal, named_struct

VECTOR_COLUMN = "_vector"
NO_CATEGORY = -1

# A vector is dense as long as it is at most this many times as long as a row.
DENSE_FACTOR = 2


@dataclass(frozen=True)
class FeatureLayout:
    """The ``positions`` of the features ``names`` in a row's array; a name's index is its *slot*.

    A number has a position of its own. The ``indicators`` of one category column share a position,
    which holds the slot of the one that is 1, or ``NO_CATEGORY``. A row is therefore as long for a
    million categories as for two.
    """

    names: tuple[str, ...]
    positions: tuple[int, ...]
    indicators: frozenset[int] = frozenset()

    @classmethod
    def plain(cls, names: Sequence[str]) -> FeatureLayout:
        """The layout of arrays that hold every feature, in the order of ``names``."""
        return cls(tuple(names), tuple(range(len(names))))

    @property
    def width(self) -> int:
        """The length of a row's array."""
        return max(self.positions) + 1

    def subset(self, features: Collection[str] | None = None) -> FeatureSubset:
        """The subset of ``features``, by default all, always in the order of ``names``."""
        slots = {name: slot for slot, name in enumerate(self.names)}
        wanted = self.names if features is None else features
        return FeatureSubset(self, tuple(sorted(slots[name] for name in wanted)))


@dataclass(frozen=True)
class FeatureSubset:
    """The ``slots`` that a model reads. Numbers are taken less their ``centres``, if given."""

    layout: FeatureLayout
    slots: tuple[int, ...]
    centres: tuple[float, ...] = ()

    @property
    def names(self) -> list[str]:
        return [self.layout.names[slot] for slot in self.slots]

    def add_vector(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the selected features as an MLlib vector, which is sparse if it is long."""
        is_short = len(self.slots) <= DENSE_FACTOR * self.layout.width
        vector = self._dense() if is_short else self._sparse()
        # Told the size, MLlib does not run a job to find it out.
        size = {"ml_attr": {"num_attrs": len(self.slots)}}
        return rows.select("*", vector.alias(VECTOR_COLUMN, metadata=size))

    def _dense(self) -> Column:
        stored = "features[f.position]"
        value = f"IF(f.is_indicator, double({stored} = f.slot), {stored} - f.centre)"
        return array_to_vector(
            expr(f"transform({self._entries(self.slots)}, f -> {value})")
        )

    def _sparse(self) -> Column:
        layout = self.layout
        numbers = self._entries(
            [slot for slot in self.slots if slot not in layout.indicators]
        )
        shared = sorted({layout.positions[slot] for slot in layout.indicators})
        by_slot = self._entries(range(len(layout.names)))
        found = f"""transform(array({", ".join(map(str, shared))}),
                              position -> get({by_slot}, int(features[position])))"""
        entries = (
            f"sort_array(concat({numbers}, filter({found}, f -> f.index IS NOT NULL)))"
        )
        value = "IF(f.is_indicator, 1D, features[f.position] - f.centre)"
        fields = named_struct(
            type="0",
            size=str(len(self.slots)),
            indices="entries.index",
            values=f"transform(entries, f -> {value})",
        )
        # SQL has no constructor for sparse vectors, but it can read one from JSON.
        text = f"transform(array({entries}), entries -> to_json({named_struct(vector=fields)}))[0]"
        return from_json(expr(text), StructType().add("vector", VectorUDT()))["vector"]

    def _entries(self, slots: Sequence[int]) -> str:
        """One constant that says for each of ``slots`` how to read it, and its vector index."""
        indices = {slot: index for index, slot in enumerate(self.slots)}
        centres = dict(zip(self.slots, self.centres))
        entries = [
            {
                "index": indices.get(slot),
                "slot": slot,
                "position": self.layout.positions[slot],
                "is_indicator": slot in self.layout.indicators,
                "centre": centres.get(slot, 0.0),
            }
            for slot in slots
        ]
        fields = (
            "index int, slot int, position int, is_indicator boolean, centre double"
        )
        return f"from_json({literal(json.dumps(entries))}, 'array<struct<{fields}>>')"
