"""FeatureSpec: the declared feature slots every schema is derived from.

A click log token packs a slot number (bits above 54) and a value (low 54
bits).  The spec lists which slots are features, whether each holds one value
(``sparse``) or an ordered list (``varlen``), the pad length of each list and
which features the trainers use.  It is configuration -- one row per declared
feature -- so it is small enough to hold on the driver, where it shapes the
column lists of every plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

SPARSE = "sparse"
VARLEN = "varlen"


@dataclass(frozen=True)
class FeatureSpec:
    """Declared features in ascending slot order."""

    slots: dict[str, int]
    kinds: dict[str, str]
    pad_length: dict[str, int] = field(default_factory=dict)
    untrained: frozenset[str] = frozenset()

    @classmethod
    def build(
        cls,
        sparse_slots,
        varlen_pad: dict[int, int],
        untrained_slots=(),
    ) -> "FeatureSpec":
        """Spec from sparse slot numbers and ``{varlen slot: pad length}``."""
        slots, kinds, pads = {}, {}, {}
        for s in sorted(set(sparse_slots) | set(varlen_pad)):
            name = f"f{s}"
            slots[name] = int(s)
            if s in varlen_pad:
                kinds[name] = VARLEN
                pads[name] = int(varlen_pad[s])
            else:
                kinds[name] = SPARSE
        return cls(slots, kinds, pads, frozenset(f"f{s}" for s in untrained_slots))

    @classmethod
    def from_table(cls, feature_slots: DataFrame) -> "FeatureSpec":
        """Spec from a ``feature_slots`` table (slot, feature, kind, pad_length, trained)."""
        rows = feature_slots.select("slot", "feature", "kind", "pad_length", "trained").collect()
        rows.sort(key=lambda r: r["slot"])
        slots = {r["feature"]: int(r["slot"]) for r in rows}
        kinds = {r["feature"]: r["kind"] for r in rows}
        pads = {r["feature"]: int(r["pad_length"]) for r in rows if r["kind"] == VARLEN}
        untrained = frozenset(r["feature"] for r in rows if r["trained"] is False)
        return cls(slots, kinds, pads, untrained)

    @property
    def features(self) -> list[str]:
        return list(self.slots)

    @property
    def sparse(self) -> list[str]:
        return [f for f in self.slots if self.kinds[f] == SPARSE]

    @property
    def varlen(self) -> list[str]:
        return [f for f in self.slots if self.kinds[f] == VARLEN]

    def trained(self, kind: str | None = None) -> list[str]:
        names = self.features if kind is None else [f for f in self.slots if self.kinds[f] == kind]
        return [f for f in names if f not in self.untrained]

    def slot_table(self, spark) -> DataFrame:
        """The spec as a small DataFrame (feature, slot, kind, pad_length)."""
        rows = [(f, self.slots[f], self.kinds[f], self.pad_length.get(f)) for f in self.slots]
        return spark.createDataFrame(rows, "feature string, slot int, kind string, pad_length int")
