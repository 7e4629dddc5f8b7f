"""Encoding, selection and standardisation, fitted together and applied as one projection."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, zeroifnull

from cartmood.functions.names import column
from cartmood.learning.encoding import Encoding
from cartmood.learning.selection import SELECTED_SLOTS, select_top_slots, score_slots
from cartmood.sources import storage


@dataclass(frozen=True)
class Slot:
    """A selected slot of the encoded vector. ``level`` is None for a numeric feature."""

    slot: int
    name: str
    feature: str
    level: str | None
    mean: float
    deviation: float

    def standardised(self) -> Column:
        """Return the slot's z-score, or 0 for a null numeric value or a constant slot.

        Also return 0 if the standard deviation overflowed, so one outlier cannot fail training.
        """
        if not 0 < self.deviation < math.inf:
            return lit(0.0)
        value = column(self.feature)
        if self.level is None:
            return zeroifnull((value.cast("double") - self.mean) / self.deviation)
        # Avoid null and zero-divisor checks so the generated code for 40 slots fits the JIT limit.
        return (value.eqNullSafe(self.level).cast("double") - self.mean) * (
            1 / self.deviation
        )

    def is_above_mean(self) -> Column:
        """Return whether the value exceeds the mean or, for an indicator, matches the level."""
        value = column(self.feature)
        if self.level is None:
            return value.cast("double") > self.mean
        return value.eqNullSafe(self.level)


@dataclass(frozen=True)
class FeatureSpace:
    """How base table rows become model input."""

    encoding: Encoding
    slots: tuple[Slot, ...]

    @classmethod
    def fit(cls, df: DataFrame, slot_count: int = SELECTED_SLOTS) -> FeatureSpace:
        """Fit on labelled rows in a single pass, collecting only the selected slots."""
        return cls.select(*score_slots(df), slot_count)

    @classmethod
    def select(
        cls, encoding: Encoding, scores_df: DataFrame, slot_count: int = SELECTED_SLOTS
    ) -> FeatureSpace:
        """Build a feature space from the top-ranked slots in the output of ``score_slots``."""
        top_slots_df = select_top_slots(scores_df, slot_count)
        slot_rows = top_slots_df.select(
            [field.name for field in fields(Slot)]
        ).collect()
        return cls(encoding, tuple(Slot(*row) for row in sorted(slot_rows)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureSpace:
        """Load a feature space written by :meth:`save`."""
        slots = storage.read_json(spark, storage.join(path, "slots.json"))
        return cls(Encoding.load(spark, path), tuple(Slot(**slot) for slot in slots))

    def save(self, path: str) -> None:
        """Write the levels and the selected slots with their means and standard deviations."""
        self.encoding.save(path)
        slots = [asdict(slot) for slot in self.slots]
        storage.write_json(self.spark, storage.join(path, "slots.json"), slots)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to fit or load this feature space."""
        return self.encoding.levels.sparkSession

    def features(self) -> Column:
        """Return the ``features`` array without building the full, possibly very wide, encoding."""
        return array(*(slot.standardised() for slot in self.slots)).cast(
            "array<double>"
        )
