"""Tables kept as the changes of each batch.

A batch writes only its own rows, under its own name: writing it again is skipped, so
a replayed batch changes nothing. Some columns order the versions of a key; of all its
rows the one with the greatest version counts, whichever batch brought it and in whatever
order batches were written. A batch may hold several versions of a key. Readers take the last compacted table and the batches since.
Compacting is safe at any moment, since merging a batch twice gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.operators.relational import broadcast_if_small, latest_per_key
from postmart.plans.tables import TableStore

#: Changed keys up to this many are sent to every task, so that the compacted table is not shuffled.
CHANGED_MAX_ROWS = 1_000_000


class ChangeLog:
    """The changes of one table: rows with the columns ``keys``, those ``by`` which versions are ordered, and any others."""

    def __init__(self, store: TableStore, name: str, keys: list[str], by: list[str]):
        self.store, self.name, self.keys, self.by = store, name, keys, by

    def has(self, batch: str) -> bool:
        """Whether the batch was written completely."""
        return self.store.exists(f"{self.name}/batches/{batch}")

    def write(self, batch: str, rows: DataFrame) -> None:
        """Write the rows of a batch, unless an earlier attempt did."""
        if not self.has(batch):
            self.store.publish(f"{self.name}/batches/{batch}", rows)

    def waiting(self) -> list[str]:
        """Complete batches that are not yet compacted."""
        batches = self.store.tables(f"{self.name}/batches")
        if not self.store.exists(f"{self.name}/merged_batches"):
            return batches
        merged = {row.batch for row in self.store.read(f"{self.name}/merged_batches").collect()}  # names only
        return [batch for batch in batches if batch not in merged]

    def read(self, batches: list[str] | None = None) -> DataFrame | None:
        """The latest row of every key (None before the first batch)."""
        batches = self.waiting() if batches is None else batches
        merged = self.store.read(f"{self.name}/merged") if self.store.exists(f"{self.name}/merged") else None
        if not batches:
            return merged
        recent = latest_per_key(self.store.read_all([f"{self.name}/batches/{batch}" for batch in batches]), self.keys, by=self.by)
        if merged is None:
            return recent
        changed = broadcast_if_small(recent.select(*self.keys), CHANGED_MAX_ROWS)
        touched = merged.join(changed, self.keys, "left_semi").unionByName(recent)
        return merged.join(changed, self.keys, "left_anti").unionByName(latest_per_key(touched, self.keys, by=self.by))

    def compact(self) -> None:
        """Merge the waiting batches into the compacted table; their files stay where they are."""
        if batches := self.waiting():
            self.store.publish(f"{self.name}/merged", self.read(batches))
            names = self.store.spark.createDataFrame([(batch,) for batch in batches], "batch string")
            if self.store.exists(f"{self.name}/merged_batches"):
                names = names.unionByName(self.store.read(f"{self.name}/merged_batches"))
            self.store.publish(f"{self.name}/merged_batches", names.coalesce(1))
