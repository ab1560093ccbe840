"""Idempotent partition-level upserts into a Parquet table.

A merge rewrites only the partitions its delta touches.  It runs in three
steps: (1) the new content of the touched partitions is written to a staging
folder, (2) a step manifest naming that staging folder and the units of work
it covers is written, (3) the staged partitions replace the live ones by
dynamic partition overwrite and a ``.done`` marker is written beside the
manifest.  A run that stops after (2) is finished on restart by repeating
(3), which is idempotent, so no delta is ever applied twice; a run that
stops before (2) simply recomputes its delta.  Markers are only ever added;
a staging folder is removed only by the run that created it.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.sources import storage
from offerlake.sources.sinks import read_own, replace_partitions, write_table


class PartitionedUpsert:
    """An upsertable table under ``root``, partitioned by ``partition_col``.

    ``schema`` declares its columns.  ``mode='add'`` adds the delta's ``measures`` to existing keys; ``mode=
    'replace'`` replaces existing keys' rows with the delta's.  A function as ``mode`` makes the new content of
    the touched partitions from the current one and the delta.  ``within`` names columns that partition the
    table further; none of their partitions may become empty by a merge.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], partition_col: str, measures: list[str],
                 mode: str | Callable[[DataFrame, DataFrame], DataFrame] = "add", within: tuple[str, ...] = ()):
        if not callable(mode) and mode not in ("add", "replace"):
            raise ValueError(f"unknown upsert mode {mode!r}")
        self.spark, self.root, self.schema, self.keys, self.part, self.measures, self.mode = spark, root.rstrip("/"), schema, keys, partition_col, measures, mode
        self.layout = [*within, partition_col]
        self.table = f"{self.root}/table"
        self.steps = f"{self.root}/_steps"
        self._staged_here: set[str] = set()

    def read(self) -> DataFrame:
        return read_own(self.spark, self.table, self.schema)

    def _combine(self, current: DataFrame, delta: DataFrame) -> DataFrame:
        if callable(self.mode):
            return self.mode(current, delta)
        cols = [*self.keys, *self.measures] + ([self.part] if self.part not in self.keys else [])
        delta = delta.select(*cols)
        current = current.select(*cols)
        if self.mode == "replace":
            c, d = current.alias("c"), delta.select(*self.keys).alias("d")
            same = None
            for k in self.keys:
                term = F.col(f"c.{k}").eqNullSafe(F.col(f"d.{k}"))
                same = term if same is None else same & term
            return c.join(d, same, "left_anti").select(*cols).unionByName(delta)
        both = current.unionByName(delta)
        group = [*self.keys] + ([self.part] if self.part not in self.keys else [])
        types = {f.name: f.dataType for f in delta.schema.fields}
        return both.groupBy(*group).agg(*[F.sum(m).cast(types[m]).alias(m) for m in self.measures])

    def stage(self, delta: DataFrame, units: list) -> None:
        """Steps 1 and 2: write the touched partitions' new content and the manifest."""
        touched = [r[0] for r in delta.select(self.part).distinct().collect()]
        known = [t for t in touched if t is not None]
        reached = F.col(self.part).isin(known)
        if len(known) < len(touched):
            reached |= F.col(self.part).isNull()
        current = self.read().where(reached)
        step = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        staging = f"{self.root}/staging/{step}"
        write_table(self._combine(current, delta), staging, partition_by=self.layout)
        self._staged_here.add(staging)
        storage.write_text(self.spark, f"{self.steps}/{step}.json", json.dumps({"staging": staging, "units": units}))

    def _pending(self) -> list[tuple[str, dict]]:
        names = storage.list_names(self.spark, self.steps)
        done = {n[: -len(".done")] for n in names if n.endswith(".done")}
        out = []
        for n in names:
            if n.endswith(".json") and n[: -len(".json")] not in done:
                out.append((n[: -len(".json")], json.loads(storage.read_text(self.spark, f"{self.steps}/{n}"))))
        return out

    def pending_units(self) -> list:
        return [u for _, m in self._pending() for u in m["units"]]

    def apply(self) -> list:
        """Step 3: publish every staged step not yet done, in order; returns
        the units they covered."""
        units = []
        for step, manifest in self._pending():
            replace_partitions(read_own(self.spark, manifest["staging"], self.schema), self.table, self.layout)
            units.extend(manifest["units"])
        return units

    def finish(self) -> None:
        """Mark published steps done, once their units are recorded."""
        for step, manifest in self._pending():
            storage.write_text(self.spark, f"{self.steps}/{step}.done", "")
            if manifest["staging"] in self._staged_here:
                storage.remove_own(self.spark, manifest["staging"])
                self._staged_here.discard(manifest["staging"])
