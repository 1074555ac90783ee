"""A folder of stored Parquet tables: resumable period loads, snapshots, whole-table writes.

Every load of a period table writes a folder of its own, partitioned by the period
column. A manifest then says, for each period, which load holds it and whether it has
rows. It is one small file, added once the load is complete; the newest manifest
counts. A job that stops at any point therefore leaves the table as it was, and the next
load redoes the unfinished periods. Loads may differ in columns and types. A period that a
forced load finds empty reads as empty, and a table without rows keeps its columns.

A store removes the folders of its own earlier loads once no period is read from them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.operators.stack import stack_tables

WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

# One row per finished period, and one without a period for each load in use.
MANIFEST_SCHEMA = "version long, load string, period int, has_rows boolean, period_column string, columns string"
# The partition column that tells loads apart.
LOAD = "_load"


@dataclass(frozen=True)
class PeriodManifest:
    """Which load holds each finished period (with whether it has rows), and the columns that each load wrote."""

    version: int = 0
    periods: dict[int, tuple[str, bool]] = field(default_factory=dict)
    column: str | None = None
    schemas: dict[str, str] = field(default_factory=dict)


class TableStore:
    """Named Parquet tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own_loads: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _manifest_path(self, name: str) -> str:
        return f"{self.root}/_manifests/{name}"

    def committed(self, name: str) -> bool:
        """True when a whole-table write of ``name`` finished (its commit marker exists)."""
        try:
            self.spark.read.text(self.path(name) + "/_SUCCESS").limit(1).collect()
            return True
        except AnalysisException:
            return False

    # -- whole tables -------------------------------------------------------
    def write_table(self, df: DataFrame, name: str, if_exists: str = "replace",
                    partition_by: str | None = None) -> None:
        """Save a named table; ``if_exists`` is replace, append or fail."""
        writer = df.write.mode(WRITE_MODES[if_exists])
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(name))

    def read_table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Read a whole stored table, columns in the given order when listed."""
        known = self._manifest(name)
        df = self._read_loads(name, known) if known.schemas else self.spark.read.parquet(self.path(name))
        return df.select(*columns) if columns else df

    def _read_loads(self, name: str, known: PeriodManifest) -> DataFrame:
        by_schema: dict[str, dict[str, list[int]]] = {s: {} for s in known.schemas.values()}
        for period, (load, has_rows) in known.periods.items():
            if has_rows:
                by_schema[known.schemas[load]].setdefault(load, []).append(period)
        tables = []
        for columns, loads in by_schema.items():
            schema = StructType.fromJson(json.loads(columns))
            if not loads:
                tables.append(self.spark.createDataFrame([], schema))
                continue
            stored = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(
                *[f"{self.path(name)}/{LOAD}={load}" for load in loads])
            current = F.lit(False)
            for load, periods in loads.items():
                current |= (F.col(LOAD) == load) & F.col(known.column).isin(periods)
            tables.append(stored.where(current).drop(LOAD))
        return stack_tables(tables)

    def snapshot(self, name: str, build: Callable[[], DataFrame], force: bool = False) -> DataFrame:
        """Return a stored snapshot, building it first when absent or forced."""
        if force or not self.committed(name):
            built = build()
            built.write.mode("overwrite").parquet(self.path(name))
            return self.read_table(name, built.columns)
        return self.read_table(name)

    # -- period tables --------------------------------------------------------
    def _manifest(self, name: str) -> PeriodManifest:
        try:
            stored = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self._manifest_path(name))
            newest = stored.groupBy("version").agg(F.collect_list(F.struct(*stored.columns)).alias("rows")).orderBy(
                F.desc("version")).head()
        except AnalysisException:
            newest = None
        if newest is None:
            return PeriodManifest()
        loads = [r for r in newest["rows"] if r["period"] is None]
        return PeriodManifest(newest["version"], {r["period"]: (r["load"], r["has_rows"]) for r in newest["rows"]
                                                  if r["period"] is not None},
                              loads[0]["period_column"], {r["load"]: r["columns"] for r in loads})

    def stored_periods(self, name: str) -> set[int]:
        """Periods whose load finished (a bounded list: one value per period)."""
        return set(self._manifest(name).periods)

    def load_periods(self, name: str, build: Callable[[list[int]], DataFrame],
                     periods: Iterable[int], period: str = "season",
                     force: bool = False) -> list[int]:
        """Load the requested periods not stored yet (all requested ones when forced).

        ``build(todo)`` returns the rows of those periods. Loads may differ in their
        columns: the table has all of them, null where a period lacks one. Returns
        the periods written.
        """
        requested = sorted({int(p) for p in periods})
        known = self._manifest(name)
        todo = requested if force else [p for p in requested if p not in known.periods]
        if todo or not known.schemas:
            load = f"v{uuid.uuid4().hex}"
            rows = build(todo).where(F.col(period).isin(todo))
            seen = Observation()
            (rows.observe(seen, F.count("*").alias("rows"),
                          *[F.count_if(F.col(period) == p).alias(f"rows_{p}") for p in todo])
             .write.partitionBy(period).parquet(f"{self.path(name)}/{LOAD}={load}"))
            self._own_loads.add(load)
            found = seen.get
            periods = known.periods | {p: (load, found[f"rows_{p}"] > 0) for p in todo}
            used = {held for held, _ in periods.values()} | {load}
            schemas = {k: v for k, v in known.schemas.items() if k in used} | {load: rows.schema.json()}
            entries = [(known.version + 1, held, None, None, period, columns) for held, columns in schemas.items()]
            entries += [(known.version + 1, held, p, has_rows, None, None) for p, (held, has_rows) in periods.items()]
            (self.spark.createDataFrame(entries, MANIFEST_SCHEMA)
             .coalesce(1).write.mode("append").parquet(self._manifest_path(name)))
            self._remove_own(name, set(known.schemas) - used)
        return todo

    def _remove_own(self, name: str, loads: set[str]) -> None:
        """Delete the folders of ``loads`` that this store wrote itself."""
        for load in loads & self._own_loads:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{LOAD}={load}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
            self._own_loads.remove(load)

    def read_periods(self, name: str, columns: list[str], periods: Iterable[int],
                     period: str = "season") -> DataFrame:
        """Read periods of a table back in column order; the period filter prunes partitions."""
        return self.read_table(name).where(F.col(period).isin(sorted({int(p) for p in periods}))).select(*columns)
