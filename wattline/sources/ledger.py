"""Tables that change together: readers see the last finished run, never half of one.

A run writes the new content of the partitions it changes into folders of its own and then publishes one small file that
names, for every table, the folders that now hold its partitions. Nothing that is being read is overwritten, so a run that
stops early leaves the tables as they were, and running it again is all the recovery there is. One job may write at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.sources.tables import remove_path


class Ledger:
    """The tables under ``path``, each cut into partitions by the columns ``by`` that its rows carry.

    ``month`` is made from ``ts`` where it is missing. Rows without the columns ``by``, such as reports, are one partition.
    Partitions that this object wrote and replaced are deleted one run later; those of earlier processes stay for whoever
    keeps the storage.
    """

    def __init__(self, spark: SparkSession, path: str, by: tuple[str, ...] = ("month",)):
        self.spark, self.path, self.by = spark, path.rstrip("/"), by
        self._made: set[str] = set()
        self._replaced: set[str] = set()

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _published(self) -> list[str]:
        fs, files = self._fs(f"{self.path}/runs/*.json")
        return sorted(s.getPath().toString() for s in fs.globStatus(files) or [])

    def _current(self) -> dict:
        """The last published run: its name and note, and {table: {partition: [folders]}}."""
        files = self._published()
        if not files:
            return {"run": None, "note": None, "tables": {}}
        fs, p = self._fs(files[-1])
        stream = fs.open(p)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def last_run(self) -> str | None:
        return self._current()["run"]

    def note(self):
        """What the last run left for the next one."""
        return self._current()["note"]

    def has(self, table: str) -> bool:
        return table in self._current()["tables"]

    def parts(self, table: str) -> list[str]:
        """The table's partitions, written as ``month=2025-01``."""
        return sorted(self._current()["tables"].get(table, {}))

    def read(self, table: str, schema: T.StructType | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """The table, or only the partitions ``parts`` of it; without rows it needs its ``schema``."""
        held = self._current()["tables"].get(table, {})
        wanted = held if parts is None else [p for p in parts if p in held]
        paths = [f"{self.path}/{folder}/{part}".rstrip("/") for part in wanted for folder in held[part]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def cut(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the partition columns that can be made for them."""
        if "month" in self.by and "month" not in rows.columns and "ts" in rows.columns:
            rows = rows.withColumn("month", F.date_format("ts", "yyyy-MM"))
        return rows

    def touched(self, rows: DataFrame) -> list[str]:
        """The partitions that ``rows`` fall in."""
        found = self.cut(rows).select(*self.by).distinct().collect()
        return sorted("/".join(f"{c}={v}" for c, v in zip(self.by, r)) for r in found)

    def _write(self, table: str, rows: DataFrame, spread: int) -> dict[str, str]:
        folder, rows = f"data/{table}/{uuid.uuid4().hex}", self.cut(rows)
        if not set(self.by) <= set(rows.columns):
            rows.write.parquet(f"{self.path}/{folder}")
            return {"": folder}
        keys = [F.col(c) for c in self.by]
        if spread > 1:
            keys.append(F.pmod(F.xxhash64(*rows.columns), F.lit(spread)))
        rows.repartition(*keys).write.partitionBy(*self.by).parquet(f"{self.path}/{folder}")
        fs, leaves = self._fs(f"{self.path}/{folder}/" + "/".join(f"{c}=*" for c in self.by))
        depth = len(self.by)
        return {"/".join(s.getPath().toString().split("/")[-depth:]): folder for s in fs.globStatus(leaves) or []}

    def _name(self, number: int, state: dict) -> None:
        """Put ``state`` in place as one file, which no one sees before it is complete."""
        fs, final = self._fs(f"{self.path}/runs/{number:010d}.json")
        _, draft = self._fs(f"{self.path}/runs/{uuid.uuid4().hex}.draft")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another job published to {self.path} at the same time")

    def publish(self, run: str, replace: dict[str, DataFrame] | None = None, append: dict[str, DataFrame] | None = None,
                note=None, spread: int = 1, anew: dict[str, DataFrame] | None = None) -> None:
        """Make a run's changes to all its tables visible at once.

        ``replace`` holds the whole new content of every partition that it touches, ``append`` rows to add,
        ``anew`` whole new tables; the frames may read these same tables. ``spread`` cuts each partition's rows over so many tasks.
        """
        state, number = self._current(), len(self._published()) + 1
        tables, gone = state["tables"], set()
        for frames, keeps in ((anew or {}, False), (replace or {}, False), (append or {}, True)):
            for table, rows in frames.items():
                held, written = tables.setdefault(table, {}), self._write(table, rows, spread)
                if frames is anew:
                    gone |= {f"{f}/{part}" for part, folders in held.items() for f in folders}
                    held.clear()
                for part, folder in written.items():
                    old = held.get(part, [])
                    held[part] = [*old, folder] if keeps else [folder]
                    gone |= set() if keeps else {f"{f}/{part}" for f in old}
                    self._made.add(f"{folder}/{part}")
        self._name(number, {"run": run, "note": note, "tables": tables})
        for leaf in self._replaced & self._made:
            remove_path(self.spark, f"{self.path}/{leaf}")
        self._made -= self._replaced
        self._replaced = gone
