"""Stored tables that change in steps, all at once.

Jobs that run again and again (per micro-batch, per day) keep their results and
what they must remember in :class:`StepTables`. A step first writes new files and
then publishes a version, one small file that names the files of every table:

* readers see one whole version, before or after a step but nothing in between;
* a step that was published isn't done again, and files of a step that broke off
  are never named, so a repeated step changes nothing;
* a table may be cut into parts (a day, a hash of its key), and a step rewrites
  only the parts that it touches;
* files that were added one by one are merged as they add up, so their number
  follows the size of the table and not the number of steps.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Part of a table that isn't cut.
WHOLE = ""

#: Parts of tables cut by a hash of their key; fixed once a table exists.
PARTS = 16

#: Additions that a part may hold before they are merged, and bytes per merged file.
ADDITIONS, FILE_BYTES = 8, 128 << 20

#: Stored files of one part: ``[folder, bytes]`` each, oldest first.
Files = dict[str, list[list]]


class StepTables:
    """The tables below ``folder``. One job writes them, any number may read.

    Files that a merge or a replacement has made useless are deleted two versions
    later if this object wrote them; those of earlier runs are left alone.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._fs = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        self._stale: list[list[str]] = [[], []]
        self._fresh: list[str] = []
        self._load()

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def _list(self, name: str) -> list[str]:
        path = self._path(name)
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def _load(self) -> None:
        self._number, self.step, self.notes = 0, -1, {}
        self._tables: dict[str, Files] = {}
        while names := [n for n in self._list("versions") if n.endswith(".json")]:
            newest = max(names)
            try:
                stream = self._fs.open(self._path(f"versions/{newest}"))
            except Py4JJavaError:  # replaced since it was listed
                continue
            stored = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
            self._number, self.step, self.notes, self._tables = (
                int(newest.split(".")[0]), stored["step"], stored["notes"], stored["tables"]
            )
            return

    def files(self, table: str) -> dict[str, list[str]]:
        """Folders that hold each part of ``table``."""
        return {part: [folder for folder, _ in files] for part, files in self._tables.get(table, {}).items()}

    def read(self, table: str, schema: str | StructType, parts: Iterable[str] | None = None) -> DataFrame:
        """``table``, or some of its parts, in the version last published."""
        files = self.files(table)
        return self._scan([f for part in (files if parts is None else parts) for f in files.get(part, [])], schema)

    def _scan(self, folders: list[str], schema: str | StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.folder}/{folder}" for folder in folders))

    def write(self, rows: DataFrame, by: str | None = None) -> Files:
        """Store ``rows`` for a version to come; ``by`` names the column with
        their part, which is not kept."""
        folder = f"data/{uuid.uuid4().hex}"
        writer = rows.hint("rebalance", by).write.partitionBy(by) if by else rows.write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{self.folder}/{folder}")
        parts = {n.split("=", 1)[1]: f"{folder}/{n}" for n in self._list(folder) if "=" in n} if by else {WHOLE: folder}
        self._made.update(parts.values())
        self._fresh += parts.values()
        return {part: [[name, self._fs.getContentSummary(self._path(name)).getLength()]] for part, name in parts.items()}

    def stored(self, files: Files, schema: str) -> DataFrame:
        """Rows that :meth:`write` stored."""
        return self._scan([name for entries in files.values() for name, _ in entries], schema)

    def publish(
        self,
        step: int,
        add: dict[str, Files] | None = None,
        replace: dict[str, Files] | None = None,
        drop: dict[str, Iterable[str]] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Switch readers to a version with files added to parts, parts replaced
        or dropped, and ``notes`` changed."""
        before = {name for table in self._tables for files in self.files(table).values() for name in files}
        tables = {table: dict(parts) for table, parts in self._tables.items()}
        for table, parts in (add or {}).items():
            for part, files in parts.items():
                old = tables.setdefault(table, {}).get(part, [])
                tables[table][part] = self._merged([*old, *files])
        for table, parts in (replace or {}).items():
            tables.setdefault(table, {}).update(parts)
        for table, parts in (drop or {}).items():
            for part in parts:
                tables.get(table, {}).pop(part, None)
        version = {"step": step, "notes": {**self.notes, **(notes or {})}, "tables": tables}
        name = f"versions/{self._number + 1:012}"
        out = self._fs.create(self._path(f"{name}.tmp"))
        out.write(bytearray(json.dumps(version).encode()))
        out.close()
        if not self._fs.rename(self._path(f"{name}.tmp"), self._path(f"{name}.json")):
            raise RuntimeError(f"another job writes to {self.folder}")
        self._number, self.step, self.notes, self._tables = self._number + 1, step, version["notes"], tables
        self._made.add(f"{name}.json")

        after = {name for table in tables for files in self.files(table).values() for name in files}
        unused = (before | {*self._fresh}) - after
        self._stale.append([*unused, f"versions/{self._number - 1:012}.json"])
        self._fresh = []
        for name in self._stale.pop(0):
            if name in self._made:
                self._made.discard(name)
                self._fs.delete(self._path(name), True)
                above = name.rsplit("/", 1)[0]
                if above.startswith("data/") and not self._list(above):
                    self._fs.delete(self._path(above), False)

    def _merged(self, files: list[list]) -> list[list]:
        """``files`` with the latest ones merged when they are many, so that each
        is at least as large as all later ones together."""
        if len(files) <= ADDITIONS:
            return files
        first = len(files) - 2
        while first and files[first - 1][1] <= sum(size for _, size in files[first:]):
            first -= 1
        size = sum(size for _, size in files[first:])
        rows = self.spark.read.parquet(*(f"{self.folder}/{name}" for name, _ in files[first:]))
        return files[:first] + self.write(rows.coalesce(1 + size // FILE_BYTES))[WHOLE]

    def fold(
        self, table: str, changes: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame]
    ) -> Files:
        """Merge ``changes`` into a table with one row per key, and return the
        parts touched, to be published as a replacement.

        ``combine`` brings rows with equal keys down to one and may be applied to
        its own results; its columns are those of the table.
        """
        part = F.pmod(F.hash(*keys), F.lit(PARTS))
        fresh = combine(changes)
        schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in fresh.schema)
        written = self.write(fresh.withColumn("_part", part), by="_part")
        known = [p for p in written if p in self._tables.get(table, {})]
        if not known:
            return written
        both = self.stored(written, schema).unionByName(self.read(table, schema, known))
        return self.write(combine(both).withColumn("_part", part), by="_part")
