"""Lasting tables that change from one version to the next in a single step.

A run writes its new rows to new folders and then publishes one small file that lists, for every table and part (such as a
day), the folder that holds it. Readers follow the latest published file. A run that dies before publishing changes
nothing, and repeating it neither loses nor doubles rows. Two runs that publish the same version can't both succeed.
Folders of earlier versions stay, so that running readers can finish.
"""

from __future__ import annotations

import copy
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.session import join_path

VERSIONS = "_versions"


class VersionedTables:
    """The tables of one target folder, as of its latest version when this object was made."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(conf)
        names = self._names(VERSIONS)
        self.version = max((int(name.removesuffix(".json")) for name in names if name.endswith(".json")), default=0)
        self.parts: dict[str, dict[str, str]] = {}
        if self.version:
            text = spark.read.text(self._file(self.version), wholetext=True).first()[0]
            self.parts = json.loads(text)

    def _file(self, version: int) -> str:
        return join_path(self.root, VERSIONS, f"{version:010}.json")

    def _names(self, folder: str) -> list[str]:
        path = self._path(join_path(self.root, folder))
        return [s.getPath().getName() for s in self._files.listStatus(path)] if self._files.exists(path) else []

    def read(self, table: str, schema: T.StructType | str, parts: set[str] | None = None) -> DataFrame:
        """Rows of a table, or of the given parts only; empty if it has none of them."""
        folders = [join_path(self.root, folder) for part, folder in sorted(self.parts.get(table, {}).items())
                   if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def seen_as(self, parts: dict[str, dict[str, str]]) -> VersionedTables:
        """The same target with these parts as its current ones, to read what is written but not published."""
        other = copy.copy(self)
        other.parts = parts
        return other

    def write(self, table: str, rows: DataFrame, part_by: str | None = None) -> dict[str, str]:
        """Write rows to a new folder, unseen by readers, and return its parts for `publish`."""
        folder = f"{table}-{uuid.uuid4().hex[:12]}"
        if part_by is None:
            rows.write.parquet(join_path(self.root, folder))
            return {"": folder}
        rows.withColumn("part", rows[part_by]).hint("rebalance", "part").write.partitionBy("part").parquet(
            join_path(self.root, folder))
        return {name.partition("=")[2]: f"{folder}/{name}" for name in self._names(folder) if "=" in name}

    def publish(self, changes: dict[str, dict[str, str | None]]) -> None:
        """Make written parts the current ones, all at once; other parts stay as they are, and parts given as None go."""
        parts = {table: {part: folder for part, folder in {**self.parts.get(table, {}), **changes.get(table, {})}.items()
                         if folder is not None} for table in {*self.parts, *changes}}
        draft = self._path(join_path(self.root, VERSIONS, f".{uuid.uuid4().hex}"))
        out = self._files.create(draft)
        out.write(bytearray(json.dumps(parts, indent=1, sort_keys=True).encode()))
        out.close()
        final = self._path(self._file(self.version + 1))
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"another run published version {self.version + 1} of {self.root}; repeat this one")
        self.parts, self.version = parts, self.version + 1
