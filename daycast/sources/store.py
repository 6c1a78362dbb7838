"""A versioned Parquet table store on any Hadoop-compatible file system.

Each named table is a folder holding one sub-folder per committed version
(``v00000001``, ``v00000002`` …).  A write goes to a new version folder and
counts only once Spark has written its ``_SUCCESS`` marker, so

* an overwrite never deletes the rows it replaces before the new rows are
  complete, and a failed or interrupted write leaves the previous version
  readable;
* readers never see a half-written table;
* a table can be rewritten from a frame that reads its own current version.

Older versions stay on storage (a history of the table); removing them is a
retention decision for whoever runs the store.  One writer per table is
assumed, as for the nightly jobs.  Table properties (key, description,
tags) live beside the versions as a small JSON table.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{8})$")


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, models_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # Saved models may live apart from the tables, so that stores built
        # from the same rows can share a fitted model.
        self.models_root = (models_root or f"{self.root}/_models").rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- layout ---------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/v{version:08d}"

    def versions(self, name: str) -> list[int]:
        """Committed versions of a table, oldest first."""
        base = self._Path(self.table_path(name))
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory() and self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def _next_version(self, name: str) -> int:
        base = self._Path(self.table_path(name))
        if not self._fs.exists(base):
            return 1
        used = [0]
        for status in self._fs.listStatus(base):
            m = _VERSION.match(status.getPath().getName())
            if m:
                used.append(int(m.group(1)))
        return max(used) + 1

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def current_version(self, name: str) -> int | None:
        v = self.versions(name)
        return v[-1] if v else None

    # -- reads and writes -----------------------------------------------------
    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Every row and column of the newest (or the given) committed version."""
        if version is None:
            version = self.current_version(name)
        if version is None:
            raise KeyError(f"table {name!r} does not exist in {self.root}")
        return self.spark.read.parquet(self.version_path(name, version))

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Replace the table's contents with ``df``; returns the new version."""
        version = self._next_version(name)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.version_path(name, version))
        return version

    def append(self, name: str, df: DataFrame) -> int:
        """Add rows: the new version holds the current rows plus ``df``.

        Meant for small, bounded tables such as a model registry, where a
        full rewrite keeps every version self-contained.
        """
        if self.exists(name):
            current = self.read(name)
            df = current.unionByName(df, allowMissingColumns=True)
        return self.overwrite(name, df)

    def create_if_absent(self, name: str, schema: T.StructType, properties: Mapping[str, str] | None = None) -> bool:
        """Create an empty table with ``schema`` unless one exists; True if created.

        Properties that an interrupted creation left out are added.
        """
        if self.exists(name):
            if properties and not self.has_properties(name):
                self.set_properties(name, properties)
            return False
        empty = self.spark.createDataFrame([], schema)
        self.overwrite(name, empty.coalesce(1))
        if properties:
            self.set_properties(name, properties)
        return True

    # -- properties -----------------------------------------------------------
    def _properties_path(self, name: str) -> str:
        return f"{self.table_path(name)}/_properties"

    def set_properties(self, name: str, properties: Mapping[str, str]) -> None:
        rows = [(str(k), str(v)) for k, v in properties.items()]
        frame = self.spark.createDataFrame(rows, "property string, value string")
        frame.coalesce(1).write.mode("overwrite").json(self._properties_path(name))

    def has_properties(self, name: str) -> bool:
        """Whether the table's properties were written to the end."""
        return self._fs.exists(self._Path(f"{self._properties_path(name)}/_SUCCESS"))

    def properties(self, name: str) -> DataFrame:
        """The table's properties as rows of (property, value)."""
        path = self._properties_path(name)
        if not self._fs.exists(self._Path(path)):
            return self.spark.createDataFrame([], "property string, value string")
        return self.spark.read.schema("property string, value string").json(path)

    # -- small text markers ---------------------------------------------------
    def _marker_path(self, name: str):
        return self._Path(name if "/" in name else f"{self.root}/_markers/{name}")

    def read_marker(self, name: str) -> str | None:
        """Text of a commit marker (a name, or a full path), or None if never written."""
        path = self._marker_path(name)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            line = reader.readLine()
            return line if line is not None else ""
        finally:
            stream.close()

    def write_marker(self, name: str, text: str) -> None:
        """Write a one-line commit marker (replacing an earlier one)."""
        path = self._marker_path(name)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        out = fs.create(path, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
