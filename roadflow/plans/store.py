"""Stored tables of the three layers under one root folder.

Layout: ``<root>/<table>/version-NNNNNN/`` holds a table's Parquet files.
A whole-table write goes to a new version folder; readers use the newest
version that Spark committed (it holds ``_SUCCESS``), so a failed write leaves
the previous version readable, and the old version is removed only after the
new one is complete.  Partition updates (one day's raw rows, the fact and marts
of a few dates) overwrite only the partitions present in the written frame,
through Spark's dynamic partition overwrite, inside the current version.
Columns that follow from others can be kept as a rule in the recorded schema
instead of in every row; readers get them like any other column.

File operations use Hadoop's FileSystem API, so the root may live on any file
system Spark can write.  Only folders that carry this store's marker file are
ever removed.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

MARKER = "_roadflow_table"
VERSION_PREFIX = "version-"
SCHEMA_FILE = "_roadflow_schema.json"
RULE = "rule"  # in a field's metadata: the SQL expression that gives the column


class SchemaChangeError(ValueError):
    """A write would change a stored table's columns or types."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._published: set[str] = set()

    # Paths ----------------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _versions(self, name: str) -> list[str]:
        folder = self._Path(self.table_dir(name))
        if not self._fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(folder) if s.isDirectory()]
        return sorted(n for n in names if n.startswith(VERSION_PREFIX))

    def current_path(self, name: str) -> str | None:
        """Folder of the newest committed version, or None when the table is absent."""
        for version in reversed(self._versions(name)):
            path = f"{self.table_dir(name)}/{version}"
            if self._exists(f"{path}/_SUCCESS"):
                return path
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    # Reads ----------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The table's current version, read with its recorded schema (so an
        empty table reads back as an empty frame with its columns)."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} does not exist under {self.root}")
        reader = self.spark.read.option("basePath", path)
        schema = self._read_schema(path)
        if schema is None:
            return reader.parquet(path)
        rules = self._rules(schema)
        stored = reader.schema(StructType([f for f in schema.fields if f.name not in rules])).parquet(path)
        return stored.withColumns({c: F.expr(rule) for c, rule in rules.items()}).select(*schema.names) if rules else stored

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def publish(self, names: Sequence[str]) -> None:
        """Make tables readable by name in the session's SQL; the names follow this store's later writes."""
        self._published.update(names)
        for name in names:
            self._show(name)

    def _show(self, name: str) -> None:
        if name in self._published:
            self.read(name).createOrReplaceTempView(name)

    # Writes ---------------------------------------------------------------------
    def _mark(self, name: str) -> None:
        marker = self._Path(f"{self.table_dir(name)}/{MARKER}")
        if not self._fs.exists(marker):
            self._fs.create(marker, True).close()

    @staticmethod
    def _rules(schema: StructType | None) -> dict[str, str]:
        return {f.name: f.metadata[RULE] for f in (schema or StructType()).fields if RULE in f.metadata}

    def _write_schema(self, path: str, df: DataFrame, partition_by: Sequence[str], rules: Mapping[str, str]) -> None:
        fields = [
            StructField(f.name, f.dataType, f.nullable, {RULE: rules[f.name]}) if f.name in rules else f
            for f in df.schema.fields if f.name not in partition_by
        ]
        fields += [df.schema[c] for c in partition_by]
        self._save_schema(path, StructType(fields))

    def _save_schema(self, path: str, schema: StructType) -> None:
        out = self._fs.create(self._Path(f"{path}/{SCHEMA_FILE}"), True)
        try:
            out.write(bytearray(schema.json().encode("utf-8")))
        finally:
            out.close()

    def _read_schema(self, path: str) -> StructType | None:
        target = self._Path(f"{path}/{SCHEMA_FILE}")
        if not self._fs.exists(target):
            return None
        jvm = self.spark.sparkContext._jvm
        stream = self._fs.open(target)
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return StructType.fromJson(json.loads(text))

    def _next_version(self, name: str) -> str:
        versions = self._versions(name)
        last = int(versions[-1][len(VERSION_PREFIX):]) if versions else 0
        return f"{self.table_dir(name)}/{VERSION_PREFIX}{last + 1:06d}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        keep_schema: bool = False,
        rules: Mapping[str, str] | None = None,
    ) -> str:
        """Replace table ``name`` whole with ``df``; returns the new version folder.

        Columns of ``df`` named in ``rules`` take no space: readers get them from
        their rule, an SQL expression over the other columns.

        With ``keep_schema`` the write is refused (before anything is written)
        when the stored table has other column names or types.
        """
        if keep_schema:
            self.check_schema(name, df)
        self._mark(name)
        target = self._next_version(name)
        rules = rules or {}
        writer = df.drop(*rules).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._write_schema(target, df, partition_by, rules)
        self._drop_older_versions(name, keep=target.rsplit("/", 1)[1])
        self._show(name)
        return target

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> str:
        """Replace only the partitions of ``name`` that ``df`` holds rows for.

        Creates the table when it does not exist yet.
        """
        path = self.current_path(name)
        if path is None:
            return self.write(name, df, partition_by)
        fields = self._with_new_columns(name, df, partition_by)
        (
            df.drop(*self._rules(self._read_schema(path))).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(path)
        )
        if fields is not None:
            self._save_schema(path, fields)
        self._show(name)
        return path

    def _with_new_columns(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> StructType | None:
        """The stored schema with columns that only ``df`` has, or None when it has no new ones.

        A column of another type than the stored one is refused.
        """
        stored = self._read_schema(self.current_path(name)) or self.read(name).schema
        known = {f.name: f.dataType for f in stored.fields}
        for f in df.schema.fields:
            if f.name in known and f.dataType != known[f.name]:
                raise SchemaChangeError(f"{name}: column {f.name} is {known[f.name].simpleString()}, not {f.dataType.simpleString()}")
        new = [f for f in df.schema.fields if f.name not in known]
        kept = [f for f in stored.fields if f.name not in partition_by]
        return StructType([*kept, *new, *(stored[c] for c in partition_by)]) if new else None

    def _partition_files(self, path: str, column: str, value) -> set[str] | None:
        text = value.isoformat() if hasattr(value, "isoformat") else str(value)
        folder = self._Path(f"{path}/{column}={text}")
        return {s.getPath().getName() for s in self._fs.listStatus(folder)} if self._fs.exists(folder) else None

    def replace_partitions(self, name: str, df: DataFrame, column: str, values) -> None:
        """Make partitions ``column=v`` for every ``v`` in ``values`` hold exactly
        the rows of ``df`` (a value without rows in ``df`` ends up empty)."""
        values = list(values)
        if not values:
            return
        path = self.current_path(name)
        before = {v: self._partition_files(path, column, v) for v in values} if path else {}
        self.overwrite_partitions(name, df, (column,))
        for value, files in before.items():
            # A partition that got rows has new files; one that kept its files got none.
            if files is not None and self._partition_files(path, column, value) == files:
                text = value.isoformat() if hasattr(value, "isoformat") else str(value)
                self._fs.delete(self._Path(f"{path}/{column}={text}"), True)
        self._show(name)

    def is_partitioned(self, name: str, column: str) -> bool:
        """Whether the current version has folders by ``column``; true for a table without rows or files."""
        path = self.current_path(name)
        found = [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))] if path else []
        return any(f.startswith(f"{column}=") for f in found) or not any(f.endswith(".parquet") for f in found)

    def bytes_of(self, name: str, column: str | None = None, values: Sequence = ()) -> int:
        """Stored size of a table's current version, or of its partitions ``column=v`` for ``v`` in ``values``."""
        path = self.current_path(name)
        folders = [path] if column is None else [f"{path}/{column}={v}" for v in values]
        return sum(self._fs.getContentSummary(self._Path(f)).getLength() for f in folders if self._exists(f))

    def append(self, name: str, df: DataFrame) -> str:
        """Append rows to a small log table (created on first use)."""
        path = self.current_path(name)
        if path is None:
            return self.write(name, df)
        df.drop(*self._rules(self._read_schema(path))).write.mode("append").parquet(path)
        self._show(name)
        return path

    def check_schema(self, name: str, df: DataFrame) -> None:
        stored = self.read_or_none(name)
        if stored is None:
            return
        old = [(f.name, f.dataType.simpleString()) for f in stored.schema.fields]
        new = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
        if sorted(old) != sorted(new):
            raise SchemaChangeError(f"{name}: stored schema {old} differs from {new}")

    # Removal --------------------------------------------------------------------
    def _drop_older_versions(self, name: str, keep: str) -> None:
        for version in self._versions(name):
            if version < keep:
                self._fs.delete(self._Path(f"{self.table_dir(name)}/{version}"), True)

    def drop(self, name: str) -> bool:
        """Remove a table this store created; returns whether it existed."""
        existed = self.exists(name)
        folder = self.table_dir(name)
        if self._exists(f"{folder}/{MARKER}"):
            self._fs.delete(self._Path(folder), True)
        if name in self._published:
            self.spark.catalog.dropTempView(name)
            self._published.discard(name)
        return existed
