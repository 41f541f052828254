"""Named Parquet tables under one root folder, replaced by numbered versions.

A table lives at ``<root>/<name>/v=<n>``. Replacing a table writes version
n+1 next to the current one, so a job may read a table while writing its next
contents, and a failed write leaves the previous version readable. The
current version is the highest one whose write committed (``_SUCCESS``).
Appending adds files to the current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop FS, so any shared store works) --
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        p, fs = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def versions(self, name: str) -> list[int]:
        out = []
        for child in self._children(f"{self.root}/{name}"):
            if child.startswith("v=") and child[2:].isdigit():
                if self._exists(f"{self.root}/{name}/{child}/_SUCCESS"):
                    out.append(int(child[2:]))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        v = self.versions(name)
        return f"{self.root}/{name}/v={v[-1]}" if v else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def names(self) -> list[str]:
        return sorted(c for c in self._children(self.root) if self.exists(c))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current contents; an absent table reads as empty with ``schema``."""
        path = self.current_path(name)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} is not stored under {self.root}")
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(path)
        return df if schema is None else df.select(*[f.name for f in schema.fields])

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the table's next version; the old one stays until then.
        ``partition_by`` lays the version out in folders by those columns, so
        readers filtering on them scan only the matching folders."""
        taken = [int(c[2:]) for c in self._children(f"{self.root}/{name}") if c.startswith("v=") and c[2:].isdigit()]
        path = f"{self.root}/{name}/v={max(taken, default=0) + 1}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        path = self.current_path(name)
        if path is None:
            return self.replace(name, df, partition_by)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    # -- versions tied to an external sequence (stream micro-batch ids) --
    def read_as_of(self, name: str, version: int, schema: T.StructType) -> DataFrame:
        """The latest committed version numbered at most ``version``; empty when none."""
        older = [v for v in self.versions(name) if v <= version]
        if not older:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/{name}/v={older[-1]}").select(*schema.fieldNames())

    def write_version(self, name: str, version: int, df: DataFrame) -> str:
        """Write ``df`` as version ``version``, replacing a partial or earlier
        attempt at the same number."""
        path = f"{self.root}/{name}/v={version}"
        df.write.mode("overwrite").parquet(path)
        return path
