"""A folder of tables written as immutable snapshots and appended batches.

Parquet files cannot be updated in place, so every change to a table is a new folder:
`<root>/<table>/v=<version>` for snapshots and `<root>/<table>/batch=<name>` for appends.
Spark's `_SUCCESS` marker tells a committed folder from a partial one, and readers only
see committed folders. Writing a version or batch that is already committed is skipped,
which makes replays of a job or stream batch harmless. One writer per store is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # File-system helpers (Hadoop FileSystem, so any cluster store works).
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())

    def committed(self, path: str) -> bool:
        return self._exists(f"{path}/_SUCCESS")

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    # Appended batches.
    def append(self, table: str, df: DataFrame, batch: str, replace: bool = False) -> DataFrame:
        """Write `df` as batch `batch` of `table` and read it back. A committed batch stays as
        it is, unless it is to be replaced because its run never finished."""
        path = f"{self.table_dir(table)}/batch={batch}"
        if replace or not self.committed(path):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def parts(self, table: str, prefix: str = "batch=", exclude: str | None = None) -> list[str]:
        """Committed batch folders of `table`, leaving out batch `exclude` if given."""
        base = self.table_dir(table)
        skip = None if exclude is None else f"batch={exclude}"
        return [f"{base}/{name}" for name in self._children(base)
                if name.startswith(prefix) and name != skip and self.committed(f"{base}/{name}")]

    def read_appended(self, table: str, schema=None, exclude: str | None = None) -> DataFrame | None:
        paths = self.parts(table, exclude=exclude)
        if not paths:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    # Snapshots.
    def version_path(self, table: str, version: int) -> str:
        return f"{self.table_dir(table)}/v={version:010d}"

    def write_version(self, table: str, df: DataFrame, version: int, replace: bool = False) -> DataFrame:
        """Write snapshot `version` of `table` (overwriting a partial attempt) and read it back.
        A committed snapshot stays as it is, unless it is to be replaced because its run never
        finished."""
        path = self.version_path(table, version)
        if replace or not self.committed(path):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def read_version(self, table: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self.version_path(table, version))

    def versions(self, table: str) -> list[int]:
        base = self.table_dir(table)
        return [int(n[2:]) for n in self._children(base)
                if n.startswith("v=") and self.committed(f"{base}/{n}")]
