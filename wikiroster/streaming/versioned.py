"""Tables kept as one folder per micro-batch version: ``<root>/v=<batch id>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wikiroster.sources.fs import child_dirs, exists


class VersionedTable:
    """A table whose versions are written whole, one per micro-batch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _versions(self, spark: SparkSession) -> list[int]:
        out = []
        for name in child_dirs(spark, self.root):
            if name.startswith("v=") and exists(spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def latest(self, spark: SparkSession, before: int | None = None) -> int | None:
        vs = [v for v in self._versions(spark) if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, spark: SparkSession, schema: StructType, before: int | None = None) -> DataFrame:
        """The newest committed version (older than ``before``), or an empty table."""
        v = self.latest(spark, before)
        if v is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path(v))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))
