"""Table storage for job outputs.

Each ``save`` writes a complete new version of a table into its own folder
and only then records that version in a small append-only log, also written
by Spark. Readers always take the newest logged version, so a failed or
half-finished write is never visible, reruns replace the previous version,
and several tables can be published together in one log write (see
:meth:`TableStore.publish`). Old versions are left in place for the
operator's own retention policy; nothing here deletes files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.session import new_run_id, warehouse_dir

_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version", T.StringType(), False),
])


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a given Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class TableStore:
    """Versioned Parquet tables under one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def default(cls, spark: SparkSession, area: str = "loanlens") -> "TableStore":
        """The store under the session's warehouse folder."""
        return cls(spark, f"{warehouse_dir(spark)}/{area}")

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_versions"

    def table_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/version={version}"

    def write_version(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new, not yet visible version of ``name``.

        Versions are named by time, but always after the current one, whatever this machine's clock says.
        """
        version, current = new_run_id(), self.current_version(name)
        if current and version <= current:
            version = f"{current}~{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_path(name, version))
        return version

    def publish(self, versions: dict[str, str]) -> None:
        """Make the given table versions current, all in one log write."""
        rows = [(name, version) for name, version in versions.items()]
        (self.spark.createDataFrame(rows, _LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self._log_path))

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new current version of ``name``; return its path."""
        version = self.write_version(df, name, partition_by)
        self.publish({name: version})
        return self.table_path(name, version)

    def current_version(self, name: str) -> str | None:
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None     # no table was ever published under this root
        row = log.where(F.col("table_name") == name).agg(F.max("version")).first()
        return row[0] if row else None

    def load(self, name: str) -> DataFrame:
        """Scan the current version of ``name`` (read-only)."""
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"no table {name!r} under {self.root}")
        return self.spark.read.parquet(self.table_path(name, version))
