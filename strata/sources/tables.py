"""Named tables kept as versioned folders, replaced whole without losing the old copy.

A write goes to a fresh folder ``<root>/<name>/<version>``; Spark's job
commit drops a ``_SUCCESS`` marker there only when every task has
succeeded.  Readers take the newest committed version, so a failed or
interrupted write leaves the previous table readable, and nothing is
deleted or overwritten in place.  Older versions are kept for rollback;
``stale_versions`` lists them for the table owner's retention job.

A reader that lists the folder while a commit lands may still see the
previous version, which is acceptable for a batch pipeline that runs its
steps in order; readers of the catalog name switch in one catalog update.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.storage import warehouse_dir

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when it does not exist."""
    fs, jpath = _hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def new_version(run_id: str | None = None) -> str:
    """A version name that sorts after every earlier one of the same store, whatever run it belongs to."""
    stamp = f"v{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
    return f"{stamp}-{run_id}" if run_id else stamp


def run_of(version: str) -> str | None:
    """The run id in a version name."""
    return version.split("-", 2)[2] if version.count("-") > 1 else None


@dataclass(frozen=True)
class WriteResult:
    name: str
    path: str
    rows: int | None


class TableStore:
    """Versioned tables under one root folder.

    Each write also names the new version: as a temporary view by default, or,
    with ``catalog=True``, as an external catalog table whose location is moved
    to the new version (``ALTER TABLE ... SET LOCATION``), so the name persists
    in a shared metastore and readers switch in one catalog update.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", catalog: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.catalog = catalog

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_versions(self, name: str) -> list[str]:
        base = self.table_dir(name)
        return [
            v for v in list_subdirs(self.spark, base)
            if path_exists(self.spark, f"{base}/{v}/{SUCCESS_MARKER}")
        ]

    def current_path(self, name: str, run_id: str | None = None) -> str | None:
        """Folder of the newest committed version, or of run ``run_id`` when given.

        Versions are checked from the newest down, so the usual case costs one
        listing and one marker lookup however many versions are kept.
        """
        base = self.table_dir(name)
        versions = list_subdirs(self.spark, base)
        if run_id is not None:
            versions = [v for v in versions if run_of(v) == run_id]
        for version in reversed(versions):
            if path_exists(self.spark, f"{base}/{version}/{SUCCESS_MARKER}"):
                return f"{base}/{version}"
        return None

    def stale_versions(self, name: str, keep: int = 2) -> list[str]:
        """Folders of all but the newest ``keep`` committed versions, oldest first.

        Nothing is deleted here: the list is for the table owner's retention job,
        which decides when old copies are no longer needed for rollback.
        """
        versions = self.committed_versions(name)
        return [f"{self.table_dir(name)}/{v}" for v in versions[:max(len(versions) - keep, 0)]]

    def read(self, name: str, run_id: str | None = None) -> DataFrame | None:
        path = self.current_path(name, run_id)
        if path is None:
            return None
        return self.spark.read.format(self.fmt).load(path)

    def write(
        self,
        df: DataFrame,
        name: str,
        run_id: str | None = None,
        partition_by: list[str] | None = None,
    ) -> WriteResult:
        """Write ``df`` as a new version of ``name`` and point the name at it.

        The row count comes from an observation taken during the write, so
        the data is read once.
        """
        path = f"{self.table_dir(name)}/{new_version(run_id)}"
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        rows = obs.get.get("rows")
        # A partitioned write of no rows leaves no file to take the columns from
        self.register(name, path, df.schema if rows == 0 else None)
        log.info("wrote table %s: %s rows at %s", name, rows, path)
        return WriteResult(name, path, rows)

    def catalog_name(self, name: str) -> str:
        """``name`` with its catalog and database, which a temporary view of that name can't hide."""
        parts = self.spark.catalog.currentCatalog(), self.spark.catalog.currentDatabase(), name
        return ".".join("`" + part.replace("`", "``") + "`" for part in parts)

    def register(self, name: str, path: str, schema: StructType | None = None) -> None:
        if not self.catalog:
            reader = self.spark.read.format(self.fmt)
            (reader.schema(schema) if schema else reader).load(path).createOrReplaceTempView(name)
            return
        quoted = self.catalog_name(name)
        location = path.replace("'", "\\'")
        if self.spark.catalog.tableExists(quoted):
            table = self.spark.catalog.getTable(quoted)
            if (table.tableType or "").upper() != "EXTERNAL":
                raise RuntimeError(f"{name} is a managed table; its data would be replaced in place")
            self.spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {quoted}")
        else:
            self.spark.sql(f"CREATE TABLE {quoted} USING {self.fmt} LOCATION '{location}'")

    def write_and_read(self, df: DataFrame, name: str, run_id: str | None = None,
                       partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return the committed table."""
        result = self.write(df, name, run_id, partition_by)
        return self.spark.read.format(self.fmt).load(result.path)


def warehouse(spark: SparkSession, catalog: bool | None = None) -> TableStore:
    """The layered tables of this session.

    With ``catalog``, or ``spark.strata.catalog`` set to true, the names are kept as catalog
    tables, which later sessions on the same metastore can read.
    """
    if catalog is None:
        catalog = spark.conf.get("spark.strata.catalog", "false").lower() == "true"
    return TableStore(spark, warehouse_dir(spark), catalog=catalog)


def write_table(df: DataFrame, name: str, path: str, format: str = "parquet", catalog: bool = False) -> WriteResult:
    """Replace table ``name`` kept under folder ``path`` with the rows of ``df``."""
    return TableStore(df.sparkSession, path, format, catalog).write(df, name)


def read_table(spark: SparkSession, name: str, path: str | None = None, format: str = "parquet"):
    """Scan a table: the newest committed version under ``path``, else a catalog table."""
    if path is not None:
        return TableStore(spark, path, format).read(name)
    return spark.read.table(name)
