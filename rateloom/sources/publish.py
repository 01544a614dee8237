"""Publishing under names of the catalog, which every session can read.

Staging is published as views, marts as tables replaced in full.  There is no
transactional table format here, so a mart is replaced by writing a complete
new version folder ``<warehouse>/<name>/v=<stamp>`` and only then moving the
catalog's table to it.  Readers see the old mart or the new one, never a mix;
a session that has read the old one sees the new one after ``REFRESH TABLE``.
Old versions are kept; retention is left to the warehouse's own housekeeping.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from rateloom.session import hadoop_path


def publish_view(spark: SparkSession, name: str, statement: str) -> None:
    """Make ``name`` a view of ``statement``, which runs whenever it is read, under
    the settings of the reading session."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")


def _version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"v={stamp}-{uuid.uuid4().hex[:8]}"


def published_versions(spark: SparkSession, warehouse: str, name: str) -> list[str]:
    """Complete versions of mart ``name``, oldest first."""
    fs, base = hadoop_path(spark, f"{warehouse.rstrip('/')}/{name}")
    done = fs.globStatus(base.suffix("/v=*/_SUCCESS")) or []
    return sorted(status.getPath().getParent().toString() for status in done)


def publish_table(spark: SparkSession, df: DataFrame, warehouse: str, name: str) -> str:
    """Write ``df`` as a new complete version of mart ``name``, move the
    catalog's table ``name`` to it and return its location."""
    path = f"{warehouse.rstrip('/')}/{name}/{_version_name()}"
    df.write.mode("errorifexists").parquet(path)
    register_table(spark, name, path)
    return path


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Make ``name`` the table of the Parquet files at ``path``."""
    if spark.catalog.tableExists(name) and spark.table(name).schema != spark.read.parquet(path).schema:
        spark.sql(f"DROP TABLE {name}")  # leaves the files of an external table
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def read_published(
    spark: SparkSession, warehouse: str, name: str, missing_ok: bool = False
) -> DataFrame | None:
    """The newest complete version of mart ``name``; with ``missing_ok`` None if
    there is none yet."""
    versions = published_versions(spark, warehouse, name)
    if not versions and missing_ok:
        return None
    if not versions:
        raise FileNotFoundError(f"no published version of {name} under {warehouse}")
    return spark.read.parquet(versions[-1])
