"""Expose tables to SQL under plain or qualified names.

A plain name becomes a temporary view.  A name in Spark's global temporary
database (``global_temp.table``) becomes a global temporary view, visible to
every session of the application and leaving nothing on disk.  Any other
dotted name ``db.table`` becomes a view in catalog database ``db`` (created if
absent).  SQL text then binds the names with ``IDENTIFIER(:param)`` instead of
splicing them into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.sources.table_store import TableStore


def _quote_path(path: str) -> str:
    return "parquet.`" + path.replace("`", "``") + "`"


def _quote_name(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def register_paths(spark: SparkSession, name: str, paths: list[str]) -> None:
    """Make ``name`` a view over the union of Parquet ``paths``."""
    if not paths:
        raise ValueError(f"no data for {name!r}")
    body = " UNION ALL ".join(f"SELECT * FROM {_quote_path(p)}" for p in paths)
    global_db = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    if "." in name and name.rsplit(".", 1)[0] == global_db:
        spark.sql(f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW {_quote_name(name.rsplit('.', 1)[1])} AS {body}")
    elif "." in name:
        database = name.rsplit(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_name(database)}")
        spark.sql(f"CREATE OR REPLACE VIEW {_quote_name(name)} AS {body}")
    else:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {_quote_name(name)} AS {body}")


def register_frame(name: str, df: DataFrame) -> None:
    """Expose a DataFrame under a plain name (temporary view)."""
    if "." in name:
        raise ValueError("a DataFrame can only be exposed under a plain name")
    df.createOrReplaceTempView(name)


def register_folder(spark: SparkSession, folder: str, tables: list[str], database: str | None = None,
                    suffix: str = "") -> dict[str, str]:
    """Expose ``<folder>/<t>.parquet`` for each table as ``[database.]<t><suffix>``; returns table -> name."""
    names = {}
    for t in tables:
        name = f"{database}.{t}{suffix}" if database else f"{t}{suffix}"
        register_paths(spark, name, [f"{folder.rstrip('/')}/{t}.parquet"])
        names[t] = name
    return names


def register_stored(spark: SparkSession, store: TableStore, table: str, name: str | None = None) -> str:
    """Expose a stored table's current contents; returns the bound name."""
    name = name or table
    register_paths(spark, name, store.live_segments(table))
    return name
