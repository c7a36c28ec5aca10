"""Readers for raw station tables.

Every reader declares its schema, so a malformed file fails loudly instead of
silently changing column types, and the Parquet scan only decodes the columns
a query keeps (column pruning) and the row groups its filters allow
(predicate pushdown).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swelter.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` (Parquet) from ``base_dir`` with its declared schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def input_version(spark: SparkSession, base_dir: str, names: Iterable[str] = tuple(schemas.RAW_TABLES)) -> str:
    """A text that changes when files of the raw tables ``names`` under ``base_dir`` are added, removed or replaced."""
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    folder = hadoop.fs.Path(base_dir)
    files = folder.getFileSystem(conf)
    found = []
    for name in sorted(names):
        path = hadoop.fs.Path(table_path(base_dir, name))
        if files.exists(path):
            size = files.getContentSummary(path)
            found.append(f"{name}:{files.getFileStatus(path).getModificationTime()}:{size.getLength()}:{size.getFileCount()}")
    return " ".join(found)


def read_feed_csv(spark: SparkSession, *folders: str | list[str]) -> DataFrame:
    """Read station reports downloaded as delimited text with a header line.

    Each folder (or file) has a column order of its own, taken from its header;
    columns of the live feed that it lacks are null and others are ignored.
    A list of files in place of a folder shares one header. Files that differ from
    their folder's header fail instead of mixing up columns. Values stay text, so the sentinel ``M`` survives until parsing;
    quoted values may hold commas, quotes (doubled) and line breaks.
    """
    options = {"header": True, "escape": '"', "multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    wanted = schemas.OBSERVATIONS.fields
    tables = []
    for folder in folders:
        header = spark.read.options(**options).csv(folder).columns
        text = spark.read.options(**options).schema(", ".join(f"`{name}` string" for name in header)).csv(folder)
        tables.append(text.select(*[(F.col(f.name) if f.name in header else F.lit(None)).cast(f.dataType).alias(f.name) for f in wanted]))
    return reduce(DataFrame.unionByName, tables)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read back a table this library wrote; with its ``schema`` also if it has no rows."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
