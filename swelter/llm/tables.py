"""Reading the text tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.session import output_root


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path nobody has used yet, in the shared folder of the session."""
    return f"{output_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back.

    This cuts the lineage: a lost executor costs a reread of files, not a
    second run of everything before them.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, null as no bytes."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def with_row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that is never null and has no value twice.

    That is the id where it can serve. Otherwise rows get a number in the order of
    their ids, those without id last, and are stored with it, so that it stays the same.
    """
    unclear = docs.groupBy(F.col(id_col).alias("id")).agg(F.count("*").alias("n")).where("id is null or n > 1")
    if unclear.isEmpty():
        return docs, id_col
    # The text's hash spreads rows that share an id, or have none, over the tasks of the sort.
    ordered = docs.sort(F.col(id_col).asc_nulls_last(), F.xxhash64(text_col))
    return stored(ordered.withColumn("__row", F.monotonically_increasing_id()), "numbered"), "__row"


def drop_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not among ``ids``; a null id matches a null id."""
    unwanted = ids.select(F.col(id_col).alias("__unwanted_id"))
    return docs.join(unwanted, docs[id_col].eqNullSafe(unwanted["__unwanted_id"]), "left_anti")
