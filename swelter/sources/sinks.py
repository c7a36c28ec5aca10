"""Writers for tables and reader-facing extracts.

Tables are Parquet, replaced as a whole on each run (``overwrite``) so a rerun
never appends a second copy; partitioned tables can instead replace only the
partitions present in the new data. Extracts for people are delimited text
with a header, written in parallel in key order and then joined into one file.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    replace_partitions_only: bool = False,
    cluster_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    ``partition_by`` lays out one folder per value (for example ``year``) so
    later filters on it skip whole folders. Rows are range-partitioned on the
    partition columns followed by ``sort_within`` (for example ``station,
    date``): a busy year is split over many tasks instead of landing in one,
    each task writes files for a contiguous key range, and rows are sorted
    inside each file. With ``replace_partitions_only`` only the partitions
    that appear in ``df`` are replaced (dynamic overwrite).

    With ``partition_by`` but no ``sort_within`` the rows are written by the
    tasks that hold them, without a shuffle (for a low-cardinality column such
    as a source name, where ranges would collapse into a few tasks).
    Without ``partition_by``, ``cluster_by`` hash-partitions the rows on those
    keys (no sampling pass) and each task writes one file sorted by
    ``sort_within``; with neither, tasks write their rows as they are.
    """
    out = df
    keys = [*partition_by, *sort_within]
    if partition_by and sort_within:
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    elif cluster_by:
        out = out.repartition(*cluster_by).sortWithinPartitions(*sort_within)
    elif sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        writer = writer.option("partitionOverwriteMode", "dynamic" if replace_partitions_only else "static")
    writer.parquet(path)


def write_buckets(df: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Write ``df`` in hash buckets of ``keys``, one sorted file each, and read it back.

    Joins on exactly these keys then leave this side where it is. Only a catalog
    table tells Spark about buckets, so one named after ``folder`` points to the
    files; writing again lets it point to new files and leaves the old ones alone.
    There are as many buckets as shuffle partitions; with fewer, Spark would shuffle both sides.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"buckets_{hashlib.sha1(folder.encode()).hexdigest()[:16]}"
    writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    writer.mode("overwrite").option("path", f"{folder}/{uuid.uuid4().hex}").saveAsTable(table, format="parquet")
    return spark.table(table)


def write_extract(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write ``df`` as one delimited text file with a header in folder ``path``, in key order.

    Rows are range-partitioned on ``order_by`` and each task writes the text of
    one contiguous key range. The storage system then joins them behind the header; where
    it can't, their bytes are copied one after the other into a single file.
    """
    spark = df.sparkSession
    out = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by) if order_by else df
    parts = f"{path}/_parts-{uuid.uuid4().hex}"
    out.write.option("header", False).csv(parts)
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    folder, target = hadoop.fs.Path(parts), hadoop.fs.Path(f"{path}/part-all.csv")
    files = folder.getFileSystem(conf)
    header = bytearray(",".join(df.columns) + "\n", "utf-8")
    found = [s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith("part-") and s.getLen()]
    found.sort(key=lambda p: p.getName())

    def begun():
        whole = files.create(target, True)
        whole.write(header)
        return whole

    begun().close()
    if found and not joined_in_place(spark, files, target, found):
        whole = begun()
        for name in found:
            part = files.open(name)
            hadoop.io.IOUtils.copyBytes(part, whole, conf, False)
            part.close()
        whole.close()
    files.delete(folder, True)


def joined_in_place(spark: SparkSession, files, target, parts: list) -> bool:
    """Append the files ``parts`` to ``target`` where the storage system can do so without moving a byte."""
    listed = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Path, len(parts))
    for i, part in enumerate(parts):
        listed[i] = part
    try:
        files.concat(target, listed)
    except UnsupportedOperationException:
        return False
    return True


def write_extract_per_key(df: DataFrame, path: str, key: str, order_by: Sequence[str]) -> None:
    """Write one delimited text file with a header for each value of ``key``, rows in ``order_by``.

    Files lie in one folder per value, named by the column ``file_<key>``.
    """
    out = df.withColumn(f"file_{key}", F.col(key)).repartition(key)
    # Writing by folder needs rows in the order of folders, and keeps this one because it begins so.
    out = out.sortWithinPartitions(f"file_{key}", *order_by)
    out.write.mode("overwrite").partitionBy(f"file_{key}").option("header", True).csv(path)
