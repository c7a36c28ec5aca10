"""Named jobs over a folder of raw station tables.

Every job is a function ``(spark, source_dir) -> DataFrame``; derived tables
are written under the session's ``spark.checkpoint.dir``.
"""
