"""Download files with their own column order, neighbouring stations, emptied years and changed inputs."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from swelter.sources.sinks import write_extract


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_an_extract_of_many_parts_is_one_file(spark):
    path = new_folder() + "/x"
    write_extract(spark.range(5000).repartition(7).repartitionByRange(5, "id"), path, ("id",))
    with open(f"{path}/part-all.csv") as text:
        assert text.read().split() == ["id", *map(str, range(5000))]
