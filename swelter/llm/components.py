"""Connected components whose rounds are kept with the other intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from swelter.llm.tables import stored
from swelter.operators import components


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but the roots."""
    return components.connected(links, lambda edges: stored(edges, "components"))
