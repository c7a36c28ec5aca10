"""How text filters interact: what each removes depends on the filters applied before it.

Every document becomes a mask of the filters that it fails. Documents with the same
part of the corpus, mask and labels form a cell; a part has at most a few hundred
cells, however many documents there are. Each cell is folded across all orders of the filters
with higher-order functions: along an order, the fold knows which filters came
before, so it tells whether a step removes the cell or finds it gone. The cells'
counts are then added up by part, order and step.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.llm.tables import read_table

FILTERS = "ABCDE"
LEAST_WORDS = 100
# Percentages: distinct words of all words at least, capitals of all characters at most.
LEAST_DISTINCT = 80
MOST_CAPITALS = 10
SYMBOLS = r"[#$%&*|]"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: Column) -> dict[str, Column]:
    """Whether ``text`` fails each filter that looks at one text alone."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": n < LEAST_WORDS,
        "B": 100 * distinct < LEAST_DISTINCT * n,
        "C": 100 * capitals > MOST_CAPITALS * F.length(text),
        "D": text.rlike(SYMBOLS),
    }


def failure_masks(docs: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``part`` and ``mask`` of every row of ``docs``: bit i is set if it fails filter i.

    A null text is empty, a null part an empty string. The last filter fails texts that
    are identical to one with a smaller id anywhere in the table; a row without id is
    neither smaller nor larger than others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    alone = sum((F.when(failed, 1 << FILTERS.index(name)).otherwise(0) for name, failed in text_failures(text).items()), F.lit(0))
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    judged = docs.select(F.col(id_col).alias("doc_id"), part.alias("part"), alone.alias("alone"), F.unhex(F.sha2(text, 256)).alias("digest"))
    # The smallest id of each text: one row per distinct text, joined on ids, so copies don't meet.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = judged.join(firsts, ["doc_id", "digest"], "left")
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    mask = F.col("alone") + F.when(repeated, 1 << FILTERS.index("E")).otherwise(0)
    return marked.select("doc_id", "part", mask.alias("mask"))


def steps_of(order: Column) -> Column:
    """What each filter of ``order`` does to a cell, as an array of structs with the cell's counts.

    The fold carries the filters applied so far as a mask beside the finished steps.
    """
    bits = F.create_map(*[F.lit(x) for i, name in enumerate(FILTERS) for x in (name, 1 << i)])
    shape = "array<struct<filter_order: string, step: int, filter: string, " + ", ".join(f"{name}: bigint" for name in COUNTS) + ">>"

    def apply(done, step):
        name = F.substring(order, step, 1)
        bit = bits[name]
        gone = F.col("mask").bitwiseAND(done["applied"]) != 0
        fails = F.col("mask").bitwiseAND(bit) != 0
        removed = fails & ~gone

        def weight(condition: Column) -> Column:
            return F.when(condition, F.col("n")).otherwise(F.lit(0)).cast("bigint")

        counted = {
            "kept": ~gone & ~fails, "removed": removed, "redundant": fails & gone, "unique_fails": F.col("mask") == bit,
            "good_lost": removed & F.col("good"), "toxic_lost": removed & F.col("toxic"),
        }
        found = F.struct(order.alias("filter_order"), step.alias("step"), name.alias("filter"), *[weight(c).alias(k) for k, c in counted.items()])
        return F.struct((done["applied"] + bit).alias("applied"), F.concat(done["steps"], F.array(found).cast(shape)).alias("steps"))

    start = F.struct(F.lit(0).alias("applied"), F.array().cast(shape).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(len(FILTERS))), start, apply, lambda done: done["steps"])


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``kept`` documents are left after the step; ``removed`` went in it; ``redundant``
    ones fail its filter but were gone before; ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are the removed ones with that label. ``shapley``
    adds up what the step's filter removes over all orders. A document counts as
    good or toxic if any of its labels says so. An empty table gives no rows.
    """
    marks = labels.groupBy(F.col(id_col).alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    labelled = failure_masks(docs, part_col, id_col, text_col).join(marks, "doc_id", "left")
    marked = [F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")]
    cells = labelled.select("part", "mask", *marked).groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("n"))
    orders = F.split(F.lit(",".join("".join(order) for order in permutations(FILTERS))), ",")
    folded = cells.select("part", F.inline(F.flatten(F.transform(orders, steps_of))))
    steps = folded.groupBy("part", "filter_order", "step", "filter").agg(*[F.sum(name).alias(name) for name in COUNTS])
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return steps.select("part", "filter_order", "step", *COUNTS, shapley.alias("shapley"))


def audit_corpus_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The filters' interaction on every document, by language."""
    return audit_filters(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
