"""Lines that say the same as an earlier line, found by an exact set-similarity join.

A line is a set of tokens, its words. Two lines match if the Jaccard
similarity of their sets reaches a threshold. With the tokens of every line in one
global order, rarest first, two matching lines share one of their first few (the
prefix filter), so lines meet only under rare tokens. Set sizes, the shared token's
positions and a parity sketch of each set rule out nearly all meetings of lines that
differ; the rest are verified on the tokens themselves. A line that matches an earlier
one, in order of document and line number, is removed.

Lines with equal sets are merged first, so copies of one line never meet in pairs.
Near copies mostly agree in the tokens with the lowest or the highest hashes. Under
these, each line is compared with the ``REACH`` lines before it; only lines still
without a match are then compared with all earlier lines that share a rare token.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.llm.tables import read_table, stored, with_row_key

SIMILARITY = 0.8
# Tokens are counted in groups, named by so many bits of their hash.
GROUP_BITS = 16
COUNTERS = 1 << GROUP_BITS
REACH = 16
# So many tokens at either end of a line's hashes bring near copies together.
END = 3
# Lines to verify or to leave out that are sent to every task, at most; more are joined by shuffling.
SMALL = 500_000


def lines_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``line`` (a number from 0) and ``tokens`` (hashes of its distinct words) of lines with a word."""
    each = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_col, "\n")).alias("line", "said"))
    words = F.array_remove(F.split("said", " "), "")
    hashes = F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))
    return each.where(F.trim("said") != "").select("doc_id", "line", hashes.alias("tokens"))


def rarity_ranks(docs: DataFrame, text_col: str) -> Column:
    """An array with the rank of each group of tokens, from the rarest to the most frequent group.

    Ranks keep every difference between counts. A frequent token thus stands out
    from the rare ones in its group at any size of the corpus.
    """
    said = docs.select(F.explode(F.split(text_col, "\n")).alias("said"))
    words = said.select(F.explode(F.split("said", " ")).alias("word"))
    counted = words.groupBy(F.xxhash64("word").bitwiseAND(COUNTERS - 1).alias("counter")).agg(F.count("*").alias("n"))
    counts = [0] * COUNTERS
    for row in counted.toLocalIterator():
        counts[row["counter"]] = row["n"]  # COUNTERS rows at most
    ranks = [0] * COUNTERS
    for rank, counter in enumerate(sorted(range(COUNTERS), key=counts.__getitem__)):
        ranks[counter] = rank - COUNTERS // 2  # around zero, as the leading bits of a signed number
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<smallint>")


def by_rarity(tokens: Column, ranks: Column) -> Column:
    """Token hashes, rarest first: the bits that name a token's group give way to its rank, in front."""

    def ranked(h: Column) -> Column:
        rank = F.get(ranks, h.bitwiseAND(COUNTERS - 1).cast("int")).cast("long")
        return F.shiftleft(rank, 64 - GROUP_BITS).bitwiseOR(F.shiftrightunsigned(h, GROUP_BITS))

    return F.sort_array(F.transform(tokens, ranked))


def parity(tokens: str, half: int) -> Column:
    """One half of a sketch of 128 bits, each telling whether an odd number of tokens falls on it.

    Sets that differ in ``d`` tokens have sketches that differ in ``d`` bits at most.
    """
    ours = F.filter(tokens, lambda h: h.bitwiseAND(64) == 64 * half)
    one = F.lit(1).cast("long")
    return F.aggregate(ours, F.lit(0).cast("long"), lambda s, h: s.bitwiseXOR(F.call_function("shiftleft", one, h.bitwiseAND(63).cast("int"))))


def differ_little(x: Column, y: Column, similarity: float) -> Column:
    """Whether sets with these sizes and sketches can reach ``similarity``."""
    both = x["n"] + y["n"]
    differing = F.bit_count(x["low"].bitwiseXOR(y["low"])) + F.bit_count(x["high"].bitwiseXOR(y["high"]))
    alike = F.least(x["n"], y["n"]) >= F.greatest(x["n"], y["n"]) * similarity - 1e-9
    return (differing <= both - 2 * shared_at_least(both, similarity)) & alike


def shared_at_least(both: Column, similarity: float) -> Column:
    """The tokens that two sets of ``both`` tokens in all must share to reach ``similarity``."""
    # Slightly below the exact bound, so that rounding never loses a pair.
    return F.ceil(both * (similarity / (1 + similarity)) - 1e-9)


def near_copies(sets: DataFrame, similarity: float, reach: int) -> DataFrame:
    """Pairs of places (``later``, ``earlier``) of sets that agree at one end and may match; one for each ``later`` and end."""
    own = F.struct("place", "n", "low", "high")
    at_ends = sets.select(F.posexplode("ends").alias("side", "end"), own.alias("own"))
    before = F.collect_list("own").over(Window.partitionBy("side", "end").orderBy("own.place").rowsBetween(-reach, -1))
    met = at_ends.select("own", before.alias("before")).where(F.size("before") > 0)
    first = F.get(F.filter("before", lambda x: differ_little(x, F.col("own"), similarity)), F.lit(0))
    return met.select(F.col("own.place").alias("later"), first["place"].alias("earlier")).where("earlier is not null")


def sharing_rare_tokens(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of places (``later``, ``earlier``) that may match, for each ``later`` whose ``sought`` is 1, not 0."""
    postings = sets.select(F.posexplode("prefix").alias("at", "token"), "place.doc_id", "place.line", "n", "low", "high", "sought")
    x, y = (F.struct(*(f"{side}.{name}" for name in ("n", "at", "low", "high", "sought"))) for side in ("x", "y"))
    later, earlier = (F.struct(f"{side}.doc_id", f"{side}.line") for side in ("x", "y"))
    shared_at_most = F.least(x["at"], y["at"]) + F.least(x["n"] - x["at"], y["n"] - y["at"])
    # True if x is sought. As it names both sides, these stay equal, and Spark shuffles the postings only once.
    sought = 2 * x["sought"] + y["sought"] >= 2
    may_match = sought & differ_little(x, y, similarity) & (shared_at_most >= shared_at_least(x["n"] + y["n"], similarity))
    met = postings.alias("x").join(postings.alias("y"), F.col("x.token") == F.col("y.token")).where(may_match & (earlier < later))
    return met.select(later.alias("later"), earlier.alias("earlier"))


def verified(pairs: DataFrame, docs: DataFrame, similarity: float, id_col: str, text_col: str) -> DataFrame:
    """The ``pairs`` (later and earlier place) whose token sets reach ``similarity``."""
    places = pairs.select(F.explode(F.array("later", "earlier")).alias("place")).distinct()
    wanted = stored(places, "line-places")
    ids = wanted.select(F.col("place.doc_id").alias("wanted_id")).distinct()
    if wanted.count() <= SMALL:
        wanted, ids = F.broadcast(wanted), F.broadcast(ids)
    chosen = docs.join(ids, F.col(id_col).eqNullSafe(F.col("wanted_id")), "left_semi")
    # Only the wanted lines are shuffled.
    spoken = lines_of(chosen, id_col, text_col).select(F.struct("doc_id", "line").alias("place"), "tokens")
    spoken = spoken.join(wanted, "place", "left_semi").dropDuplicates(["place"])
    tokens = stored(spoken, "line-tokens")
    later = tokens.select(F.col("place").alias("later"), F.col("tokens").alias("later_tokens"))
    earlier = tokens.select(F.col("place").alias("earlier"), F.col("tokens").alias("earlier_tokens"))
    shared = F.size(F.array_intersect("later_tokens", "earlier_tokens"))
    total = F.size("later_tokens") + F.size("earlier_tokens") - shared
    return pairs.join(later, "later").join(earlier, "earlier").where(shared >= total * similarity - 1e-9).select("later", "earlier")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, reach: int = REACH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to remove: ``doc_id``, ``line``, and an earlier line that matches (``of_doc_id``, ``of_line``).

    Words are what stands between single spaces. Lines without words never
    match, nor do null texts. Ids are compared in their own order, nulls first;
    rows that repeat an id and a text share their lines, so none of those lines
    is removed on account of the other row.
    """
    spoken = lines_of(docs, id_col, text_col)
    starts = F.lit(1), F.greatest(F.size("tokens") - END + 1, F.lit(1))
    ends = F.array(*(F.hash(F.slice(F.sort_array("tokens"), start, F.lit(END))) for start in starts))
    ordered = spoken.select("doc_id", "line", ends.alias("ends"), by_rarity(F.col("tokens"), rarity_ranks(docs, text_col)).alias("tokens"))
    n = F.size("tokens")
    prefix = F.slice("tokens", F.lit(1), n - F.ceil(n * similarity - 1e-9).cast("int") + 1)
    lines = stored(
        ordered.select(
            F.struct("doc_id", "line").alias("place"), F.xxhash64("tokens").alias("set_key"), n.alias("n"),
            parity("tokens", 0).alias("low"), parity("tokens", 1).alias("high"), "ends",
            # 31 bits are enough to meet under; they keep the tables small.
            F.transform(prefix, lambda h: h.bitwiseAND((1 << 31) - 1).cast("int")).alias("prefix"),
        ),
        "lines",
    )
    same = ["set_key", "n", "low", "high"]
    sets = lines.groupBy(*same).agg(F.min(F.struct("place", "ends", "prefix")).alias("first"), F.count("*").alias("copies"))
    sets = stored(sets.select(*same, "copies", "first.*"), "line-sets")

    def matching(pairs: DataFrame) -> DataFrame:
        """An earlier line for each ``later`` that has a match; the first one is tried before the others."""
        pairs = stored(pairs.distinct(), "line-candidates")
        first = stored(pairs.groupBy("later").agg(F.min("earlier").alias("earlier")), "line-candidates")
        found = stored(verified(first, docs, similarity, id_col, text_col), "line-matches")
        others = stored(pairs.join(found, "later", "left_anti").join(first, ["later", "earlier"], "left_anti"), "line-candidates")
        if others.isEmpty():
            return found
        more = verified(others, docs, similarity, id_col, text_col).groupBy("later").agg(F.min("earlier").alias("earlier"))
        return found.unionByName(stored(more, "line-matches"))

    near = matching(near_copies(sets, similarity, reach))
    done = near.select(F.col("later").alias("place"), F.lit(0).alias("sought"))
    if near.count() <= SMALL:
        done = F.broadcast(done)
    left = sets.join(done, "place", "left").withColumn("sought", F.coalesce("sought", F.lit(1)))
    near = near.unionByName(matching(sharing_rare_tokens(left, similarity)))
    near = near.groupBy("later").agg(F.min("earlier").alias("earlier"))

    repeated = sets.where("copies > 1").select(*same, F.col("place").alias("first"))
    once = near.join(repeated, F.col("later") == F.col("first"), "left_anti").select(F.col("later").alias("place"), F.col("earlier").alias("original"))
    repeated = repeated.join(near, F.col("first") == F.col("later"), "left").select(*same, "first", "earlier")
    # Rows that repeat an id and a text have a line each at the first place.
    original = F.coalesce("earlier", F.when(F.col("place") != F.col("first"), F.col("first")))
    copies = lines.select("place", *same).join(repeated, same).select("place", original.alias("original")).where("original is not null")
    found = copies.unionByName(once)
    return found.select("place.doc_id", "place.line", F.col("original.doc_id").alias("of_doc_id"), F.col("original.line").alias("of_line"))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without lines that match an earlier line; texts left without any word go.

    Rows whose text is null or had no words from the start stay as they are. Rows
    that share an id, or have none, are documents of their own; those without id
    come last in the order of documents.
    """
    keyed, key = with_row_key(docs, id_col, text_col)
    removed = repeated_lines(keyed, similarity, id_col=key, text_col=text_col)
    by_doc = removed.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("line").alias("__removed"))
    joined = keyed.join(by_doc, keyed[key] == by_doc["__id"], "left")
    kept = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("__removed", i))
    text = F.when(F.col("__removed").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    cleaned = joined.withColumn(text_col, text).where(F.col("__removed").isNull() | F.col(text_col).rlike("[^ \n]"))
    return cleaned.select(*docs.columns)


def repeated_corpus_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one, with that earlier line."""
    return repeated_lines(read_table(spark, source_dir, "documents"))
