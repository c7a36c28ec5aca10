"""Credentials in text: plain secrets, and weak candidates confirmed by their other parts.

Assigned passwords and tokens, access identifiers and long hexadecimal strings
are secrets by themselves. A long mixed string is only a candidate. It is
reported if the other parts of a credential stand near it in the same text: an
access identifier, or both an account name and an endpoint or assigned value.

Spark has no function for the positions of matches. But the pieces between
matches and the matches themselves alternate, so running sums of their lengths
give every start and end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swelter.llm.tables import read_table, stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "linked"]
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "account": r"""(?i)\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+""",
    "endpoint": r"""\b(?:https?|jdbc:[a-z]+|s3|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""",
    # 32 characters or more with a digit, a capital and a small letter among them.
    "linked": r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]{32,}+",
}
MIN_ASSIGNED = 6
#: The part of a credential that each kind stands for.
ROLES = {"access": "identifier", "account": "name", "assign": "place", "endpoint": "place"}
# Characters between the starts of parts that belong together.
SCOPE = 400


def matches(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` with the length of the text before each, as an array of structs."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.when(F.size(found) > 0, F.slice(F.split(text, pattern, -1), 1, F.size(found)))
    return F.arrays_zip(pieces.alias("piece"), found.alias("match"))


def credential_spans(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind number, kind, end; in order) of every row of ``docs``.

    Positions count code points and the end is exclusive. Texts that are null,
    empty or free of secrets have an empty array. Repeated rows are returned
    once each, with the same spans.
    """
    # Rows are told apart by id and text, so that repeated rows share their spans.
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumns({"id_key": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text_key": F.xxhash64("text")})
    arrays = F.array(*[F.struct(F.lit(kind).alias("kind"), matches(F.col("text"), pattern).alias("found")) for kind, pattern in PATTERNS.items()])
    kinds = rows.select("id_key", "text_key", F.inline(arrays)).where(F.size("found") > 0)
    each = kinds.select("id_key", "text_key", "kind", F.posexplode("found").alias("nth", "part"))
    sized = each.select(
        "id_key", "text_key", "kind", "nth", F.length("part.piece").alias("gap"), F.length("part.match").alias("size"),
        F.length(F.regexp_extract("part.match", PATTERNS["assign"], 2)).alias("value_size"),
    ).distinct()
    so_far = Window.partitionBy("id_key", "text_key", "kind").orderBy("nth")
    ended = sized.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
    parts = ended.where((F.col("kind") != "assign") | (F.col("value_size") >= MIN_ASSIGNED)).select(
        "id_key", "text_key", "kind", (F.col("end") - F.col("size")).alias("start"), "end"
    )
    parts = stored(parts, "credential-parts")  # read three times below; the patterns run once
    sure = parts.where(F.col("kind").isin("assign", "access", "hex"))
    spans = sure.unionByName(linked_candidates(parts, scope))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    by_text = spans.groupBy("id_key", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", order.alias("nth_kind"), "kind", "end"))).alias("spans")
    )
    joined = rows.select("doc_id", "id_key", "text_key").join(by_text, ["id_key", "text_key"], "left")
    nothing = F.array().cast(by_text.schema["spans"].dataType)
    return joined.select("doc_id", F.coalesce("spans", nothing).alias("spans"))


def linked_candidates(parts: DataFrame, scope: int) -> DataFrame:
    """Weak candidates that have an identifier, or both a name and a place, within ``scope``.

    An interval join on cells of ``scope`` characters: a partner lies in the
    candidate's cell or in one next to it. A cell has room for a few parts only, so
    pairs grow with the text. Parts that overlap a candidate, such as an address that
    contains it, say nothing about it.
    """
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("kind")]
    cell = F.floor(F.col("start") / scope)
    text = ["id_key", "text_key"]
    others = parts.where(F.col("kind").isin(*ROLES)).select(
        *text, cell.alias("cell"), role.alias("role"), F.col("start").alias("from"), F.col("end").alias("to")
    )
    weak = parts.where(F.col("kind") == "linked")
    reach = weak.withColumn("cell", F.explode(F.array(*[cell + d for d in (-1, 0, 1)])))
    apart = (F.col("to") <= F.col("start")) | (F.col("from") >= F.col("end"))
    met = reach.join(others, [*text, "cell"]).where(apart & (F.abs(F.col("start") - F.col("from")) <= scope))
    roles = met.groupBy(*text, "kind", "start", "end").agg(F.collect_set("role").alias("roles"))
    return roles.where(F.array_contains("roles", "identifier") | (F.size("roles") == 2)).drop("roles")


def scan_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain ones and all spans."""
    found = credential_spans(read_table(spark, source_dir, "documents"))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("spans", lambda s: s["kind"] != "linked")
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
