"""Secret scan: known forms by pattern, other random strings by two character Markov models.

One model describes random strings, the other ordinary identifiers; both count which character follows which in
labelled samples. A long token whose likelihood ratio speaks for randomness is reported even when no pattern
knows its form. All steps are DataFrame functions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.corpus import read_documents, stored

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of known secrets in reporting order.
PATTERNS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
#: What the models judge, and tokens without digits, which serve as samples of ordinary identifiers.
TOKEN, ORDINARY = "[A-Za-z0-9+/_=-]{20,}", "[A-Za-z+/_=-]{12,}"
ALPHABET = string.ascii_letters + string.digits + "+/_=-"


def located(text: Column, pattern: str) -> Column:
    """The leftmost matches of ``pattern``: (lead, match), lead being the characters since the match before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(gaps.alias("lead"), found.alias("match"))
    return F.when(F.size(found) > 0, F.filter(pairs, lambda x: x["match"].isNotNull()))


def pairs_of(tokens: DataFrame, *keep: str) -> DataFrame:
    """Every two successive characters of ``token``."""
    at = F.explode(F.sequence(F.lit(1), F.length("token") - 1))
    return tokens.where("length(token) > 1").select(*keep, "token", at.alias("at")).select(*keep, F.expr("substring(token, at, 2)").alias("pair"))


def train(samples: DataFrame, weight: float = 50.0) -> DataFrame:
    """Log-likelihood ratio of each character pair, from labelled ``samples`` (token, random).

    Counts are joined by ``weight`` imagined followers, spread as characters are in all samples of the kind, so
    a rare pair is judged by how common its second character is. The result has a row for each pair of the alphabet: pair, ratio.
    """
    counts = pairs_of(samples, "random").groupBy("pair").agg(
        F.count_if("random").alias("n_random"), F.count_if(~F.col("random")).alias("n_ordinary")
    )
    chars = F.array(*[F.lit(c) for c in ALPHABET])
    table = samples.sparkSession.range(1).select(F.explode(chars).alias("first")).select("first", F.explode(chars).alias("next"))
    table = table.select("first", F.concat("first", "next").alias("pair")).join(F.broadcast(stored(counts, "pair-counts")), "pair", "left")
    by_first, by_next, everything = Window.partitionBy("first"), Window.partitionBy(F.substring("pair", 2, 1)), Window.partitionBy()

    def log_share(n: str) -> Column:
        own = F.coalesce(F.col(n), F.lit(0))
        common = (F.sum(own).over(by_next) + 1) / (F.sum(own).over(everything) + len(ALPHABET))
        return F.log((own + weight * common) / (F.sum(own).over(by_first) + weight))

    return stored(table.select("pair", (log_share("n_random") - log_share("n_ordinary")).alias("ratio")), "pair-ratios")


def find_secrets(docs: DataFrame, model: DataFrame | None = None, least: float = 0.7) -> DataFrame:
    """The spans of secrets in every row: doc_id, row, spans (array of start, rank, kind, end).

    ``model`` comes from ``train``; without it, the known secrets of ``docs`` and its ordinary long words serve
    as samples. A token of 20 or more characters that overlaps no known secret is reported as ``random`` when its
    pairs have a mean log-likelihood ratio of at least ``least``. Positions count characters from 0, the end is
    exclusive. NULL and empty texts have an empty list, repeated rows one list each.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = PATTERNS | {"random": TOKEN}
    pairs = F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0)).alias("ordinary") if model is None else F.lit(None).alias("ordinary")
    columns = [located(text, p).alias(k) for k, p in kinds.items()]
    scanned = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text"))
    scanned = stored(scanned.select("doc_id", "row", *columns, pairs), "secret-scan")

    each = [
        scanned.where(F.col(k).isNotNull()).select("row", F.lit(k).alias("kind"), F.lit(rank).alias("rank"), F.posexplode(k).alias("at", "found"))
        for rank, k in enumerate(kinds)
    ]
    upto = F.sum(F.col("found.lead") + F.length("found.match")).over(Window.partitionBy("row", "kind").orderBy("at"))
    spans = (
        reduce(DataFrame.unionByName, each)
        .select("row", "kind", "rank", F.col("found.match").alias("token"), upto.alias("end"))
        .withColumn("start", F.col("end") - F.length("token"))
        .where((F.col("kind") != "assign") | (F.length(F.regexp_extract("token", ASSIGNMENT, 2)) >= 6))
    )
    known = F.col("kind") != "random"
    in_order = Window.partitionBy("row").orderBy("start", "rank")
    before = F.max(F.when(known, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    behind = F.min(F.when(known, F.col("start"))).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    overlaps = (F.coalesce(before, F.lit(0)) > F.col("start")) | (F.coalesce(behind, F.col("end")) < F.col("end"))
    spans = stored(spans.select("*", overlaps.alias("overlaps")).where(known | ~F.col("overlaps")).drop("overlaps"), "secret-spans")

    if model is None:
        value = F.when(F.col("kind") == "assign", F.regexp_extract("token", ASSIGNMENT, 2)).otherwise(F.col("token"))
        samples = spans.where(known).select(value.alias("token"), F.lit(True).alias("random"))
        model = train(samples.unionByName(scanned.select(F.explode("ordinary").alias("token"), F.lit(False).alias("random"))))
    keys = ("row", "start", "end", "rank", "kind")
    judged = pairs_of(spans.where(~known), *keys).join(F.broadcast(model), "pair").groupBy(*keys).agg(F.avg("ratio").alias("ratio"))
    kept = spans.where(known).select(*keys).unionByName(judged.where(F.col("ratio") >= least).select(*keys))
    lists = kept.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("spans"))
    none = F.array().cast(dict(lists.dtypes)["spans"])
    return scanned.select("doc_id", "row").join(lists, "row", "left").select("doc_id", "row", F.coalesce("spans", none).alias("spans"))


def of_kind(kind: str) -> Column:
    """The spans of one kind."""
    return F.filter("spans", lambda x: x["kind"] == kind)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts by kind, digest of the known ones, and all spans."""
    found = find_secrets(read_documents(spark, folder))
    known = F.filter("spans", lambda x: x["kind"] != "random")
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
