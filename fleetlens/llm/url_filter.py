"""Allow or block pages by address: explicit rules first, then trust and distrust that spread over the host graph.

A rule names a host and the start of a path, and fits that host with all its subdomains; of several fitting rules the
longest decides. Hosts with allowed pages are trusted seeds, hosts with blocked pages are distrusted ones. Trust runs
along links (a trusted host links to good ones) and distrust runs against them (who links to a bad host is suspect),
both as personalised PageRank in Spark. A page without a rule is blocked when its host has gathered more distrust than
trust. Besides links between pages, a host is tied to its parent domain in both directions, so subdomains of one site
are judged together even where pages only link within their own site.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict, host and path of each rule.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DAMPING = 0.7
ROUNDS = 15


def _small(column: F.Column) -> F.Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def address_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host and path of an address; both are empty for null and for text without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (_small(F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def _suffixes(host: F.Column) -> F.Column:
    """A host and all its parent domains, longest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per host the rules `(verdict, host, path)` that fit it or a parent domain, as an array `fitting`."""
    named = rules.select(F.col("host").alias("domain"), F.struct(
        F.length(F.concat("host", "path")).alias("size"), (F.col("verdict") == "block").alias("blocks"),
        F.concat("host", "path").alias("rule"), F.col("path").alias("start")).alias("fit"))
    return hosts.select("host", F.explode(_suffixes(F.col("host"))).alias("domain")).join(named, "domain").groupBy(
        "host").agg(F.collect_list("fit").alias("fitting"))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`(source, target, weight)`: links between different hosts, and ties between a host and its parent domain."""
    host, _ = address_parts(F.col(url_col))
    absolute = r"""(?i)\shref\s*=\s*["']?(?:https?:)?//([^/"'?#\s>]+)"""
    links = pages.select(
        host.alias("source"),
        F.explode(F.regexp_extract_all(F.col(html_col), F.lit(absolute), F.lit(1))).alias("target")).select(
        "source", _small(F.col("target")).alias("target"))
    counted = links.where("source <> '' AND source <> target").groupBy("source", "target").agg(
        F.count("*").cast("double").alias("weight"))
    chain = _suffixes(F.col("host"))
    ties = pages.select(host.alias("host")).where("host <> ''").distinct().select(F.explode(F.arrays_zip(
        F.slice(chain, 1, F.greatest(F.size(chain) - 2, F.lit(0))).alias("child"),
        F.slice(chain, 2, F.greatest(F.size(chain) - 2, F.lit(0))).alias("parent"))).alias("tie")).select(
        "tie.*").distinct()
    both = ties.select(F.col("child").alias("source"), F.col("parent").alias("target")).union(
        ties.select("parent", "child"))
    return counted.union(both.withColumn("weight", F.lit(1.0)))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """`(host, trust, distrust)` from links `(source, target, weight)` and seeds `(host, trust, distrust)`.

    After `rounds` steps at most `damping ** rounds` of the seeds' mass is still on its way. Mass that reaches a host
    without further links ends there.
    """
    ways = links.select("source", "target", "weight", F.lit("trust").alias("kind")).union(
        links.select("target", "source", "weight", F.lit("distrust")))
    totals = ways.groupBy("source", "kind").agg(F.sum("weight").alias("total"))
    ways = ways.join(totals, ["source", "kind"]).select(
        F.col("source").alias("host"), "target", "kind", (F.col("weight") / F.col("total")).alias("part")).checkpoint()
    start = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score")).where("score > 0")
    start = start.join(F.broadcast(start.groupBy("kind").agg(F.sum("score").alias("all"))), "kind").select(
        "host", "kind", (F.col("score") / F.col("all")).alias("score"))
    start = start.checkpoint()
    scores = start
    for _ in range(rounds):
        moved = scores.join(ways, ["host", "kind"]).select(
            F.col("target").alias("host"), "kind", (damping * F.col("score") * F.col("part")).alias("score"))
        scores = moved.union(start.withColumn("score", (1 - damping) * F.col("score"))).groupBy("host", "kind").agg(
            F.sum("score").alias("score")).checkpoint()
    one = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(one("trust"), one("distrust"))


def judge_pages(pages: DataFrame, rules: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html") -> DataFrame:
    """Per row: its id, `host`, `path`, the deciding `rule` (or null) and `verdict`, `allow` or `block`.

    `rules` has the columns `verdict`, `host` and `path`, by default those in `RULES`; of equally long ones a blocking
    rule wins. A host that neither trust nor distrust reaches is allowed, and so is a row without an address. A null
    page text has no links. Repeated rows give repeated results; other columns are ignored.
    """
    spark: SparkSession = pages.sparkSession
    if rules is None:
        rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    host, path = address_parts(F.col(url_col))
    places = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    fitting = rules_by_host(places.select("host").distinct(), rules)
    ruled = places.join(fitting, "host", "left").withColumn("best", F.array_max(
        F.filter("fitting", lambda r: F.startswith(F.col("path"), r["start"])))).select(
        "id", "host", "path", F.col("best.rule").alias("rule"), F.col("best.blocks").alias("blocks")).checkpoint()
    seeds = ruled.where("rule IS NOT NULL").groupBy("host").agg(
        F.avg((~F.col("blocks")).cast("double")).alias("trust"), F.avg(F.col("blocks").cast("double")).alias("distrust"))
    judged = spread(host_links(pages, url_col, html_col), seeds).select(
        "host", (F.col("distrust") > F.col("trust")).alias("suspect"))
    return ruled.join(judged, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.when(F.coalesce("blocks", "suspect", F.lit(False)), "block").otherwise("allow").alias("verdict"))
