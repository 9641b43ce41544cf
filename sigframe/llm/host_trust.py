"""Allow and block decisions for web addresses: rules first, then trust spread over links between hosts.

Rules name a host and a path. A host is trusted by the share of its pages that
rules allow and distrusted by the share that they block. Trust
follows links (a trusted host vouches for what it links to), distrust follows
them backwards (a host answers for what it links to), each as a personalised
PageRank. Pages that no rule decides get the verdict of their host. All of it
is DataFrame and SQL work.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.llm.joins import join_measured
from sigframe.session import shared_dir, table_path

ALLOW, BLOCK = "allow", "block"
# Verdict, and host and path of the addresses it is for; subdomains of the host are included.
RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    return _lower_ascii(host), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits; null if none does."""

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(slash + rest))

    shortest_first = sorted(rules, key=lambda r: (len(r[1]), r[1]))
    decided = [(fits(r), F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict"))) for v, r in shortest_first]
    nothing = F.lit(None).cast("struct<rule:string,verdict:string>")
    return reduce(lambda rest, x: F.when(x[0], x[1]).otherwise(rest), decided, nothing)


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """Links from each ``host`` of the pages to other hosts: ``(source, target, links)``."""
    targets = F.explode(F.array_distinct(F.regexp_extract_all(F.col(html), F.lit(LINK), F.lit(1))))
    found = pages.select(F.col("host").alias("source"), targets.alias("target"))
    found = found.withColumn("target", _lower_ascii(F.col("target"))).where("source != target and source != ''")
    return found.groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Trust and distrust of every host that has a seed value or can be reached from one.

    ``seeds`` has ``(host, trust, distrust)``, one row per host. Rounds go on
    until no value moves by more than ``tolerance``; ``damping`` shrinks the sum
    of all moves in every round, so that there is an end.
    Messages to a host are summed before each shuffle, so hosts with very many
    links are no bottleneck.
    """
    shared_dir(seeds.sparkSession)
    out = links.groupBy("source").agg(F.sum("links").alias("_out"))
    into = links.groupBy("target").agg(F.sum("links").alias("_in"))
    shares = (
        links.join(out, "source").join(into, "target")
        .select("source", "target", (F.col("links") / F.col("_out")).alias("onward"), (F.col("links") / F.col("_in")).alias("back"))
        .checkpoint()
    )
    start = seeds.select("host", F.col("trust") * (1 - damping), F.col("distrust") * (1 - damping)).toDF("host", "t0", "d0")
    scores = start.toDF("host", "trust", "distrust").checkpoint()
    if shares.isEmpty():
        return scores
    while True:
        onward = shares.join(scores.where("trust > 0"), shares.source == scores.host)
        back = shares.join(scores.where("distrust > 0"), shares.target == scores.host)
        zero = F.lit(0.0)
        messages = (
            onward.select(F.col("target").alias("host"), (F.col("trust") * F.col("onward")).alias("t"), zero.alias("d"))
            .unionByName(back.select(F.col("source").alias("host"), zero.alias("t"), (F.col("distrust") * F.col("back")).alias("d")))
            .groupBy("host").agg(F.sum("t").alias("t"), F.sum("d").alias("d"))
        )

        def total(first: str, more: str) -> Column:
            return F.coalesce(first, F.lit(0.0)) + damping * F.coalesce(more, F.lit(0.0))

        new = start.join(messages, "host", "full").select("host", total("t0", "t").alias("trust"), total("d0", "d").alias("distrust"))
        new = new.checkpoint()
        old = scores.toDF("host", "t", "d")
        moved = F.abs(F.col("trust") - F.coalesce("t", F.lit(0.0))) + F.abs(F.col("distrust") - F.coalesce("d", F.lit(0.0)))
        change = new.join(old, "host", "left").agg(F.max(moved)).first()[0]
        scores = new
        if (change or 0.0) <= tolerance:
            return scores


def judge_addresses(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    rules: tuple[tuple[str, str], ...] = RULES,
    threshold: float = 0.01,
    damping: float = 0.85,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to pages.

    A page that no rule decides is blocked if its host's distrust is above its
    trust and either comes from links by at least ``threshold`` or rests on
    rules that block over half of the host's pages. Null and malformed addresses have an
    empty host and path and are allowed. Columns already called like one of
    the six are replaced.
    """
    added = {"host", "path", "rule", "verdict", "trust", "distrust"}
    others = [c for c in pages.columns if c not in added]
    host, path = host_and_path(F.col(url))
    judged = pages.select(*others, host.alias("host"), path.alias("path"))
    judged = judged.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"))
    judged = judged.select(*others, "host", "path", "rule.rule", "rule.verdict")

    def share(verdict: str) -> Column:
        return F.count_if(F.col("verdict") == verdict) / F.count(F.lit(1))

    seeds = judged.groupBy("host").agg(share(ALLOW).alias("trust"), share(BLOCK).alias("distrust"))
    scores = spread_trust(seeds, host_links(pages.select(host.alias("host"), html), html), damping)
    own = F.coalesce("own", F.lit(0.0))
    linked = F.col("distrust") - (1 - damping) * own >= threshold
    blocked = (linked | (own > 0.5)) & (F.col("distrust") > F.col("trust")) & (F.col("host") != "")
    scores = scores.join(seeds.select("host", F.col("distrust").alias("own")), "host", "left")
    scores = scores.select("host", F.struct("trust", "distrust", blocked.alias("blocked")).alias("trust"))
    rows = join_measured(judged, scores, "host")
    verdict = F.coalesce("verdict", F.when(F.col("trust.blocked"), BLOCK).otherwise(ALLOW))
    return rows.select(*others, "host", "path", "rule", verdict.alias("verdict"), "trust.trust", "trust.distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    judged = judge_addresses(spark.read.parquet(table_path(data_dir, "pages")))
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
