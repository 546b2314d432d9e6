"""Allow or block pages by URL rules and, where none applies, by the link graph.

Hosts that rules allow are trusted seeds, hosts that rules block are distrusted
ones. Trust follows links from the seeds (personalised PageRank); distrust runs
against them, so a host that links to blocked hosts is suspect. A page without
a rule is blocked if its host's distrust exceeds its trust and the threshold.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.tables import read_table, stage

#: Rules of the production filter: verdict, host and path. A host stands for its subdomains too.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""

#: A domain below a top-level one, with or without a port.
OWNED = r"[^.]\.[^.:]*[^.:0-9][^.:]*(:[0-9]*)?$"


def _host_of(rest: Column) -> Column:
    return F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty if it is null or has no ``://``."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return _host_of(rest), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct of text and verdict of the longest rule that fits, else null; of equal rules the first wins."""
    ordered = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    fits = [((host == h) | host.endswith(f".{h}")) & path.startswith(p) for _, h, p in ordered]
    made = [F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")) for verdict, h, p in ordered]
    return F.coalesce(*(F.when(fit, rule) for fit, rule in zip(fits, made, strict=True)), F.lit(None))


def host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Weighted edges between hosts: their pages' links, and ties between a host and the hosts above it.

    Links within a host say nothing about others and are left out. A tie counts
    as one link each way. The host above needs no pages of its own: it connects
    the hosts below it. Top-level domains and parts of numeric addresses have no
    common owner and tie nothing.
    """
    target = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    links = pages.where(F.col("html").contains("//")).select("host", target.alias("link"))
    links = links.select("host", _host_of(F.regexp_replace("link", r"^(?i)(https?:)?//", "")).alias("to"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(2), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    ties = hosts.where(F.size(labels) > 1).select("host", F.explode(above).alias("to")).where(F.col("to").rlike(OWNED))
    edges = links.unionByName(ties).unionByName(ties.select(F.col("to").alias("host"), F.col("host").alias("to")))
    return edges.where("host <> to and to <> ''").groupBy("host", "to").agg(F.count("*").alias("links"))


def propagate(seeds: DataFrame, edges: DataFrame, steps: int = 12, damping: float = 0.85) -> DataFrame:
    """Spread each seed's weight over the graph.

    ``seeds`` holds kind, host and weight; ``edges`` holds kind, host, to and
    links. Each kind is a graph of its own, and both are walked in one pass.
    """
    total = edges.groupBy("kind", "host").agg(F.sum("links").alias("total"))
    shares = stage(edges.join(total, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("total")).alias("share")), "link-shares")
    start = seeds.select("kind", "host", (F.col("weight") * (1 - damping)).alias("score"))
    scores = start
    for step in range(1, steps + 1):
        passed = scores.join(shares, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        scores = start.unionByName(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % 4 == 0:
            scores = stage(scores, "host-scores")
    return scores


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, threshold: float = 0.01) -> DataFrame:
    """Verdict for every page, with its host's trust and distrust.

    Seed weights are the shares of a host's pages that rules allow or block, so
    scores do not depend on the number of hosts or pages. Pages without a host
    and hosts that no seed reaches are allowed. Rows are kept as they are,
    repeated ones too.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
    ruled = split.withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("matched.verdict") == verdict, 1.0).otherwise(0.0))
    hosts = stage(ruled.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")), "hosts")
    links = stage(host_links(split, hosts), "host-links")
    forward = links.withColumn("kind", F.lit("trust"))
    backward = links.select(F.col("to").alias("host"), F.col("host").alias("to"), "links", F.lit("distrust").alias("kind"))
    seeds = hosts.unpivot("host", ["trust", "distrust"], "kind", "weight").where("weight > 0")
    scores = propagate(seeds, forward.unionByName(backward))
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    judged = scores.groupBy("host").agg(of("trust"), of("distrust"))
    out = ruled.drop("url", "html").join(judged, "host", "left").fillna(0.0, ["trust", "distrust"])
    suspect = (F.col("distrust") > F.col("trust")) & (F.col("distrust") > threshold)
    verdict = F.coalesce("matched.verdict", F.when(suspect, "block").otherwise("allow"))
    return out.select("page_id", "host", "path", F.col("matched.rule").alias("rule"), verdict.alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages may enter the corpus, by rule or by their host's standing."""
    return judge_pages(read_table(spark, folder, "pages"))
