"""Allow or block web pages by rules on their host and path, and by links for hosts without a rule.

Trust starts at hosts with allowed pages and follows links forwards; distrust starts at
hosts with blocked pages and follows links backwards, as who links to a bad host is
suspect.  Both are personalized PageRanks over the graph of hosts.  Trust also passes between
a host and its parent domain; distrust does not, as a domain's other hosts may be another's.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.tables import settled, with_results
from rankwise.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
DAMPING = 0.85
TOLERANCE = 1e-9
STEPS_AT_ONCE = 8
LEAST_TASKS, LINKS_PER_TASK = 8, 50_000
LEAST_DISTRUST = 0.5


class Rule(NamedTuple):
    """A verdict for pages whose host is ``host`` or below it and whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fits(rule: Rule) -> Column:
    return ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)


def _by_rule(rules: Sequence[Rule], value) -> Column:
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        out = F.when(_fits(rule), value(rule)).otherwise(out)
    return out


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source, target, links``: links between hosts, and between each host and its parent domains.

    A parent domain shares the name of its hosts, so trust passes over it between them; ``hyperlinks`` leaves such links out.
    """
    seen = pages.select(url_host(F.col(url)).alias("source"), F.regexp_extract_all(F.col(html), F.lit(LINK), 1).alias("targets"))
    links = seen.where("source != ''").select("source", F.explode("targets").alias("target")).select(
        "source", F.translate("target", UPPER, LOWER).alias("target")).groupBy("source", "target").agg(F.count("*").alias("links"))
    hosts = seen.select("source").union(links.select("target")).where("source != ''").distinct()
    labels = F.split("source", r"\.")
    levels = hosts.select(F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(
        F.slice(labels, n, F.size(labels)), "."))).alias("source")).distinct()
    parents = levels.select("source", F.regexp_extract("source", r"^[^.]*\.(.+)$", 1).alias("target")).where("target != ''")
    both = parents.union(parents.select("target", "source")).withColumn("links", F.lit(1).cast("long"))
    return links.withColumn("hyperlinks", F.col("links")).union(both.withColumn("hyperlinks", F.lit(0).cast("long"))).where(
        "source != target").groupBy("source", "target").agg(F.sum("links").alias("links"), F.sum("hyperlinks").alias("hyperlinks"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE, distrusted: DataFrame | None = None) -> DataFrame:
    """``host, trust, distrust`` from ``seeds`` (host, trusted, blocked: non-negative weights).

    Each column sums to at most 1.  Links weigh by their share of what leaves (trust) or reaches (distrust) a host.
    Distrust follows the links in ``distrusted``, if given.  Steps go on until several of them together move less than ``tolerance``.
    """
    back = links if distrusted is None else distrusted
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links").union(
        back.select(F.lit("distrust"), "target", "source", "links"))
    ways = ways.join(ways.groupBy("kind", "host").agg(F.sum("links").alias("all")), ["kind", "host"])
    ways = settled(ways.select("kind", "host", "to", (F.col("links") / F.col("all")).alias("share")))
    start = seeds.select(F.explode(F.array(F.struct(F.lit("trust").alias("kind"), F.col("trusted").cast("double").alias("weight")),
                                           F.struct(F.lit("distrust").alias("kind"), F.col("blocked").cast("double").alias("weight")))).alias("s"), "host")
    start = start.where("s.weight > 0").select("s.kind", "host", "s.weight")
    sums = start.groupBy("kind").agg(F.sum("weight").alias("all"))
    start = settled(start.join(sums, "kind").select("kind", "host", (F.col("weight") / F.col("all")).alias("weight")))
    tasks = max(LEAST_TASKS, ways.count() // LINKS_PER_TASK)  # a step over few links would else write mostly empty files
    entering = start.withColumn("weight", (1 - damping) * F.col("weight")).coalesce(tasks)
    ranks, total, change = entering, 0.0, tolerance
    while change >= tolerance:  # from this start no rank ever falls, so the growth of their sum is the summed change
        for _ in range(STEPS_AT_ONCE):
            moved = ranks.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (damping * F.col("weight") * F.col("share")).alias("weight"))
            ranks = moved.union(entering).groupBy("kind", "host").agg(F.sum("weight").alias("weight")).coalesce(tasks)
        ranks = settled(ranks)
        reached = ranks.agg(F.sum("weight")).first()[0] or 0.0
        total, change = reached, reached - total
    part = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("weight"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(part("trust"), part("distrust"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], threshold: float = 1.0, url: str = "url", html: str = "html",
                least: float = LEAST_DISTRUST) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, in place of any columns of these names.

    The longest fitting rule decides.  Pages without one are blocked when their host's distrust is more than
    ``threshold`` times its trust and more than it would have if a share ``least`` of its own pages were blocked
    and no links led to blocked hosts; else they are allowed.  A url that is null or has no ``://`` has an
    empty host and path, fits no rule and is allowed.
    """
    packed = pages.select(F.struct("*").alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    ruled = packed.select("page", "host", "path", _by_rule(rules, lambda r: F.lit(r.name)).alias("rule"),
                          _by_rule(rules, lambda r: F.lit(r.verdict)).alias("ruled"))
    share = lambda verdict: F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0))
    seeds = settled(ruled.groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("blocked")).where("trusted + blocked > 0"))
    links = settled(host_links(pages, url, html))
    hyperlinks = links.where("hyperlinks > 0").select("source", "target", F.col("hyperlinks").alias("links"))
    whole = (1 - DAMPING) / (seeds.agg(F.sum("blocked")).first()[0] or 1.0)  # distrust of a host that is blocked as a whole and has no links
    standing = propagate(links, seeds, distrusted=hyperlinks).where(
        (F.col("distrust") > threshold * F.col("trust")) & (F.round(F.col("distrust") / whole, 6) > least)).select("host", F.lit("block").alias("linked"))
    judged = ruled.join(standing, "host", "left")
    return judged.select(*with_results(pages, "page", {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"),
                                                       "verdict": F.coalesce("ruled", "linked", F.lit("allow"))}))


EXAMPLE_RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages by a small set of rules and the links between hosts."""
    return filter_urls(read_table(spark, data_dir, "pages"), EXAMPLE_RULES).select("page_id", "host", "path", "rule", "verdict")
