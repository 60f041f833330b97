"""URL filtering by explicit rules and by the reputation of hosts.

Reputation is the share of good pages among a host's labelled ones, as a beta-binomial posterior.
Hosts with few labels lean on their registered domain, domains on their suffix, and suffixes on the
whole web. How strongly they lean is estimated from how much groups with the same parent differ.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.scratch import stored
from loanlens.sources.tables import read_source

# Suffixes of more than one label, below which names are registered: the most common ones. Pass the public suffix
# list of your choice for a whole crawl.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "gov.uk", "org.uk")
MIN_GOOD_SHARE = 0.5
DEVIATIONS = 1.645          # one-sided 95 %


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host with its subdomains, from a path prefix on."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


EXAMPLE_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column, suffixes: Iterable[str] = LONG_SUFFIXES) -> Column:
    """The label before the longest of ``suffixes`` that fits, and the suffix; any last label is a suffix too.

    Numeric addresses and hosts without a label before the suffix stay as they are.
    """
    name = F.regexp_replace(host, r":[0-9]*$", "")
    by_length: dict[int, list[str]] = {}
    for suffix in suffixes:
        by_length.setdefault(suffix.count(".") + 1, []).append(suffix)
    domain = F.substring_index(name, ".", -2)
    for n in sorted(set(by_length) - {1}):
        domain = F.when(F.substring_index(name, ".", -n).isin(by_length[n]), F.substring_index(name, ".", -n - 1)).otherwise(domain)
    return F.when(name.rlike(r"^[0-9.]*$"), name).otherwise(domain)


def _strength(groups: DataFrame, parent: Column) -> float:
    """How many labels a parent is worth to its groups, from how they vary within it (method of moments)."""
    n, good = F.col("n"), F.col("good")
    sums = groups.where(n > 0).groupBy(parent.alias("parent")).agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("n"), F.sum("good").alias("good"),
        F.sum(n * n).alias("nn"), F.sum(good * good / n).alias("gg"))
    total = sums.agg(F.sum(F.col("k") - 1).alias("apart"), F.sum("k").alias("k"), F.sum("n").alias("n"), F.sum(good - F.col("gg")).alias("within"),
                     F.sum(F.col("gg") - good * good / n).alias("between"), F.sum(n - F.col("nn") / n).alias("size")).first()
    if not total.apart or total.n <= total.k:
        return 1.0
    between, within, size = total.between / total.apart, total.within / (total.n - total.k), total.size / total.apart
    spread = between + (size - 1) * within
    alike = min(0.99, max(0.001, (between - within) / spread)) if spread > 0 else 0.001
    return 1 / alike - 1


def host_reputation(outcomes: DataFrame, suffixes: Iterable[str] = LONG_SUFFIXES) -> DataFrame:
    """Posterior ``mean`` and ``deviation`` of each host's share of good pages.

    ``outcomes`` has a ``host`` for every page and ``good`` as 1, 0 or null where unlabelled. A host
    without labels gets what its domain or suffix suggests; without any label that is one half.
    """
    hosts = outcomes.groupBy("host").agg(F.count("good").cast("double").alias("n"),
                                         F.coalesce(F.sum("good"), F.lit(0)).cast("double").alias("good"))
    hosts = stored(hosts.withColumn("domain", registered_domain(F.col("host"), suffixes)), "hosts")
    sums = F.sum("n").alias("n"), F.sum("good").alias("good")
    domains = stored(hosts.groupBy("domain").agg(*sums).withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")), "domains")
    by_suffix = domains.groupBy("suffix").agg(*sums)
    overall = by_suffix.agg((F.sum("good") + 1) / (F.sum("n") + 2)).first()[0]

    def posterior(table: DataFrame, group: Column, parent: Column) -> tuple[Column, Column]:
        strength = _strength(table, group)
        mean = (F.col("good") + strength * parent) / (F.col("n") + strength)
        return mean, F.sqrt(mean * (1 - mean) / (F.col("n") + strength + 1))

    mean, _ = posterior(by_suffix, F.lit(""), F.lit(0.5 if overall is None else overall))
    by_suffix = by_suffix.select("suffix", mean.alias("suffix_mean"))
    mean, _ = posterior(domains, F.col("suffix"), F.col("suffix_mean"))
    means = domains.join(by_suffix, "suffix").select("domain", mean.alias("domain_mean"))
    mean, deviation = posterior(hosts, F.col("domain"), F.col("domain_mean"))
    return hosts.join(means, "domain").select("host", mean.alias("mean"), deviation.alias("deviation"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = EXAMPLE_RULES,
               min_good_share: float = MIN_GOOD_SHARE, suffixes: Iterable[str] = LONG_SUFFIXES) -> DataFrame:
    """Allow or block every page by the longest rule that fits its URL, else by its host.

    ``outcomes`` has ``page_id`` and ``good`` (1 or 0); repeated ids count once, as bad if any is. A
    host is blocked if its share of good pages is below ``min_good_share`` with 95 % certainty. Null
    URLs have an empty host, which has a reputation like any other. ``suffixes`` are the public suffixes of more than
    one label.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labelled = outcomes.groupBy("page_id").agg(F.min("good").alias("good"))
    reputation = host_reputation(pages.join(labelled, "page_id", "left"), suffixes)
    ordered = sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    pick = lambda value: F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in ordered),
                                    F.lit(None).cast("string"))
    by_host = F.when(F.col("mean") + DEVIATIONS * F.col("deviation") < min_good_share, "block").otherwise("allow")
    return pages.join(reputation, "host", "left").select(
        "page_id", "host", "path", pick(str).alias("rule"),
        F.coalesce(pick(lambda r: r.verdict), by_host).alias("verdict"),
        F.col("mean").alias("good_share"), F.col("deviation").alias("good_share_deviation"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every URL of ``pages``.

    The quality and toxicity labels in ``labels`` serve as outcomes of the pages with the same ids.
    """
    good = (F.coalesce(F.col("quality"), F.lit(1)) == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0)
    outcomes = read_source(spark, root, "labels").select(F.col("doc_id").alias("page_id"), good.cast("int").alias("good"))
    return judge_urls(read_source(spark, root, "pages"), outcomes)
