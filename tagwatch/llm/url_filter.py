"""Allow or block URLs by hand-written rules and by the reputation of hosts.

Pages with a known outcome give each host a share of bad pages. Hosts with few
outcomes tell little, so shares are shrunk step by step: a host's towards its
registered domain, that towards its suffix, and that towards all pages. Each
step has a beta prior whose strength is estimated from how much the groups
differ (empirical Bayes). A host is blocked if the lower bound of its bad share
is above a limit, so hosts that nothing is known against stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.llm.common import pick

MAX_BAD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645  # a one-sided bound of 95 %
# Public suffixes of two labels; for all others the last label is the suffix.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au",
                 "com.br", "com.cn", "com.mx", "com.tr", "com.tw", "gov.uk", "org.au", "org.uk")

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """Host of a URL, with ASCII letters in lower case; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, URL, 1), F.lit(""))
    return F.translate(host, UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules``, each a host with the start of a path such as
    ``example.org/en/``, that fits; null if none does. A rule fits its host and
    all subdomains."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = (host == rule_host) | host.endswith("." + rule_host)
        found.append(F.when(fits & path.startswith(slash + rule_path), F.lit(rule)))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def _shrink(groups: DataFrame) -> DataFrame:
    """Add the posterior of groups of ``n`` outcomes, ``bad`` of them bad: ``total``, its
    weight in outcomes, and ``total_bad``. ``outer`` and ``outer_bad`` are those of
    what a group is part of; its own outcomes are taken off, so as not to count twice."""
    prior = (F.col("outer_bad") - F.col("bad")) / (F.col("outer") - F.col("n"))
    groups = groups.withColumn("prior", prior)
    spread = F.col("prior") * (1 - F.col("prior"))
    excess = F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) - F.col("n") * spread
    # How alike outcomes of one group are: 0 if groups don't differ, 1 if they are uniform.
    alike = groups.agg(F.try_divide(F.sum(excess), F.sum(F.col("n") * (F.col("n") - 1) * spread))).first()[0]
    # The prior weighs one outcome at least, so a single bad page blocks no host.
    strength = 1 / min(max(alike if alike is not None else 0.5, 0.01), 0.5) - 1
    return groups.drop("outer", "outer_bad").withColumns({
        "total": F.col("n") + strength, "total_bad": F.col("bad") + strength * F.col("prior")})


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host``, ``bad_share`` and its lower bound ``at_least`` for each host of a table
    of ``host`` and ``bad`` (true, false, or null for pages without an outcome).

    Hosts without outcomes get what is known of their domain or suffix. Without
    any outcome at all each share is a half, which blocks nothing.
    """
    long_suffix = "|".join(s.replace(".", r"\.") for s in LONG_SUFFIXES)
    hosts = (outcomes.groupBy("host").agg(F.count("bad").alias("n"),
                                          F.count_if("bad").alias("bad"))
             .withColumn("suffix", F.regexp_extract("host", rf"((?:^|(?<=\.))(?:{long_suffix})|[^.]*)$", 1))
             .withColumn("domain", F.regexp_extract(
                 "host", rf"((?:[^.]+\.)?(?:(?:{long_suffix})|[^.]*))$", 1)))
    total = hosts.agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"),
                      F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    sums = [F.sum("bad").alias("bad"), F.sum("n").alias("n")]
    outer = [F.col("total").alias("outer"), F.col("total_bad").alias("outer_bad")]
    suffixes = _shrink(hosts.groupBy("suffix").agg(*sums).withColumns(
        {"outer": F.lit(total.n + 2.0), "outer_bad": F.lit(total.bad + 1.0)}))
    domains = _shrink(hosts.groupBy("suffix", "domain").agg(*sums)
                      .join(suffixes.select("suffix", *outer), "suffix"))
    shrunk = _shrink(hosts.join(domains.select("suffix", "domain", *outer), ["suffix", "domain"]))
    share = F.col("total_bad") / F.col("total")
    deviation = F.sqrt(share * (1 - share) / (F.col("total") + 1))
    return shrunk.select("host", share.alias("bad_share"),
                         (share - BOUND_DEVIATIONS * deviation).alias("at_least"))


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], id_col: str = "page_id",
               url_col: str = "url", max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """One row per row of ``pages``: ``id``, ``host``, ``path``, ``rule``, ``bad_share`` of
    the host, and ``verdict``.

    The longest fitting rule decides, and a page it decides counts as an outcome for
    its host; all other pages go by their host's reputation. A null URL, or one
    without ``://``, has an empty host and path. An empty table gives no rows.
    """
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    judged = (pick(pages, id=id_col, url=url_col)
              .select("id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
              .withColumn("rule", rule).withColumn("bad", F.col("rule").isin(*block)))
    by_host = F.when(F.col("at_least") > max_bad_share, "block").otherwise("allow")
    return judged.join(host_reputation(judged), "host").select(
        "id", "host", "path", "rule", "bad_share",
        F.when(F.col("bad"), "block").when(~F.col("bad"), "allow").otherwise(by_host).alias("verdict"))
