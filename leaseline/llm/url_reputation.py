"""URL verdicts from rules and from the reputation of hosts.

A host with few labelled pages says little by itself, so its share of bad pages
is shrunk towards that of its registered domain, the domain's towards that of
its suffix, and the suffix's towards that of all pages.  How strongly follows
from how much the groups of a level really differ (a beta-binomial fit by
moments).  A page is blocked when its host's bad share lies above the limit
even at the lower bound of the posterior.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline.llm.common import save

#: Suffixes of two parts under which names are registered.
TWO_PART_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "gov.uk", "net.au", "org.au", "org.uk")
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LEAST_STRENGTH, MOST_STRENGTH = 1.0, 1000.0


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty for other texts and nulls."""
    found = F.coalesce(F.regexp_extract(url, URL, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of the ``rules`` (host and beginning of the path, like ``net/``) that fits, or null."""

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)

    found = [F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=lambda r: (-len(r), r))]
    return F.coalesce(*found, F.lit(None).cast("string"))


def _domain(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_PART_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def _suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_PART_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def _shrunk(groups: DataFrame, name: str) -> DataFrame:
    """``share`` of each group: its bad share shrunk towards ``above``, that of the group around it.

    ``groups`` has ``n`` labelled pages, ``bad`` ones of them and ``above``.  Adds ``strength``, the pages that the prior is worth.
    """
    p = F.col("bad") / F.greatest("n", F.lit(1))
    seen = groups.where("n > 0").agg(
        F.count("*").alias("groups"),
        F.sum("n").alias("pages"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * (p - F.col("above")) ** 2).alias("between"),
        F.sum(F.col("n") * p * (1 - p)).alias("within"),
    )
    between = F.col("between") / F.greatest(F.col("groups") - 1, F.lit(1))
    within = F.col("within") / F.greatest(F.col("pages") - F.col("groups"), F.lit(1))
    size = (F.col("pages") - F.col("squares") / F.col("pages")) / F.greatest(F.col("groups") - 1, F.lit(1))
    alike = (between - within) / F.nullif(between + (size - 1) * within, F.lit(0.0))
    strength = F.when(alike > 0, F.least(F.greatest(1 / F.nullif(alike, F.lit(0.0)) - 1, F.lit(LEAST_STRENGTH)), F.lit(MOST_STRENGTH))).otherwise(MOST_STRENGTH)
    fit = F.broadcast(seen.select(F.coalesce(strength, F.lit(MOST_STRENGTH)).alias("strength")))  # one row
    return groups.join(fit).withColumn(name, (F.col("bad") + F.col("strength") * F.col("above")) / (F.col("n") + F.col("strength")))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """The bad share of every host in ``outcomes`` (``host``, ``bad``: true, false, or null if unknown).

    Columns: ``host``, labelled pages ``n``, ``bad`` ones, the posterior mean
    ``bad_share``, and ``surely_bad``, its lower bound.  Without any label the
    share is one half, with a wide posterior.  Ports tell hosts apart, but not
    the domains around them.
    """
    hosts = save(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.sum(F.coalesce(F.col("bad").cast("long"), F.lit(0))).alias("bad")), "hosts")
    name = F.regexp_replace("host", ":[0-9]*$", "")
    hosts = hosts.withColumn("domain", _domain(name)).withColumn("suffix", _suffix(name))
    total = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    overall = F.broadcast(hosts.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("above")))  # one row
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*total).join(overall), "share").select("suffix", F.col("share").alias("above"))
    domains = _shrunk(hosts.groupBy("suffix", "domain").agg(*total).join(suffixes, "suffix"), "share").select("domain", F.col("share").alias("above"))
    rated = _shrunk(hosts.join(domains, "domain"), "bad_share")
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n") + F.col("strength") + 1))
    return rated.select("host", "n", "bad", "bad_share", (F.col("bad_share") - z * deviation).alias("surely_bad"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", bad: str = "bad", limit: float = 0.3) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share``.

    ``rules`` maps a rule to ``allow`` or ``block``; where one fits it decides,
    elsewhere the host's reputation does, learned from the column ``bad`` of the
    same pages (null: unlabelled).  Input columns of the new names are replaced.
    """
    rows = pages.select(F.struct("*").alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), F.col(bad).alias("bad"))
    rated = host_reputation(rows.select("host", "bad")).select("host", "bad_share", "surely_bad")
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == k, F.lit(v)) for k, v in rules.items()], F.lit(None).cast("string"))
    by_host = F.when(F.col("surely_bad") > limit, "block").otherwise("allow")
    new = ["host", "path", "rule", "verdict", "bad_share"]
    judged = rows.drop("bad").join(rated, "host", "left").withColumn("rule", rule).withColumn("verdict", F.coalesce(by_rule, by_host))
    return judged.select(*[F.col(f"row.`{c}`").alias(c) for c in pages.columns if c not in new], *new)
