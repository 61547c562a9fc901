"""Page addresses judged by rules, and by the reputation of their host.

Rules name a host and the start of a path, such as ``example.org/es/``. A rule
fits its host and all hosts below it; the longest fitting rule decides. Pages
that rules decide are labelled outcomes: blocked or allowed. They tell about
the other pages of the same host, but most hosts have few or none. So every
host's share of blocked pages is estimated by empirical Bayes: the share of all
labelled pages is the prior of each suffix (``org``), the suffix that of its
registered domains (``example.org``), and the domain that of its hosts. How
strongly a level trusts its prior comes from how much its members differ: the
moment estimate of a beta-binomial distribution. A page without a rule is
blocked when the lower bound of its host's share lies above one half; a host
without labelled pages is judged as its domain.

Everything is a DataFrame expression. Pages are summed per host before any
shuffle, and pages meet their host's verdict in an ordinary join, which adaptive
execution splits where one host holds very many pages.

Edge cases: a null address, or one without ``://``, has an empty host and path
and is judged as a host of its own; repeated rows are judged alike and each count
as an outcome; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm.inputs import pages
from pairscore.sources.storage import save_table

#: Address rules: host and start of the path, and what to do.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Suffixes of two parts, below which domains are registered.
TWO_PART_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "com.br", "co.in", "co.jp", "co.nz", "co.za")
#: A host is blocked when its share of blocked pages exceeds this share by so
#: many standard deviations.
MOST_BLOCKED = 0.5
DEVIATIONS = 2.0
#: Least and most labelled pages that a prior weighs as much as.
WEIGHTS = (1.0, 1000.0)

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        below = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found = F.when(below & F.col("path").startswith(slash + path), F.lit(rule)).otherwise(found)
    return found


def addresses(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id`` with the address's ``host`` and ``path``, the ``rule`` that
    fits it, and the ``site``: the host without user name and port."""
    url = F.coalesce(F.col("url"), F.lit(""))
    parts = pages.select(
        "page_id", _lower(F.regexp_extract(url, _ADDRESS, 1)).alias("host"), F.regexp_extract(url, _ADDRESS, 2).alias("path")
    )
    site = F.regexp_replace(F.substring_index("host", "@", -1), r":[0-9]*\z", "")
    return parts.select("page_id", "host", "path", _fitting_rule(rules).alias("rule"), site.alias("site"))


def _verdict(rules: dict[str, str]) -> Column:
    """What the fitting rule says, or null."""
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    return F.when(F.col("rule").isin(blocking), "block").when(F.col("rule").isNotNull(), "allow")


def _outcomes(found: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Labelled and blocked pages of every site, with its domain and suffix."""
    sites = found.groupBy("site").agg(
        F.count("rule").alias("n"), F.count_if(_verdict(rules) == "block").alias("blocked")
    )
    two_parts = F.substring_index("site", ".", -2)
    wide = two_parts.isin(list(TWO_PART_SUFFIXES))
    return sites.withColumns(
        {
            "suffix": F.when(wide, two_parts).otherwise(F.substring_index("site", ".", -1)),
            "domain": F.when(wide, F.substring_index("site", ".", -3)).otherwise(two_parts),
        }
    )


def _weight(groups: DataFrame) -> float:
    """How many labelled pages the ``prior`` of these groups weighs as much as.

    Were all groups alike, the squared distance of ``blocked`` from ``n * prior``
    would on average be the binomial variance. What it has beyond that gives the
    correlation within groups, and the weight is its inverse less one.
    """
    n, prior = F.col("n"), F.col("prior")
    variance = prior * (1 - prior)
    beyond, most, labelled = groups.agg(
        F.sum((F.col("blocked") - n * prior) ** 2 - n * variance), F.sum(n * (n - 1.0) * variance), F.sum("n")
    ).first()
    least_weight, most_weight = WEIGHTS
    # A prior can't be surer than all the labelled pages it comes from.
    most_weight = max(min(most_weight, labelled or 0), least_weight)
    if not most or beyond <= 0:
        return most_weight
    return min(max(most / beyond - 1, least_weight), most_weight)


def _below(groups: DataFrame, above: DataFrame, key: str) -> DataFrame:
    """Adds to every group its ``prior``: the estimate for the group of ``above``
    that holds it, without its own pages, which would count twice."""
    weight = _weight(above)
    outer = above.select(key, *[F.col(c).alias(f"outer_{c}") for c in ("n", "blocked", "prior")])
    others = F.col("outer_blocked") - F.col("blocked") + weight * F.col("outer_prior")
    prior = others / (F.col("outer_n") - F.col("n") + weight)
    return groups.join(outer, key).select(*groups.columns, prior.alias("prior"))


def reputations(outcomes: DataFrame) -> DataFrame:
    """Each site's estimated ``share`` of blocked pages and its ``deviation``."""
    domains = outcomes.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    n, blocked = suffixes.agg(F.sum("n"), F.sum("blocked")).first()
    suffixes = suffixes.withColumn("prior", F.lit(((blocked or 0) + 1) / ((n or 0) + 2)))
    sites = _below(outcomes, _below(domains, suffixes, "suffix"), "domain")
    weight = _weight(sites)
    total = F.col("n") + weight
    shares = sites.select("site", total.alias("total"), ((F.col("blocked") + weight * F.col("prior")) / total).alias("share"))
    return shares.select("site", "share", F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("total") + 1)).alias("deviation"))


def judge(pages: DataFrame, rules: dict[str, str] = RULES, most: float = MOST_BLOCKED, deviations: float = DEVIATIONS) -> DataFrame:
    """One row per page: ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or
    ``block``) and the host's estimated ``share`` of blocked pages."""
    found = addresses(pages, rules)
    outcomes = save_table(_outcomes(found, rules), "url-outcomes")
    known = save_table(reputations(outcomes), "url-reputations")
    by_host = F.when(F.col("share") - deviations * F.col("deviation") > most, "block").otherwise("allow")
    verdict = F.coalesce(_verdict(rules), by_host)
    return found.join(known, "site", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "share")


def judged_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page of the ``pages`` table."""
    return judge(pages(spark, data_dir))
