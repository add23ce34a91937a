"""Page filtering by URL rules and by the reputation of hosts.

A host's share of good pages is estimated from labelled pages. Hosts have few labels or
none, so each estimate is shrunk towards its registered domain's, that one towards its
suffix's, and that one towards the overall share. How strongly is learnt from the data:
the less the hosts of a domain differ, the more a domain says about them (empirical
Bayes with beta-binomial counts). A page is blocked only if its host is bad with
confidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.scratch import Scratch

#: Verdict, host with all its subdomains, and the start of the path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

# Labels under which countries register names, as in co.uk or com.au.
_SECOND_LEVEL = "ac|co|com|edu|gob|gov|gouv|go|mil|ne|net|or|org"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null URL or one without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The domain that was registered and the suffix it lies under; an address or a single label is its own domain.

    A user name before the host and a port after it are no part of either.
    """
    host = F.regexp_replace(host, "^.*@|:[0-9]*$", "")
    suffix = F.regexp_extract(host, rf"((?:\.(?:{_SECOND_LEVEL}))?\.[a-z]{{2}}|\.[^.]*)$", 1)
    domain = F.regexp_extract(host, rf"([^.]+(?:(?:\.(?:{_SECOND_LEVEL}))?\.[a-z]{{2}}|\.[^.]*))$", 1)
    own = (domain == "") | host.rlike(r"^[0-9.:]+$")
    return F.when(own, host).otherwise(domain), F.when(own, "").otherwise(suffix)


def host_reputation(pages: DataFrame, least_share: float = 0.5, deviations: float = 2.0) -> DataFrame:
    """One row per host: ``host``, ``good_share``, ``upper_bound``, ``trusted``.

    ``pages`` has ``host`` and ``good`` (1, 0, or null where a page has no label). A host is
    distrusted if even the upper bound of its share, so many standard deviations of the
    posterior above the mean, is below ``least_share``. Without any label all are trusted.
    """
    domain, suffix = registered_domain(F.col("host"))
    hosts = pages.groupBy("host").agg(F.sum("good").alias("good"), F.count("good").alias("n")) \
        .select("host", domain.alias("domain"), suffix.alias("suffix"), F.coalesce("good", F.lit(0)).alias("good"), "n")
    # Every level is read several times; this is one row per host.
    hosts = Scratch(pages.sparkSession, "host-reputation").write(hosts, "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = suffixes.agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    overall = F.lit((total.good + 1) / (total.n + 1))

    suffixes = _shrunk(suffixes, overall, "suffix_share").select("suffix", "suffix_share")
    domains = _shrunk(domains.join(suffixes, "suffix"), F.col("suffix_share"), "domain_share").select("domain", "domain_share")
    hosts = _shrunk(hosts.join(domains, "domain"), F.col("domain_share"), "good_share")
    spread = F.sqrt(F.col("good_share") * (1 - F.col("good_share")) / (F.col("n") + F.col("strength") + 1))
    bound = F.least(F.lit(1.0), F.col("good_share") + deviations * spread)
    return hosts.select("host", "good_share", bound.alias("upper_bound"), (bound >= least_share).alias("trusted"))


def _shrunk(groups: DataFrame, prior: Column, name: str) -> DataFrame:
    """Posterior mean of each group's share, and the prior's strength in labels.

    The strength follows from how much more the groups' shares differ than chance would
    make them, by comparing the variance between groups with that within them.
    """
    share = F.col("good") / F.col("n")
    x = groups.where("n > 0").agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n").cast("double") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * (share - prior) ** 2).alias("between"), F.sum(F.col("n") * share * (1 - share)).alias("within")).first()
    strength = 100.0
    if x.k > 1 and x.n > x.k:
        between, within = x.between / (x.k - 1), x.within / (x.n - x.k)
        size = (x.n - x.squares / x.n) / (x.k - 1)
        alike = (between - within) / max(between + (size - 1) * within, 1e-9)
        strength = min(max((1 - alike) / max(alike, 1e-3), 1.0), 1000.0)
    return groups.withColumn("strength", F.lit(strength)) \
        .withColumn(name, (F.col("good") + strength * prior) / (F.col("n") + strength))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``good_share``.

    The longest rule that fits a URL decides; elsewhere the host's reputation does, from
    ``outcomes`` (``page_id``, ``good`` 0 or 1; several per page count each, nulls don't).
    Null URLs and such without ``://`` share the empty host. ``rule`` is null where none
    fits. Rows repeated under one ``page_id`` are judged each.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = parts.select("page_id", "host").join(outcomes.select("page_id", "good"), "page_id", "left")
    found = parts.join(host_reputation(labelled), "host", "left") \
        .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    return found.select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("trusted"), "allow").otherwise("block")).alias("verdict"), "good_share")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page; one whose URL names a labelled document has that document's quality as outcome."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    named = pages.select("page_id", F.regexp_extract(url_parts(F.col("url"))[1], r"/([0-9]{1,18})", 1).alias("doc_id")) \
        .where("doc_id <> ''").withColumn("doc_id", F.col("doc_id").cast("bigint"))
    return judge_pages(pages, named.join(labels, "doc_id").select("page_id", "good"))
