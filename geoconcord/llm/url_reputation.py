"""Judge pages by the reputation of their hosts, learned from labelled page outcomes.

Few pages of a host are labelled, so a host's share of bad pages is shrunk
towards that of its registered domain, the domain's towards that of its suffix,
and the suffix's towards the overall share. Each level has a beta prior whose
mean is the level above and whose strength is fitted to how much the groups
differ beyond chance. A host is blocked when the lower bound of its posterior
share of bad pages is above the cutoff. Explicit rules go first.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common public suffixes of several labels; every other suffix is the last label.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "gov.uk", "org.uk")
# What str.split() splits at.
_SPACE = r"[\x09-\x0d\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule like ``example.net/en/`` that covers the host, or a parent of it, and the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def _suffix_and_domain(host: Column, suffixes: Collection[str]) -> tuple[Column, Column]:
    """The longest listed suffix of the host, else its last label, and that with one more label."""
    labels = F.regexp_replace(host, r":\d*$", "")
    last = lambda n: F.substring_index(labels, ".", -n)
    by_length: dict[int, list[str]] = {}
    for listed in suffixes:
        by_length.setdefault(listed.count(".") + 1, []).append(listed)
    suffix, domain = last(1), last(2)
    for n, listed in sorted(by_length.items()):
        found = last(n).isin(*listed)
        suffix, domain = F.when(found, last(n)).otherwise(suffix), F.when(found, last(n + 1)).otherwise(domain)
    return suffix, domain


def _posterior(groups: DataFrame, prior: Column) -> DataFrame:
    """Add ``_a`` and ``_b``, the posterior's parameters, to groups with ``bad`` of ``seen`` outcomes.

    The prior strength is the moment estimate: the excess of the groups' squared
    deviations from their prior means over what sampling alone gives.
    """
    spread = F.col("seen") * F.pow(F.try_divide(F.col("bad"), F.col("seen")) - F.col("_prior"), 2)
    noise = F.col("_prior") * (1 - F.col("_prior"))
    groups = groups.withColumn("_prior", prior)
    m = groups.where("seen > 0").agg(F.sum(spread).alias("spread"), F.sum(noise).alias("noise"),
                                     F.sum(noise * (F.col("seen") - 1)).alias("room")).first()
    excess = ((m.spread or 0.0) - (m.noise or 0.0)) / m.room if m.room else 0.0
    strength = 1.0 / min(max(excess, 1e-3), 0.5) - 1.0
    return groups.withColumn("_a", F.col("_prior") * strength + F.col("bad")) \
        .withColumn("_b", (1 - F.col("_prior")) * strength + F.col("seen") - F.col("bad"))


def host_reputation(outcomes: DataFrame, z: float = 1.645, suffixes: Collection[str] = LONG_SUFFIXES) -> DataFrame:
    """One row per host: outcomes ``seen`` and ``bad``, posterior mean ``bad_rate`` and its lower bound.

    ``outcomes`` has ``host`` and ``bad`` (true, false or null where a page is
    not labelled). A host without labelled pages gets its domain's estimate.
    The bound is the mean less ``z`` posterior standard deviations. ``suffixes``
    lists the suffixes of several labels under which domains are registered, in lower case.
    """
    suffix, domain = _suffix_and_domain(F.col("host"), suffixes)
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("seen"),
                                         F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad")) \
        .withColumn("suffix", suffix).withColumn("domain", domain)
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("seen").alias("seen")).first()
    prior = F.lit(((total.bad or 0) + 1.0) / ((total.seen or 0) + 2.0))
    levels = hosts
    for keys in (["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        groups = hosts.groupBy(keys).agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
        if len(keys) > 1:
            groups = groups.join(levels.select(*keys[:-1], "_mean"), keys[:-1])
            prior = F.col("_mean")
        levels = _posterior(groups, prior).withColumn("_mean", F.col("_a") / (F.col("_a") + F.col("_b")))
    n = F.col("_a") + F.col("_b")
    sd = F.sqrt(F.col("_a") * F.col("_b") / (n * n * (n + 1)))
    return levels.select("host", "domain", "suffix", "seen", "bad", F.col("_mean").alias("bad_rate"),
                         F.greatest(F.lit(0.0), F.col("_mean") - z * sd).alias("bad_rate_at_least"))


def text_key(text: Column) -> Column:
    """A hash of a text that white space does not change; null for texts without any other character."""
    bare = F.regexp_replace(F.replace(text, F.lit(" "), F.lit("")), _SPACE, "")
    return F.when(bare != "", F.md5(bare))


def outcomes_by_text(pages: DataFrame, labelled: DataFrame, id_column: str = "page_id", text: str = "text") -> DataFrame:
    """The id and ``bad`` of every page that carries a labelled text.

    ``pages`` has the main text, ``labelled`` the ``text_key`` and ``bad`` of
    documents. A page may put a title line before the text; a document that has
    that line too goes first. A text with several labels is bad if at least half
    of them say so.
    """
    labels = labelled.groupBy("text_key").agg((F.avg(F.col("bad").cast("double")) >= 0.5).alias("bad"))
    untitled = F.regexp_replace(text, r"^[^\n]*\n\n", "")
    keys = pages.select(id_column, F.posexplode(F.array(text_key(F.col(text)), text_key(untitled))).alias("_place", "text_key"))
    return keys.join(labels, "text_key").groupBy(id_column).agg(F.min_by("bad", "_place").alias("bad"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], id_column: str = "page_id",
               url: str = "url", cutoff: float = 0.5, suffixes: Collection[str] = LONG_SUFFIXES) -> DataFrame:
    """Allow or block every page by the longest rule that covers it, else by its host's reputation.

    ``rules`` maps a rule to ``allow`` or ``block``. ``outcomes`` has the page's
    id and ``bad``; an id should be labelled once. Null urls and urls without
    ``://`` share the empty host. Returns the id, ``host``, ``path``, ``rule``,
    ``verdict`` and the host's ``bad_rate`` and ``bad_rate_at_least``. ``suffixes``
    is as in :func:`host_reputation`.
    """
    parts = pages.select(F.col(id_column), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    labelled = parts.select(id_column, "host").join(outcomes.select(id_column, "bad"), id_column, "left")
    judged = parts.join(host_reputation(labelled, suffixes=suffixes), "host")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    by_host = F.when(F.col("bad_rate_at_least") > cutoff, "block").otherwise("allow")
    return judged.withColumn("rule", rule).withColumn("verdict", F.coalesce(by_rule, by_host)).select(
        id_column, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_at_least")
