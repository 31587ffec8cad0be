"""Filtering page addresses by host rules and by the reputation of their host.

Explicit rules decide first.  All other pages are judged by how the labelled
pages of their host turned out.  Few labels say little, so each host's record
is shrunk towards its registered domain's, that towards its suffix's, and that
towards the whole corpus: at every level the parent's rate acts as a
beta-binomial prior whose weight is estimated from how much the children's
rates really differ.  A host is blocked only if even the optimistic end of its
posterior is below the share of good pages asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxylog.llm.chunks import ascii_lower
from proxylog.sources.storage import stage

#: Without a list of suffixes: a kind of registrant under a country, such as ``gov.uk``, else the last label.
USUAL_SUFFIX = r"(?:^|\.)((?:ac|co|com|edu|go|gob|gov|gouv|mil|ne|net|nhs|or|org|sch)\.[a-z]{2}|[^.]+)$"
#: A user name before a host, or a port or dot behind it.
NOT_HOST = r"^.*@|:[0-9]*$|\.$"
IP_ADDRESS = r"^[0-9.]+$|^\["


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and the start of a path, such as ``example.org/es/``."""

    verdict: str
    place: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its leading slash, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def read_public_suffixes(spark: SparkSession, path: str) -> DataFrame:
    """The rules of a public suffix file as ``suffix``: one a line, without comments and blank lines."""
    rule = F.regexp_extract("value", r"^\s*(\S+)", 1)
    return spark.read.text(path).select(F.lower(rule).alias("suffix")).filter((F.col("suffix") != "") & ~F.col("suffix").startswith("//"))


def with_domains(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """``hosts`` with the ``suffix`` that each distinct ``host`` is registered under, and its ``domain``.

    ``suffixes`` holds public suffix rules (``co.uk``, ``*.ck``, ``!www.ck``) in a
    column ``suffix``; the longest fitting rule counts, and one with ``!`` before all
    others.  It is broadcast, being a list of some thousand registries.  Without it
    :data:`USUAL_SUFFIX` decides.  User names and ports do not count.  An address in
    numbers is its own domain and suffix.
    """
    named = hosts.withColumn("_name", F.regexp_replace("host", NOT_HOST, ""))
    last = lambda n: F.call_function("substring_index", F.col("_name"), F.lit("."), n * -1)
    if suffixes is None:
        suffix = F.regexp_extract("_name", USUAL_SUFFIX, 1)
    else:
        rule = lambda text, first, labels: F.struct(text.alias("suffix"), first.alias("first"), labels.alias("labels"))
        fitting = F.transform(F.sequence(F.lit(1), F.size(F.split("_name", r"\."))), lambda n: F.array(
            rule(last(n), F.lit(False), n),
            rule(F.concat(F.lit("*."), last(n - 1)), F.lit(False), n),
            rule(F.concat(F.lit("!"), last(n)), F.lit(True), n - 1),
        ))
        found = (
            named.select("host", F.inline(F.flatten(fitting))).join(F.broadcast(suffixes.select("suffix").distinct()), "suffix")
            .groupBy("host").agg(F.max(F.struct("first", "labels"))["labels"].alias("_labels"))
        )
        named = named.join(found, "host", "left")
        suffix = last(F.coalesce("_labels", F.lit(1)))
    numeric = F.col("_name").rlike(IP_ADDRESS)
    return (
        named.withColumn("suffix", F.when(numeric, F.col("_name")).otherwise(suffix))
        .withColumn("domain", last(F.size(F.split("suffix", r"\.")) + 1))
        .drop("_name", "_labels")
    )


def _prior_weight(records: DataFrame) -> float:
    """How many labelled pages a parent's rate is worth to its children.

    By the method of moments: the children's spread around ``prior``, beyond
    what chance gives, says how far they really differ.  Kept from 2 to 1000.
    """
    n, p = F.col("n"), F.col("prior")
    row = records.filter(n > 1).agg(
        F.sum(n * F.pow(F.col("k") / n - p, 2)).alias("spread"),
        F.sum(p * (1 - p)).alias("chance"),
        F.sum(n - 1).alias("size"),
    ).first()
    extra = (row.spread - row.chance) / row.size if row.size else 0.0
    if extra <= 0:
        return 1000.0
    return min(max(row.chance / max(row.size, 1.0) / extra, 2.0), 1000.0)


def _shrunk(records: DataFrame, parents: DataFrame, link: str) -> DataFrame:
    """``records`` with the beta posterior under their parent's rate, and its mean as ``rate``."""
    known = records.join(parents.select(link, F.col("rate").alias("prior")), link)
    weight = _prior_weight(known)
    good = F.col("k") + F.col("prior") * weight
    bad = F.col("n") - F.col("k") + (1 - F.col("prior")) * weight
    return known.withColumns({"alpha": good, "beta": bad, "rate": good / (good + bad)})


def host_reputation(outcomes: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Posterior of the share of good pages for each host that has a labelled page.

    ``outcomes`` has ``host`` and ``good`` (1, 0 or null, which is no label);
    ``suffixes`` are those of :func:`with_domains`.
    Returns ``host``, ``domain``, ``suffix``, ``pages``, ``good_pages``, and
    ``alpha`` and ``beta``, the parameters of the host's posterior.  Without any
    labelled page the result is empty.
    """
    good = F.col("good").cast("double")
    labelled = outcomes.filter(F.col("good").isNotNull() & F.col("host").isNotNull())
    records = labelled.groupBy("host").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(good).alias("k"))
    hosts = stage(with_domains(records, suffixes), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    # One page of each kind more keeps the corpus rate inside (0, 1).
    corpus = ((total.k or 0.0) + 1) / ((total.n or 0.0) + 2)
    sums = [F.sum("n").alias("n"), F.sum("k").alias("k")]
    suffixes = hosts.groupBy("suffix").agg(*sums)
    suffixes = _shrunk(suffixes, suffixes.select("suffix", F.lit(corpus).alias("rate")), "suffix")
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*sums), suffixes, "suffix")
    return _shrunk(hosts, domains, "domain").select(
        "host", "domain", "suffix", F.col("n").cast("long").alias("pages"),
        F.col("k").cast("long").alias("good_pages"), "alpha", "beta",
    )


def optimistic_share(alpha: Column, beta: Column, deviations: float) -> Column:
    """Upper end of the posterior: its mean plus some standard deviations, at most 1."""
    n = alpha + beta
    return F.least(alpha / n + deviations * F.sqrt(alpha * beta / (n * n * (n + 1))), F.lit(1.0))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: list[Rule],
    least_good: float = 0.5,
    deviations: float = 2.0,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Allow or block every page.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` and ``suffixes`` are as in
    :func:`host_reputation`.  The longest fitting rule decides.  Without one, a
    page is blocked when :func:`optimistic_share` of its host's good pages is
    below ``least_good``; a host without labels is allowed.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (its place, else null), ``verdict`` and
    ``good_share``, the optimistic share (null for hosts without labels).  A null
    url, or one without ``://``, has an empty host and path; repeated pages are each judged.  ``rules`` is a
    configured list: it becomes part of the expression.
    """
    placed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fitting = [
        F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.place).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: -len(r.place))
    ]
    by_rule = F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))
    standing = host_reputation(outcomes, suffixes).select(
        "host", optimistic_share(F.col("alpha"), F.col("beta"), deviations).alias("good_share")
    )
    return placed.withColumn("_by", by_rule).join(standing, "host", "left").select(
        "page_id", "host", "path", F.col("_by.rule").alias("rule"),
        F.coalesce(F.col("_by.verdict"), F.when(F.col("good_share") < least_good, "block").otherwise("allow")).alias("verdict"),
        "good_share",
    )
