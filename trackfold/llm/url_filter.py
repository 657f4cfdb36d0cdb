"""Allow or block web pages by their URL: written rules first, then the host's reputation.

The reputation of a host is its rate of good pages, learnt from labelled ones
and shrunk by empirical Bayes: a host leans on its registered domain, a domain
on its suffix, a suffix on all pages.  How strongly is estimated from the
spread of the rates at each level (beta-binomial, method of moments).  A host
is blocked when even the upper posterior bound of its rate is too low, so a
host with few labels is never blocked on thin evidence alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.storage import ascii_lower, read, written

#: (host and path prefix, verdict); a rule holds for the host and all its subdomains.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

#: Labels that countries' registries put before their own, for companies, schools, offices and so on.
KINDS = ("ac", "co", "com", "edu", "gob", "gov", "gouv", "gv", "ltd", "mil", "ne", "net", "nhs", "nom", "or", "org", "plc", "sch")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or URL."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return ascii_lower(host), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one."""

    def fits(rule: str) -> Column:
        name, slash, prefix = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)

    ordered = sorted(rules, key=lambda r: -len(r[0]))
    pick = lambda value: F.coalesce(*[F.when(fits(r[0]), F.lit(value(r))) for r in ordered], F.lit(None).cast("string"))
    return pick(lambda r: r[0]), pick(lambda r: r[1])


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The domain that somebody registered, with the host's subdomains left out, and the suffix below which it stands.

    A suffix is the last label, or the last two where a country's registry
    deals out names by kind, as in ``co.uk``.
    """
    by_kind = host.rlike(rf"(?:^|\.)(?:{'|'.join(KINDS)})\.[a-z]{{2}}$")
    pick = lambda labels: F.when(by_kind, F.substring_index(host, ".", -labels - 1)).otherwise(F.substring_index(host, ".", -labels))
    return pick(2), pick(1)


def _shrunk(groups: DataFrame, parent_rate: Column, rate: str) -> DataFrame:
    """Add the groups' rates, shrunk towards their parents', and the ``weight`` of the parents in them.

    For a group of n pages, n (p - parent)^2 / (parent (1 - parent)) is 1 + (n - 1) rho
    on average, and the parent weighs as much as 1 / rho - 1 pages.
    """
    p = F.greatest(F.lit(0.001), F.least(F.lit(0.999), parent_rate))
    off = F.col("good") - F.col("n") * p
    spread, pages = groups.where("n > 0").agg(F.sum(off * off / (F.col("n") * p * (1 - p))) - F.count("*"), F.sum("n") - F.count("*")).first()
    weight = 1 / min(0.5, max(0.001, spread / pages)) - 1 if pages else 1.0
    return groups.withColumn("weight", F.lit(weight)).withColumn(rate, (F.col("good") + weight * p) / (F.col("n") + weight))


def reputations(labelled: DataFrame, z: float = 1.64) -> DataFrame:
    """Per host of ``labelled`` (``host``, ``good``: 0 to 1 or null): its shrunk rate of good pages and the posterior bounds."""
    hosts = labelled.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("good"))
    domain, suffix = registered_domain(F.col("host"))
    hosts = written(hosts, "host-counts").withColumns({"domain": domain, "suffix": suffix})
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    n, good = hosts.agg(F.sum("n"), F.sum("good")).first()
    suffixes = _shrunk(suffixes, F.lit(((good or 0) + 1) / ((n or 0) + 2)), "suffix_rate")
    domains = _shrunk(domains.join(suffixes.select("suffix", "suffix_rate"), "suffix"), F.col("suffix_rate"), "domain_rate")
    hosts = _shrunk(hosts.join(domains.select("domain", "domain_rate"), "domain"), F.col("domain_rate"), "host_rate")
    size = F.col("n") + F.col("weight")
    margin = z * F.sqrt(F.col("host_rate") * (1 - F.col("host_rate")) / (size + 1))
    return hosts.select("host", "n", "host_rate", (F.col("host_rate") - margin).alias("low"), (F.col("host_rate") + margin).alias("high"))


def judged(pages: DataFrame, outcomes: DataFrame, rules=RULES, least_good: float = 0.5) -> DataFrame:
    """Verdict on every page of ``pages`` (``page_id``, ``url``).

    ``outcomes`` (``page_id``, ``good``) covers some of the pages.  A page
    without a URL has an empty host and path and is judged like any other host.
    Repeated rows each get their verdict.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = reputations(parts.join(outcomes.groupBy("page_id").agg(F.avg("good").alias("good")), "page_id", "left"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("high") < least_good, "block").otherwise("allow")
    return parts.join(known, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "host_rate", "low", "high"
    )


def _longest(lines: Column) -> Column:
    """Fingerprint of the longest line, the line that best tells one text from another; null without a line of 40 characters."""
    top = F.array_max(F.transform(lines, lambda x: F.struct(F.length(x).alias("size"), x.alias("line"))))
    return F.when(top["size"] >= 40, F.sha2(top["line"], 256))


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcome of each page that holds a labelled document: the share of good labels among the documents with its longest paragraph."""
    entities = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&"))
    paragraphs = F.regexp_extract_all("html", F.lit(r"<p>(.*?)(?:</p>|<br>)"), F.lit(1))
    # inline tags go before entities are resolved, so that an escaped tag stays as text
    plain = lambda p: reduce(lambda c, e: F.replace(c, F.lit(e[0]), F.lit(e[1])), entities, F.regexp_replace(p, r"</?[A-Za-z][^<>]*>", ""))
    lines = pages.select("page_id", _longest(F.transform(paragraphs, plain)).alias("line"))
    known = docs.select("doc_id", _longest(F.split("text", "\n")).alias("line")).where("line is not null").join(labels.select("doc_id", "quality"), "doc_id")
    return lines.join(known.groupBy("line").agg(F.avg("quality").alias("good")), "line").select("page_id", "good")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    pages = read(spark, base_dir, "pages")
    outcomes = page_outcomes(pages, read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
    return judged(pages.select("page_id", "url"), outcomes)
