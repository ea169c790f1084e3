"""Allow or block page addresses by rules, else by the reputation of their host.

A host's share of bad pages is estimated from labelled pages and shrunk towards its
registered domain, which is shrunk towards its suffix, and that towards all pages: each
level is the beta prior of the next.  How strongly follows from the data (empirical
Bayes): the more the members of a level differ, the weaker the prior.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Second labels that are part of a suffix, as in example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
# Share of bad pages where nothing is known, and how many pages that counts for.
PRIOR_BAD = 0.05
PRIOR_PAGES = 1.0
# A telling word is in this many times as large a share of toxic texts as of others, and in at least so many texts.
TELLING = 15.0
LEAST_TEXTS = 5
# It follows more than this many different words per use; one from copies of a passage follows few.
VARIED = 0.5
MOST_WORDS = 1_000
# At most so many labels are sent to all tasks, which takes about 100 MB there.
SENT_LABELS = 1_000_000


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (like ``example.com/en/``) that fits the host or a parent of it, and the path's start."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{M}]+")


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of all ``documents`` that ``labels`` (unique doc_id, toxic) calls toxic (1) or not (0).

    Most documents share one label, or have none.  Only the ids of the others are sent to
    the texts, which so stay where they are read; with over ``SENT_LABELS`` of them the texts
    are shuffled once.
    """
    documents = documents.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    ids = stored(documents.select("doc_id").distinct().join(labels, "doc_id", "left"), "document-labels")
    counts = sorted(ids.groupBy("toxic").count().collect(), key=lambda r: -r["count"])
    usual = F.lit(counts[0].toxic if counts else None).cast("int")
    others = ids.where(~F.col("toxic").eqNullSafe(usual)).select("doc_id", F.col("toxic").alias("_toxic"), F.lit(True).alias("_other"))
    if sum(r["count"] for r in counts[1:]) <= SENT_LABELS:
        others = F.broadcast(others)
    toxic = F.when(F.col("_other"), F.col("_toxic")).otherwise(usual)
    return documents.join(others, "doc_id", "left").select("text", toxic.alias("toxic")).where("toxic is not null")


def telling_words(texts: DataFrame) -> list[str]:
    """Words typical of toxic texts, at most ``MOST_WORDS``; ``texts`` has ``text`` and ``toxic`` (0 or 1).

    The share of toxic texts with a word is taken two standard deviations low.
    """
    toxic, other = F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other")
    counts = texts.select("toxic", F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).where("word != ''").groupBy("word").agg(toxic, other)
    all_toxic, all_other = texts.agg(toxic, other).first()
    low = (F.col("toxic") - 2 * F.sqrt("toxic")) / max(all_toxic, 1)
    ratio = low / ((F.col("other") + 1) / max(all_other, 1))
    found = stored(counts.where((F.col("toxic") >= LEAST_TEXTS) & (ratio >= TELLING)).select("word", F.col("toxic").alias("n")), "frequent-toxic-words")
    words = _words(F.col("text"))
    uses = texts.where("toxic = 1").select(F.inline(F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))))
    uses = uses.join(found, "word").groupBy("word", "n").agg(F.count_distinct("before").alias("different"), F.count("*").alias("uses"))
    uses = uses.where(F.col("different") > VARIED * F.col("uses")).orderBy(F.desc("n"), "word").limit(MOST_WORDS)
    return [r.word for r in uses.collect()]


def page_outcomes(pages: DataFrame, words: Sequence[str]) -> DataFrame:
    """(page_id, bad): 1 for pages whose ``html`` has one of ``words`` outside its tags, else 0."""
    text = F.regexp_replace(F.coalesce("html", F.lit("")), "<[^<>]*>", " ")
    bad = F.arrays_overlap(_words(text), F.array(*map(F.lit, words)).cast("array<string>"))
    return pages.select("page_id", bad.cast("int").alias("bad"))


def _level(members: DataFrame, key: str, parent: str, prior: Column) -> DataFrame:
    """Posterior of each member of a level, given its parent's mean as ``prior``.

    With a spread ``rho`` of the members' true shares (0: all alike, 1: each all good or
    all bad), a member of n pages, x of them bad, has the beta posterior mean
    (rho x + (1 - rho) prior) / (rho n + 1 - rho).  With no spread that is the prior.
    """
    n, x = F.col("n"), F.col("bad")
    members = members.withColumn("prior", prior)
    noise = F.col("prior") * (1 - F.col("prior"))
    spread = members.agg((F.sum(F.pow(x - n * F.col("prior"), 2) - n * noise) / F.nullif(F.sum(n * (n - 1) * noise), F.lit(0.0))).alias("rho"))
    spread = spread.select(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce("rho", F.lit(0.0)))).alias("rho"))
    rho = F.col("rho")
    members = members.join(F.broadcast(spread))  # one row
    mean = F.when(n == 0, F.col("prior")).otherwise((rho * x + (1 - rho) * F.col("prior")) / F.greatest(rho * n + 1 - rho, F.lit(1e-12)))
    return members.withColumn("mean", mean).withColumn(
        "deviation", F.sqrt(F.greatest(F.lit(0.0), F.col("mean") * (1 - F.col("mean")) * rho / (rho * n + 1)))).drop("rho", "prior")


def host_reputation(outcomes: DataFrame, prior: float = PRIOR_BAD, second_level: Sequence[str] = SECOND_LEVEL) -> DataFrame:
    """Posterior share of bad pages of every host in ``outcomes`` (host, bad as 0 or 1, or null where unknown).

    A host without known outcomes takes over what is known of its domain, or of its suffix,
    and all hosts that of ``prior``, which counts as much as ``PRIOR_PAGES`` pages.
    ``second_level`` are labels that belong to the suffix before a country's two letters.
    Returns ``host``, ``n``, ``bad``, ``mean`` and ``deviation``.  Pages are summed per
    host before anything else, so a host with very many pages is one row from there on.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").cast("double").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad"))
    labels = F.split(F.regexp_replace("host", ":[0-9]*$", ""), r"\.")
    two = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*second_level)
    size = F.when(two, 2).otherwise(1)
    hosts = hosts.withColumn("suffix", F.array_join(F.slice(labels, -size, size), "."))
    domain = F.when(F.size(labels) > size, F.array_join(F.slice(labels, -(size + 1), size + 1), ".")).otherwise(F.col("host"))
    hosts = stored(hosts.withColumn("domain", domain), "labelled-hosts")
    total = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    everything = hosts.agg(((F.coalesce(F.sum("bad"), F.lit(0.0)) + prior * PRIOR_PAGES) / (F.coalesce(F.sum("n"), F.lit(0.0)) + PRIOR_PAGES)).alias("overall"))
    suffixes = hosts.groupBy("suffix").agg(*total).join(F.broadcast(everything))  # one row
    suffixes = _level(suffixes, "suffix", "overall", F.col("overall"))
    domains = hosts.groupBy("suffix", "domain").agg(*total).join(suffixes.select("suffix", F.col("mean").alias("above")), "suffix")
    domains = _level(domains, "domain", "suffix", F.col("above"))
    hosts = hosts.join(domains.select("suffix", "domain", F.col("mean").alias("above")), ["suffix", "domain"])
    return _level(hosts, "host", "domain", F.col("above")).select("host", "n", "bad", "mean", "deviation")


def judge_urls(pages: DataFrame, outcomes: DataFrame, allow: Sequence[str] = (), block: Sequence[str] = (),
               most_bad: float = 0.5, deviations: float = 1.645, second_level: Sequence[str] = SECOND_LEVEL) -> DataFrame:
    """Host, path, rule and verdict of every page address.

    ``outcomes`` has ``page_id`` and ``bad`` (0 or 1) for some pages.  The longest fitting
    rule decides; without one, a page is blocked if the lower posterior bound of its
    host's share of bad pages is over ``most_bad``.  A null address, or one without
    ``://``, has an empty host and path, fits no rule and is allowed.  A host without
    labelled pages is judged by its domain and suffix; if no page is labelled at all, it is
    allowed.  Repeated page rows each get a verdict; a page_id labelled
    several times counts as bad if any label says so, and null labels are ignored.
    """
    url = F.col("url").cast("string")
    pages = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    outcomes = outcomes.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    hosts = host_reputation(pages.where("host != ''").join(outcomes, "page_id", "left").select("host", "bad"), second_level=second_level)
    pages = pages.withColumn("rule", rule_of(F.col("host"), F.col("path"), [*allow, *block]))
    low = F.col("mean") - deviations * F.col("deviation")
    return pages.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.when(F.col("rule").isNotNull(), F.when(F.col("rule").isin(*block), "block").otherwise("allow"))
        .when(low > most_bad, "block").otherwise("allow").alias("verdict"),
        F.col("mean").alias("host_bad_share"), low.alias("host_bad_share_low"))
