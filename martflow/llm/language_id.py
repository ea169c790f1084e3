"""Language of texts from all evidence at hand, combined by Bayes' rule.

The text speaks through letter trigrams, counted over labelled documents.  Pages add the
language their markup declares and their address: how far a declaration can be trusted,
and which languages a host, its domain and its suffix hold, is counted over all rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.tables import stored
from martflow.llm.text_blocks import add_text_columns, text_blocks

TRIGRAM_BITS = 15
# A letter is part of three trigrams, so their evidence counts a third.
TEXT_WEIGHT = 1 / 3
PRIOR_ROWS = 10.0

_UNREAD = re.compile(r"(?i)<(script|style|nav|footer)\b")
_TAG = re.compile(r"<[^>]*>")
_REFERENCE = re.compile(r"&#?\w+;")


def text_of_markup(html: str) -> str:
    """Text of a page without tags, references, menus, footers, scripts and styles, in one pass."""
    parts, at, look, endless = [], 0, 0, set()
    while found := _UNREAD.search(html, look):
        name, look = found[1].lower(), found.end()
        end = None if name in endless else re.compile(rf"(?i)</{name}\s*>").search(html, look)
        if end:
            parts.append(html[at:found.start()])
            at = look = end.end()
        else:
            endless.add(name)
    text = " ".join([*parts, html[at:]])
    last = text.rfind(">") + 1  # beyond it no tag can end
    return _REFERENCE.sub(" ", _TAG.sub(" ", text[:last]) + text[last:])


def trigrams(data: np.ndarray) -> np.ndarray:
    """Hash of the three bytes from each place of a block on (two less than bytes)."""
    lower = data | ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    wide = lower.astype(np.uint32)
    return ((wide[:-2] * np.uint32(65599) + wide[1:-1]) * np.uint32(65599) + wide[2:]) * np.uint32(2654435761) >> np.uint32(32 - TRIGRAM_BITS)


def train_trigrams(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each trigram in each of them.

    Counts all rows of ``documents`` (text, lang) with a language.  A task sends its sums
    only; the model's size is the number of languages times 2**15, whatever the input.
    """
    size = 1 << TRIGRAM_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), object)
            for row, data, offsets in text_blocks(batch.column(0)):
                if len(data) > 2:
                    grams = trigrams(data)
                    for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                        if b - a > 2:
                            total = sums.setdefault(languages[row + k], np.zeros(size, np.int64))
                            total += np.bincount(grams[a:b - 2], minlength=size)
        for language, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used, pa.int64()),
                                              pa.array(total[used], pa.int64())], ["lang", "gram", "n"])

    rows = documents.where("lang is not null and text is not null").select(F.col("text").cast("string"), "lang")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), size), 0.5)
    table[np.searchsorted(languages, counts["lang"].tolist()), counts["gram"]] += counts["n"]
    return languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def text_evidence(rows: DataFrame, model: np.ndarray, markup: bool) -> DataFrame:
    """Adds ``evidence``: for each language, the weighted log likelihood of the whole text.

    With ``markup`` the text is that of an HTML page.  Without languages the array is empty.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def block(texts: pa.Array) -> list[pa.Array]:
        if markup:
            texts = pa.array([text_of_markup(t) if t else "" for t in texts.to_pylist()], pa.string())
        out = []
        for _, data, offsets in text_blocks(texts):
            grams = trigrams(data) if len(data) > 2 else np.zeros(0, np.uint32)
            ends = np.maximum(offsets[1:] - 2, offsets[:-1]).clip(max=len(grams))
            starts = offsets[:-1].clip(max=len(grams))
            sums = [np.concatenate([[0.0], np.cumsum(row[grams], dtype=np.float64)]) for row in shared.value]
            out.append(np.array([s[ends] - s[starts] for s in sums]).reshape(len(sums), len(starts)).T * TEXT_WEIGHT)
        flat = np.concatenate(out).reshape(-1) if out else np.zeros(0)
        return [pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(model)), pa.array(flat))]

    return add_text_columns(rows, "evidence array<double>", block)


def _normal(logs: Column) -> Column:
    """Probabilities of an array of log weights."""
    shifted = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(shifted, lambda x: x / F.aggregate(shifted, F.lit(0.0), lambda a, b: a + b))


def _counts(rows: DataFrame, keys: Sequence[str], n: int, name: str) -> DataFrame:
    """For each key, how many rows each language has by the evidence of the texts."""
    sums = F.array(*(F.sum(F.col("by_text")[i]) for i in range(n)))
    return rows.groupBy(*keys).agg(sums.alias(name))


def _smoothed(counts: Column, prior: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, prior, lambda c, p: (c + PRIOR_ROWS * p) / (total + PRIOR_ROWS))


def identify_languages(rows: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Language and its probability for rows with ``evidence``, ``declared`` and ``host``.

    The prior of a row is the language mix of its host, smoothed towards that of its
    registered domain, then its suffix, then all rows.  The declared language counts by
    how often rows of each language declare it.  A null or empty host leaves the mix of
    all rows, a null declaration changes nothing, and rows without any evidence get the
    most frequent language.  Without known languages the result is null.  Counts are
    grouped sums that are joined back, so a host with very many rows is one small row.
    All columns but ``evidence`` are kept, and ``language`` and ``probability`` are added or
    replaced.
    """
    n = len(languages)
    kept = [c for c in rows.columns if c.lower() not in ("evidence", "language", "probability")]
    if not n:
        return rows.select(*kept, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    rows = rows.select(F.struct(*kept).alias("given"), "evidence", "declared", "host")
    rows = rows.withColumn("by_text", _normal(F.col("evidence")))
    labels = F.split("host", r"\.")
    named = F.when(F.col("host") != "", F.col("host"))
    rows = rows.withColumns({"host": named, "domain": F.when(named.isNotNull(), F.array_join(F.slice(labels, -F.least(F.lit(2), F.size(labels)), F.lit(2)), ".")),
                             "suffix": F.when(named.isNotNull(), F.element_at(labels, -1))})
    rows = stored(rows, "language-evidence")
    everything = stored(_counts(rows, [], n, "all_rows"), "language-mix")
    even = F.array(*[F.lit(1.0 / n)] * n)
    overall = everything.select(_smoothed(F.coalesce("all_rows", F.transform(even, lambda x: x * 0)), even).alias("overall"))
    hosts = _counts(rows.where("host is not null"), ["host", "domain", "suffix"], n, "of_host")
    sums = lambda name, to: F.array(*(F.sum(F.col(name)[i]) for i in range(n))).alias(to)
    hosts = stored(hosts, "language-hosts")
    domains = hosts.groupBy("domain", "suffix").agg(sums("of_host", "of_domain"))
    suffixes = domains.groupBy("suffix").agg(sums("of_domain", "of_suffix")).join(F.broadcast(overall))  # one row
    suffixes = suffixes.select("suffix", _smoothed(F.col("of_suffix"), F.col("overall")).alias("above"))
    domains = domains.join(suffixes, "suffix").select("domain", _smoothed(F.col("of_domain"), F.col("above")).alias("above"))
    hosts = hosts.join(domains, "domain").select("host", _smoothed(F.col("of_host"), F.col("above")).alias("prior"))

    declared = _counts(rows.where("declared is not null"), ["declared"], n, "declaring")
    totals = F.array(*(F.sum(F.col("declaring")[i]) for i in range(n)))
    total = stored(declared, "language-declarations").agg(totals.alias("total"))
    declared = declared.join(F.broadcast(total))  # one row
    trust = F.zip_with("declaring", "total", lambda c, t: F.log((c + 0.5) / (t + 1.0)))
    declared = declared.select("declared", trust.alias("trust"))

    rows = rows.join(hosts, "host", "left").join(declared, "declared", "left").join(F.broadcast(overall))  # one row
    terms = [F.col("evidence"), F.transform(F.coalesce("prior", "overall"), lambda x: F.log(x)), F.coalesce("trust", F.transform(even, lambda x: x * 0))]
    rows = rows.withColumn("posterior", _normal(reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), terms)))
    best = F.array_position("posterior", F.array_max("posterior"))
    names = F.array(*map(F.lit, languages))
    return rows.withColumns({"language": F.element_at(names, best.cast("int")), "probability": F.array_max("posterior")}).select(
        "given.*", "language", "probability")
