"""How the wording of each source differs from that of its language.

Shares of terms are compared between the sources of a language, and for each source the
terms are listed that it uses most above its language.  A term can only be among the k
most telling ones if fewer than k others are at least as frequent in the source, at most as
frequent in the language, and earlier in order: the dominance skyband.  Partitions keep
their own skyband, the skybands are merged, and only what is left is ranked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.tables import stored

# Runs of letters; every byte of a non-ASCII character counts as one.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_BETWEEN = re.compile(rb"[^a-z\x80-\xff]")
_PIECE_BYTES = 1 << 20
# Counts that a task holds before it passes them on.
_HELD_TERMS = 400_000
_CELLS = 1 << 21
_STRIP = 512


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a whole text, piece by piece; no piece ends within a term."""
    at = 0
    while at < len(text):
        cut = _BETWEEN.search(text, at + _PIECE_BYTES)
        end = cut.start() if cut else len(text)
        yield _TERM.findall(text, at, end)
        at = end


def count_terms(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_documents), in several rows that add up.

    ``n`` are occurrences.  Null texts, languages and sources count as empty ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (found, texts) in counts.items():
                if found:
                    yield pa.RecordBatch.from_arrays([
                        pa.array([lang] * len(found)), pa.array([source] * len(found)),
                        pa.array(found.keys(), pa.binary()).cast(pa.string()),
                        pa.array(found.values(), pa.int64()), pa.array([texts[t] for t in found], pa.int64())],
                        ["lang", "source", "term", "n", "n_documents"])
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                found, texts = counts.setdefault((lang, source), (Counter(), Counter()))
                held -= len(found)
                seen: set[bytes] = set()
                for terms in _terms(text.encode().lower()):
                    found.update(terms)
                    seen.update(terms)
                texts.update(seen)
                held += len(found)
                if held > _HELD_TERMS:
                    yield from flush()
                    held = 0
        yield from flush()

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return documents.select(*text).mapInArrow(run, "lang string, source string, term string, n long, n_documents long")


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed share in parts of a thousand million, as an exact whole number."""
    whole = f"cast({total} as decimal(20,0)) + 5 * cast({terms} as decimal(18,0))"
    return F.expr(f"1 + (cast({n} as decimal(20,0)) + 5) * 1000000000 div ({whole})")


def skyband(rows: DataFrame, k: int) -> DataFrame:
    """Terms that fewer than ``k`` others of their group and partition dominate.

    ``rows`` has (lang, source, term, n, lang_n).  Sorted by term, whatever dominates a term
    comes before it, and k of those are in the skyband themselves if there are k at all;
    so each term is compared with the skyband so far, the only thing a task holds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, often, rare = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"])
            change = np.array(pa.compute.or_(*(pa.compute.not_equal(c.slice(1), c.slice(0, len(c) - 1)) for c in batch.columns[:2])), bool)
            edges = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
            n, lang_n = (batch.column(i).to_numpy() for i in (3, 4))
            kept = np.zeros(batch.num_rows, bool)
            for start, end in zip(edges, edges[1:]):
                if (key := keys[start].as_py()) != group:
                    group, often, rare = key, often[:0], rare[:0]
                for at in range(start, end, _STRIP):
                    a, b = n[at:min(end, at + _STRIP)], lang_n[at:min(end, at + _STRIP)]
                    beaten = ((often >= a[:, None]) & (rare <= b[:, None])).sum(1)
                    beaten += np.tril((a >= a[:, None]) & (b <= b[:, None]), -1).sum(1)
                    stay = beaten < k
                    kept[at:at + len(a)] = stay
                    often, rare = np.append(often, a[stay]), np.append(rare, b[stay])
            yield batch.filter(pa.array(kept))

    ordered = rows.select("lang", "source", "term", "n", "lang_n").sortWithinPartitions("lang", "source", "term")
    return ordered.mapInArrow(run, "lang string, source string, term string, n long, lang_n long")


def _source_distances(shares: DataFrame, absent: dict[str, list[int]]) -> DataFrame:
    """(lang, place, other, value): summed differences of shares for each pair of sources.

    ``shares`` has (lang, term, place, share), all rows of a term in one partition.
    ``absent`` gives for each language the share of a missing term by the source's place.
    """
    given = shares.sparkSession.sparkContext.broadcast(absent)

    def sums(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for lang, part in rows.groupby("lang", sort=False):
            missing = np.array(given.value[lang], np.int64)
            term = (part["term"] != part["term"].shift()).cumsum().to_numpy() - 1
            step = max(1, _CELLS // len(missing))
            for first in range(0, term[-1] + 1, step):
                inside = slice(*np.searchsorted(term, (first, first + step)))
                table = np.tile(missing, (term[inside][-1] - first + 1, 1))
                table[term[inside] - first, part["place"].to_numpy()[inside]] = part["share"].to_numpy()[inside]
                for place in range(len(missing)):
                    yield pd.DataFrame({"lang": [lang], "place": place, "sums": [np.abs(table - table[:, [place]]).sum(0)]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if len(rows):
                last = (rows["lang"] == rows["lang"].iloc[-1]) & (rows["term"] == rows["term"].iloc[-1])
                rest = rows[last]  # its term may go on in the next batch
                yield from sums(rows[~last])
        if rest is not None:
            yield from sums(rest)

    parts = shares.sortWithinPartitions("lang", "term").mapInPandas(run, "lang string, place int, sums array<long>")
    return parts.select("lang", "place", F.posexplode("sums").alias("other", "value")).groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    ``documents`` has ``lang``, ``source`` and ``text``; nulls count as empty strings, and
    other columns are ignored.  Terms are runs of letters with A-Z lower-cased; a language
    keeps those in at least ``min_documents`` of its documents.  Shares are smoothed by five
    occurrences of each kept term and are exact whole numbers.

    Returns (lang, source, part, item, value, rank).  In part ``pair``, item is each other
    source of the language and value the summed difference of their shares.  In part
    ``term``, items are the ``top`` terms whose share exceeds that in the language most.
    Equal values rank in UTF-8 order.  A group without terms has its pairs as well.

    Only counts are shuffled.  Every task holds the list of sources, which is small where the
    result, with a row for each pair of them, can be written at all.
    """
    spark = documents.sparkSession
    counts = count_terms(documents).repartition("lang", "term")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents"))
    term = Window.partitionBy("lang", "term")
    counts = counts.select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"),
                           F.sum("n_documents").over(term).alias("n_documents"), F.min("source").over(term).alias("first"))
    kept = stored(counts.where(F.col("n_documents") >= min_documents).drop("n_documents"), "source-terms")

    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(F.col("source") == F.col("first")).alias("firsts"))
    lang, order = Window.partitionBy("lang"), Window.partitionBy("lang").orderBy("source")
    groups = documents.select(*names).distinct().join(sizes, ["lang", "source"], "left").fillna(0, ["total", "firsts"])
    groups = stored(groups.select("lang", "source", "total", F.sum("total").over(lang).alias("lang_total"), F.sum("firsts").over(lang).alias("terms"),
                                  (F.row_number().over(order) - 1).alias("place")), "source-groups")

    absent: dict[str, list[int]] = {}
    for r in groups.where("terms > 0").select("lang", _share("0", "total", "terms").alias("share")).orderBy("lang", "place").toLocalIterator():
        absent.setdefault(r.lang, []).append(r.share)
    shares = kept.join(groups, ["lang", "source"]).select("lang", "term", "place", _share("n", "total", "terms").alias("share"))
    distances = _source_distances(shares.repartition("lang", "term"), absent)
    one, other = groups.select("lang", "source", "place"), groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = one.join(other, "lang").where("place != other").join(distances, ["lang", "place", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    band = skyband(skyband(kept, top).repartition("lang", "source"), top)
    above = (_share("n", "total", "terms") - _share("lang_n", "lang_total", "terms")).alias("value")
    terms = band.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).where(F.col("rank") <= top))
