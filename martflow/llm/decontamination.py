"""Benchmark passages in training documents, found with a positional inverted index.

The index is stored as segments: each row holds some documents, and for every term that
the benchmark uses the sorted positions of its occurrences (postings).  A passage is
found by intersecting the postings of its words, each shifted by the word's offset in
the passage, from the rarest word of the segment on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.tables import stored
from martflow.llm.text_blocks import LETTERS_DIGITS, hash_words, text_blocks

WINDOW_WORDS = 10
# Benchmark words that are looked up in one pass over the index.
PASS_WORDS = 2_000_000


def _words(texts: list[str]) -> list[np.ndarray]:
    out = []
    for _, data, offsets in text_blocks(pa.array(texts, pa.string())):
        hashes, at = hash_words(data, offsets, LETTERS_DIGITS)
        out += [hashes[a:b] for a, b in zip(at[:-1], at[1:])]
    return out


def build_index(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Store the postings of ``terms`` (sorted word hashes) in all documents.

    One row per segment of about 4 MB of text: its number, the doc_id, text key and first
    word position of each document, and for each term the positions in the segment.
    """
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(2)):
                hashes, at = hash_words(data, offsets, LETTERS_DIGITS)
                place = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
                found = np.flatnonzero(terms[place] == hashes) if len(terms) and len(hashes) else np.zeros(0, np.int64)
                order = np.argsort(place[found], kind="stable")
                n = len(at) - 1
                ends = np.searchsorted(place[found][order], np.arange(len(terms) + 1))
                used = np.flatnonzero(np.diff(ends))
                yield pa.RecordBatch.from_arrays([
                    *(pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column(i).slice(row, n)) for i in (0, 1)),
                    pa.array([at.astype(np.int32).tobytes()], pa.binary()),
                    pa.array([terms[used].tobytes()], pa.binary()),
                    pa.array([np.append(ends[used], ends[-1]).astype(np.int32).tobytes()], pa.binary()),
                    pa.array([found[order].astype(np.int32).tobytes()], pa.binary()),
                ], ["doc_id", "text_key", "first_word", "term", "posting", "position"])

    segments = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        index, "doc_id array<long>, text_key array<long>, first_word binary, term binary, posting binary, position binary")
    return stored(segments, "postings")


def find_passages(terms: np.ndarray, posting: np.ndarray, position: np.ndarray,
                  passages: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of passages in one segment: (passage number, position of its start).

    ``passages`` has a row of word hashes for each passage, all of one length.  With a
    ``slop``, each word may stand that many places off its own (proximity match).
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(terms) or not len(passages):
        return none
    place = np.minimum(np.searchsorted(terms, passages), len(terms) - 1)
    complete = np.flatnonzero((terms[place] == passages).all(1))
    if not len(complete):
        return none
    place = place[complete]
    size = np.diff(posting)[place]
    rarest = np.argsort(size, 1, kind="stable")
    # The postings as one sorted list of (term, position).
    wide = np.int64(1) << 32
    keys = np.repeat(np.arange(len(terms)), np.diff(posting)) * wide + position
    each = np.arange(len(place))
    first = place[each, rarest[:, 0]]
    count = size[each, rarest[:, 0]]
    which = np.repeat(each, count)
    start = position[np.repeat(posting[first] - np.cumsum(count) + count, count) + np.arange(count.sum())] - rarest[which, 0]
    for k in range(1, passages.shape[1]):
        word = rarest[which, k]
        wanted = np.maximum(start + word - slop, 0) + place[which, word] * wide
        at = np.searchsorted(keys, wanted)
        good = (at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] <= start + word + slop + place[which, word] * wide)
        which, start = which[good], start[good]
    return complete[which], start


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Benchmark items and hit words of every document.

    A word is a run of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.
    Every ``window`` consecutive words of a benchmark text (a shorter text as a whole)
    are looked up; document words inside an occurrence are hit.  Returns one row per
    document row: ``doc_id``, ``text_key`` (xxhash64 of the text), ``n_words``,
    ``n_hit`` and ``item_ids`` (distinct ids of the found items).  Texts that are null
    or empty have no words; an item without an id hits words but is not listed.

    Documents are never shuffled: passages travel to the segments, at most
    ``PASS_WORDS`` benchmark words at a time, whatever the benchmark's size.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null")
    # A word takes two bytes of text or more, with the space after it.
    passes = int((items.agg(F.sum(F.octet_length("text") + 2)).first()[0] or 0) // (2 * PASS_WORDS)) + 1
    docs, found = None, None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        words = _words([r.text for r in rows])
        by_length: dict[int, tuple[list, list]] = {}
        for item, w in enumerate(words):
            if len(w):
                size = min(window, len(w))
                kept = by_length.setdefault(size, ([], []))
                kept[0].append(np.lib.stride_tricks.sliding_window_view(w, size))
                kept[1].append(np.full(len(w) - size + 1, item))
        passages = spark.sparkContext.broadcast(
            [(np.concatenate(a), np.concatenate(b)) for a, b in by_length.values()])
        names = spark.sparkContext.broadcast([r.item_id for r in rows])
        terms = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
        index = build_index(documents, terms)

        def search(batches: Iterator[pa.RecordBatch], passages=passages, names=names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    read = lambda i, kind: np.frombuffer(batch.column(i)[row].as_py(), kind)
                    first, terms = read(2, np.int32), read(3, np.uint64)
                    posting, position = read(4, np.int32).astype(np.int64), read(5, np.int32).astype(np.int64)
                    spans: list[tuple[np.ndarray, ...]] = []
                    for rows_of_words, item in passages.value:
                        which, start = find_passages(terms, posting, position, rows_of_words, slop)
                        size = rows_of_words.shape[1]
                        doc = np.searchsorted(first, start, "right") - 1
                        inside = (start >= 0) & (start + size <= first[np.minimum(doc + 1, len(first) - 1)])
                        spans.append((doc[inside], item[which[inside]], start[inside], start[inside] + size))
                    doc, item, start, end = (np.concatenate(x) if spans else np.zeros(0, np.int64) for x in zip(*spans)) if spans else [np.zeros(0, np.int64)] * 4
                    n = len(first) - 1
                    step = np.zeros(int(first[-1]) + 1, np.int64)
                    np.add.at(step, start, 1)
                    np.add.at(step, end, -1)
                    hit = np.cumsum(step)[:-1] > 0
                    # Runs of hit words, so that passes over several parts of a benchmark can be joined.
                    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
                    begin, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
                    by_doc: list[set] = [set() for _ in range(n)]
                    for d, i in set(zip(doc.tolist(), item.tolist())):
                        by_doc[d].add(names.value[i])
                    runs: list[list] = [[] for _ in range(n)]
                    for b, e in zip(begin.tolist(), stop.tolist()):
                        while b < e:  # a run over a border of documents belongs to both
                            d = int(np.searchsorted(first, b, "right")) - 1
                            cut = min(e, int(first[d + 1]))
                            runs[d].append({"start": b - int(first[d]), "end": cut - int(first[d])})
                            b = cut
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0)[row].values, batch.column(1)[row].values,
                        pa.array(np.diff(first).astype(np.int64)),
                        pa.array([[i for i in x if i is not None] for x in by_doc], pa.list_(pa.string())),
                        pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ], ["doc_id", "text_key", "n_words", "item_ids", "hits"])

        part = index.mapInArrow(search, "doc_id long, text_key long, n_words long, item_ids array<string>, hits array<struct<start: long, end: long>>")
        if docs is None:
            docs = part
        hit_part = part.where("size(hits) > 0").select("doc_id", "text_key", "item_ids", "hits").distinct()
        found = hit_part if found is None else found.unionByName(hit_part)
    if passes > 1:
        found = found.groupBy("doc_id", "text_key").agg(
            F.flatten(F.collect_list("item_ids")).alias("item_ids"), F.flatten(F.collect_list("hits")).alias("hits"))
        docs = docs.select("doc_id", "text_key", "n_words").alias("d").join(
            found.alias("f"), F.expr("d.doc_id <=> f.doc_id and d.text_key = f.text_key"), "left")
        docs = docs.select("d.doc_id", "d.text_key", "n_words", F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "hits")
    covered = F.expr("""aggregate(array_sort(hits), named_struct('n', 0L, 'reach', 0L), (a, x) -> named_struct(
        'n', a.n + greatest(0L, x.end - greatest(x.start, a.reach)), 'reach', greatest(a.reach, x.end)), a -> a.n)""")
    return docs.select("doc_id", "text_key", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
                       F.array_distinct("item_ids").alias("item_ids"))
