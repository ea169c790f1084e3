"""Removal of long passages that occur more than once, by a hash-compared suffix sort.

Sorting all suffixes of a corpus is too much work, and most are unique.  So every string
of the given length first picks an anchor: the piece within it that has the smallest
hash.  Equal strings pick equal anchors, so only text around anchors that occur several
times can repeat.  There, suffixes are sorted by a merge sort whose comparisons find the
common prefix of two suffixes by binary search over prefix hashes; neighbours that share
the whole length are repeats, confirmed byte by byte.  Where more than two stretches of
text seem to be the same, two are sorted and the others compared with the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.tables import stored
from martflow.llm.text_blocks import mix, powers, text_blocks

LENGTH = 400
ANCHOR = 128
# Text around anchors in one task, and members of one anchor that meet in one task.  Sorting
# takes many times the memory of the text.
TASK_BYTES = 1 << 20
TASK_MEMBERS = 5_000
# Keys that may be broadcast because each has a large share of all rows.
HOT_KEYS = 1_000
# Of runs that look alike: the two that are sorted, and the others.
FIRST, LAST, OTHER = range(3)

_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(41).integers(1, 2**63, 256, dtype=np.uint64)
_POSITION_BITS = 28


def text_key(text: str) -> Column:
    """The SHA-256 of a text, as bytes."""
    return F.unhex(F.sha2(text, 256))


class PrefixHashes:
    """Polynomial hashes (modulo 2**64) of all prefixes of some bytes: any substring's hash in one step."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(PrefixHashes._up) < n:
            PrefixHashes._up, PrefixHashes._down = powers(n, _BASE), powers(n, _INVERSE)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_VALUES[data] * self._down[:n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self._up[start]


def anchor_runs(data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` bytes with the same anchor.

    Returns the anchor's hash, the hash of all text that the run's strings cover, the
    first start, and the number of starts.
    """
    starts = len(data) - length + 1
    hashes = PrefixHashes(data)
    pieces = mix((hashes.sums[anchor:] - hashes.sums[:-anchor]) * hashes._up[:len(data) - anchor + 1])
    # The smallest hash of each window, the leftmost of equal ones: the position is its low bits.
    low = np.uint64((1 << _POSITION_BITS) - 1)
    best, wide, window = (pieces & ~low) | np.arange(len(pieces), dtype=np.uint64), 1, length - anchor + 1
    while 2 * wide <= window:
        best = np.minimum(best[:-wide], best[wide:])
        wide *= 2
    best = np.minimum(best[:starts], best[window - wide:window - wide + starts]) & low
    first = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]]))
    count = np.diff(np.append(first, starts))
    return pieces[best[first].astype(np.int64)], mix(hashes.of(first, count + length - 1)), first, count


def common_prefix(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Length of the common prefix of suffixes, up to ``length``, by binary search."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = hashes.of(a, middle) == hashes.of(b, middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, hashes: PrefixHashes, suffixes: np.ndarray, bucket: np.ndarray, length: int) -> np.ndarray:
    """Sort the suffixes of each bucket by their first ``length`` bytes, in merge sort order.

    ``bucket`` numbers the buckets and is sorted.  All pairs of sorted runs of a round are
    merged at once: a suffix's place is its place in its own run plus the number of
    suffixes before it in the other run, found by binary search.
    """
    n, width = len(suffixes), 1
    begin = np.searchsorted(bucket, bucket, "left")
    end = np.searchsorted(bucket, bucket, "right")
    while width < (end - begin).max(initial=0):
        at = np.arange(n)
        run = (at - begin) // width
        own = begin + run * width
        other = begin + (run ^ 1) * width
        low, high = np.minimum(other, end), np.minimum(other + width, end)
        first, left = low.copy(), run % 2 == 0
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            a, b = suffixes[active], suffixes[middle]
            same = common_prefix(hashes, a, b, length)
            inside = same < length
            x, y = data[np.where(inside, a + same, 0)], data[np.where(inside, b + same, 0)]
            before = np.where(inside, y < x, ~left[active])  # of equal ones, the left run's come first
            low[active], high[active] = np.where(before, middle + 1, low[active]), np.where(before, high[active], middle)
            active = active[low[active] < high[active]]
        place = np.minimum(own, np.where(low < end, other, own)) + (at - own) + (low - first)
        place = np.where(first >= end, at, place)
        merged = np.empty_like(suffixes)
        merged[place] = suffixes
        suffixes, width = merged, 2 * width
    return suffixes


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` whose ``length`` bytes also begin at another of them."""
    hashes = PrefixHashes(data)
    half = hashes.of(starts, length // 2)  # buckets of equal first halves
    order = np.argsort(half, kind="stable")
    half, starts = half[order], starts[order]
    alike = half[1:] == half[:-1]
    some = np.concatenate([[False], alike]) | np.concatenate([alike, [False]])
    half, starts = half[some], starts[some]
    if not len(starts):
        return starts
    bucket = np.cumsum(np.concatenate([[0], half[1:] != half[:-1]]))
    starts = sort_suffixes(data, hashes, starts, bucket, length)
    a, b = starts[:-1], starts[1:]
    match = np.flatnonzero((bucket[1:] == bucket[:-1]) & (common_prefix(hashes, a, b, length) == length))
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    for k in range(0, len(match), 10_000):  # a hash collision is no repeat
        part = match[k:k + 10_000]
        match[k:k + 10_000] = np.where((strings[a[part]] == strings[b[part]]).all(1), part, -1)
    match = match[match >= 0]
    return np.unique(np.concatenate([a[match], b[match]]))


def _spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Covered ranges of sorted starts, touching ones joined."""
    if not len(starts):
        return []
    new = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, new + 1)].tolist(), (starts[np.append(new, len(starts) - 1)] + length).tolist()))


def _join_frequent(rows: DataFrame, keyed: DataFrame, on: list[str], total: int) -> DataFrame:
    """Inner join with a table that has each key once, and in ``uses`` about how many of ``total`` rows have it.

    Fewer than HOT_KEYS keys can each have over a HOT_KEYS-th of all rows.  Those few are
    broadcast, so that their rows need not meet in one task.
    """
    often = F.col("uses") * HOT_KEYS > total
    hot = F.broadcast(keyed.where(often))
    return rows.join(hot, on).unionByName(rows.join(hot.select(*on), on, "left_anti").join(keyed.where(~often), on))


def find_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Covered byte ranges of each text that has repeats: ``text_key`` and ``spans``.

    Equal texts have one key, the SHA-256 of the text.
    """
    anchor = min(ANCHOR, max(1, length // 2))
    keyed = documents.select(text_key("text").alias("text_key"), "text").where(F.octet_length("text") >= length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1), 1 << 20):
                found = [anchor_runs(data[a:b], length, anchor) for a, b in zip(offsets[:-1], offsets[1:])]
                anchors, whole, first, count = (np.concatenate(x) for x in zip(*found))
                keys = batch.column(0).take(pa.array(row + np.repeat(np.arange(len(found)), [len(f[2]) for f in found])))
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors.view(np.int64)), pa.array(whole.view(np.int64)), keys,
                    pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))], ["anchor", "whole", "text_key", "start", "n"])

    runs = stored(keyed.mapInArrow(cut, "anchor long, whole long, text_key binary, start int, n int"), "anchor-runs")
    repeated = stored(runs.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1"), "repeated-anchors")
    runs = _join_frequent(runs, repeated, ["anchor"], runs.count()).groupBy("anchor", "whole", "text_key", "start", "n")
    runs = stored(runs.agg(F.count("*").alias("copies")), "repeated-runs")
    total = runs.count()

    # Of runs that seem to cover the same text two are sorted among all of their anchor.
    place = F.struct("text_key", "start", "n")
    alike = runs.groupBy("anchor", "whole").agg(F.count("*").alias("uses"), F.min(place).alias("first"), F.max(place).alias("last"))
    alike = stored(alike, "like-runs")
    members = F.sum(F.least("uses", F.lit(2)))
    anchors = alike.groupBy("anchor").agg(members.alias("uses"), F.ceil(members / TASK_MEMBERS).cast("int").alias("parts")).where("uses > 1")
    anchors = stored(anchors, "anchor-members")
    tasks = int((anchors.agg(F.sum(F.col("uses") * F.col("parts"))).first()[0] or 0) * (length + 150) // TASK_BYTES) + 1
    kinds = F.array(F.struct(F.col("first").alias("place"), F.lit(FIRST).alias("kind")), F.struct(F.col("last").alias("place"), F.lit(LAST).alias("kind")))
    pairs = alike.select("anchor", "whole", F.col("uses").alias("like"), F.inline(F.when(F.col("uses") > 1, kinds).otherwise(F.slice(kinds, 1, 1))))
    pairs = _join_frequent(pairs, anchors, ["anchor"], total).select("anchor", "whole", "like", "parts", "kind", "place.*")
    # The others are compared with the first one.
    others = _join_frequent(runs, alike.where("uses > 2"), ["anchor", "whole"], total).where((place != F.col("first")) & (place != F.col("last")))
    others = others.select("anchor", "whole", F.col("uses").alias("like"), F.lit(0).alias("parts"), F.lit(OTHER).alias("kind"), "text_key", "start", "n")
    wanted = pairs.unionByName(others).groupBy("text_key").agg(F.collect_list(F.struct("anchor", "whole", "like", "parts", "kind", "start", "n")).alias("runs"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for k in range(batch.num_rows):
                key = batch.column(0)[k].as_py()
                if key == last:  # a copy of the text before it
                    continue
                last, text = key, batch.column(1)[k].as_py().encode()
                rows = pa.RecordBatch.from_struct_array(batch.column(2)[k].values)
                around = [text[s:s + n + length - 1] for s, n in zip(rows["start"].to_pylist(), rows["n"].to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(around), pa.binary()), *rows.columns, pa.array(around, pa.binary())],
                                                 ["text_key", *rows.schema.names, "around"])

    around = stored(keyed.join(wanted, "text_key").select("text_key", "text", "runs").mapInArrow(
        read, "text_key binary, anchor long, whole long, like long, parts int, kind int, start int, n int, around binary"), "around-anchors")
    first = around.where((F.col("kind") == FIRST) & (F.col("like") > 2)).dropDuplicates(["anchor", "whole"])
    first = first.select("anchor", "whole", F.col("like").alias("uses"), F.col("parts").alias("_parts"), F.col("around").alias("_first"))
    others = _join_frequent(around.where(F.col("kind") == OTHER), first, ["anchor", "whole"], total)
    same = F.col("around") == F.col("_first")
    others = stored(others.select("text_key", "anchor", "start", "n", F.col("_parts").alias("parts"), F.when(~same, F.col("around")).alias("around")), "compared-runs")
    entire = runs.where("copies > 1").select("text_key", "start", "n").unionByName(others.where("around is null").select("text_key", "start", "n"))
    entire = entire.select("text_key", F.struct(F.col("start").alias("start"), (F.col("start") + F.col("n") + length - 1).alias("end")).alias("span"))

    # Runs that only their hashes made alike are sorted too.
    sort = around.where(F.col("kind") != OTHER).select(*others.columns).unionByName(others.where("around is not null"))
    sort = sort.withColumn("part", F.pmod(F.xxhash64("text_key", "start"), F.col("parts")).cast("int"))
    sort = sort.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    sort = sort.withColumn("task", F.pmod(F.xxhash64("anchor", F.least("part", "other"), F.greatest("part", "other")), F.lit(tasks)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["text_key", "start"])
        data = np.frombuffer(b"".join(rows["around"]), np.uint8)
        size, count = rows["around"].str.len().to_numpy(), rows["n"].to_numpy()
        begin = np.cumsum(size) - size
        starts = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        found = repeated_starts(data, starts, length)
        owner = np.searchsorted(begin, found, "right") - 1
        keys, shift = rows["text_key"].to_numpy(), rows["start"].to_numpy() - begin
        out = []
        edges = np.flatnonzero(np.diff(owner)) + 1
        for part in np.split(np.arange(len(found)), edges):
            if len(part):
                k = owner[part[0]]
                out += [(keys[k], a, b) for a, b in _spans(found[part] + shift[k], length)]
        return pd.DataFrame(out, columns=["text_key", "start", "end"])

    sorted_runs = sort.select("task", "text_key", "start", "n", "around").groupBy("task").applyInPandas(compare, "text_key binary, start int, end int")
    spans = entire.unionByName(sorted_runs.select("text_key", F.struct("start", "end").alias("span")))
    return stored(spans.groupBy("text_key").agg(F.collect_set("span").alias("spans")), "repeated-spans")


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that starts anywhere else too.

    Works on the UTF-8 bytes of whole texts; strings never cross texts, may overlap, and
    are judged on the input.  Keeps all input columns but any named
    ``text_key`` or ``spans``, and adds ``n_bytes``, ``n_removed``,
    ``removed`` (array of start and end offsets, maximal runs) and ``kept_bytes``
    (binary: a cut may split a character).  A null text is taken as empty.  Repeated rows
    repeat each other's text.
    """
    documents = documents.drop("n_bytes", "n_removed", "removed", "kept_bytes", "text_key", "spans")
    documents = documents.withColumn("text", F.col("text").cast("string"))
    spans = find_repeats(documents, length)
    joined = documents.withColumn("text_key", text_key("text")).join(spans, "text_key", "left").drop("text_key")
    # Spans in order, those that overlap or touch joined.
    merged = F.expr("""aggregate(array_sort(spans), cast(array() as array<struct<start: int, end: int>>), (a, x) -> case
        when size(a) > 0 and x.start <= element_at(a, -1).end then concat(slice(a, 1, size(a) - 1),
            array(named_struct('start', element_at(a, -1).start, 'end', greatest(x.end, element_at(a, -1).end))))
        else concat(a, array(x)) end)""")
    joined = joined.withColumn("removed", F.coalesce(merged, F.expr("cast(array() as array<struct<start: int, end: int>>)"))).drop("spans")
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    ends = F.concat(F.array(F.lit(0)), F.transform("removed", lambda x: x["end"]))
    starts = F.concat(F.transform("removed", lambda x: x["start"]), F.array(F.octet_length(data)))
    pieces = F.zip_with(ends, starts, lambda a, b: F.substring(data, a + 1, b - a))
    kept = F.aggregate(pieces, F.lit(b""), lambda a, b: F.concat(a, b))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, x: a + x["end"] - x["start"])
    return joined.withColumns({"n_bytes": F.octet_length(data).cast("long"), "n_removed": removed, "kept_bytes": kept})
