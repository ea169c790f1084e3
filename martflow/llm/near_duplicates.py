"""Near-duplicate documents by HyperMinHash registers, verified on full shingle sets.

Each document's distinct word shingles are hashed into buckets; a bucket keeps its
smallest hash as a 16-bit register: the number of leading zeros and the bits after the
first one (mantissa).  Bands of registers bring similar documents together, a Jaccard
estimate corrected for chance register collisions drops most false candidates, and the
full sets decide on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.components import connected_components
from martflow.llm.tables import stored
from martflow.llm.text_blocks import NOT_SPACE, hash_words, mix, text_blocks

BUCKETS = 128
MANTISSA_BITS = 10
BAND_SIZE = 5
SHINGLE_WORDS = 5
# Largest family compared in one task: the sum of 1,000 and the set size of each document.
TASK_WEIGHT = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles; one of all words for a shorter text."""
    hashes, at = hash_words(data, offsets, NOT_SPACE)
    n = len(hashes) - words + 1
    grams = np.zeros(max(n, 0), np.uint64)
    for k in range(words if n > 0 else 0):
        grams = (grams ^ hashes[k:k + n]) * _ODD + np.uint64(k + 1)
    grams = mix(grams)
    sets = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= words:
            sets.append(np.unique(grams[a:b - words + 1]))
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                whole = (whole ^ hashes[k]) * _ODD
            sets.append(mix(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


# Where an empty bucket looks for a value: a fixed random sequence of buckets for each.
_PROBES = np.random.default_rng(7).integers(0, BUCKETS, (BUCKETS, 64))


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty set.

    An empty bucket takes the register of another bucket, found by a fixed probing
    order, so registers of small sets agree as often as the sets' Jaccard similarity.
    """
    bucket = (shingles & np.uint64(BUCKETS - 1)).astype(np.int64)
    value = shingles >> np.uint64(7)
    lowest = np.full(BUCKETS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(lowest, bucket, value)
    full = lowest != np.iinfo(np.uint64).max
    bits = np.frexp(lowest.astype(np.float64))[1]  # 57-bit values: 57 - bits leading zeros
    shift = np.maximum(bits - 1 - MANTISSA_BITS, 0).astype(np.uint64)
    mantissa = (lowest >> shift) & np.uint64((1 << MANTISSA_BITS) - 1)
    out = (np.clip(57 - bits, 0, 63).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa.astype(np.uint16)
    if not full.all():
        some = np.flatnonzero(full)
        empty = np.flatnonzero(~full)
        hit = full[_PROBES[empty]]
        source = _PROBES[empty, hit.argmax(1)]
        lost = ~hit.any(1)
        source[lost] = some[_PROBES[empty[lost], 0] % len(some)]
        out[empty] = out[source]
    return out


def estimated_jaccard(matches: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of equal registers.

    Registers of different values agree by chance with probability 2**-MANTISSA_BITS/3
    or so (equal leading zeros, then equal mantissas), which is taken off.
    """
    chance = 2.0 ** -MANTISSA_BITS / 3
    return np.maximum(0.0, (matches / BUCKETS - chance) / (1 - chance))


class _Sets:
    """Union-find over a few documents."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i


def _linked(signatures: np.ndarray, sets: list[np.ndarray], split: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents of a family that are similar enough.

    Pairs are tried from the highest estimate on; a pair already connected is skipped.
    ``split`` marks the documents of a first part that are only compared with the rest.
    """
    n, level = len(sets), percent / 100
    sizes = np.array([len(s) for s in sets])
    left, right, score = [], [], []
    for i in range(n - 1):
        others = np.arange(i + 1, n)
        if split is not None:
            others = others[split[others] != split[i]]
        a, b = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
        others = others[100 * a >= percent * b]
        if len(others):
            estimate = estimated_jaccard((signatures[others] == signatures[i]).sum(1))
            spread = np.sqrt(level * (1 - level) / np.minimum(np.minimum(sizes[i], sizes[others]), BUCKETS))
            good = estimate >= level - 6 * spread
            left.append(np.full(good.sum(), i))
            right.append(others[good])
            score.append(estimate[good])
    links, found = [], _Sets(n)
    if left:
        left, right = np.concatenate(left), np.concatenate(right)
        for k in np.argsort(-np.concatenate(score), kind="stable"):
            i, j = int(left[k]), int(right[k])
            if (a := found.find(i)) != (b := found.find(j)):
                x, y = (sets[i], sets[j]) if len(sets[i]) <= len(sets[j]) else (sets[j], sets[i])
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                if 100 * common >= percent * (len(x) + len(y) - common):
                    links.append((i, j))
                    found.parent[b] = a
    return links


def near_duplicate_groups(documents: DataFrame, percent: int = 80, words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a shorter
    text counts as one shingle.  Returns one row per input row: ``doc_id``,
    ``n_shingles`` (set size), ``component_id`` (smallest doc_id reachable over links)
    and ``kept`` (true for that document).  Texts without words, null texts and rows
    without a doc_id are linked with nothing and kept.  Rows that share a doc_id count
    as one document.

    Equal sets are collapsed to one representative first, so copies cost nothing more.
    Representatives that share a band of registers form families; a family is compared
    within a task, a large one in blocks of bounded size, and only the links that
    connect it leave the task.
    """
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                sums = [(int(s.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mix(s + _ODD)))) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([x and f"{x[0]:016x}{x[1]:016x}" for x in sums], pa.string()),
                    pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ], ["doc_id", "n_shingles", "set_key", "registers"])

    described = stored(documents.mapInArrow(
        describe, "doc_id long, n_shingles long, set_key string, registers binary"), "shingles")
    named = described.where("doc_id is not null and set_key is not null")
    classes = named.groupBy("set_key").agg(F.min("doc_id").alias("representative"), F.first("registers").alias("registers"))
    classes = stored(classes, "shingle-sets")

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = BUCKETS // BAND_SIZE
        for batch in batches:
            if batch.num_rows:
                all_registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, BUCKETS)
                keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[None], batch.num_rows, 0)
                for k in range(BAND_SIZE):
                    keys = (keys ^ all_registers[:, k:bands * BAND_SIZE:BAND_SIZE]) * _ODD
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), bands))),
                    pa.array(mix(keys).reshape(-1).view(np.int64)),
                ], ["set_key", "band"])

    bands = classes.select("set_key", "registers").mapInArrow(band, "set_key string, band long")
    shared = bands.groupBy("band").agg(F.min("set_key").alias("first_key"), F.max("set_key").alias("last_key"))
    shared = shared.where("first_key < last_key").select("band", "first_key")
    families = connected_components(bands.join(shared, "band").where("set_key != first_key").select("set_key", "first_key"))
    families = families.select(F.col("node").alias("set_key"), F.col("component").alias("family"))
    members = families.join(classes.select("set_key", "representative"), "set_key")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(0)):
                sets = shingle_sets(data, offsets, words)
                keys = [f"{int(s.sum(dtype=np.uint64)):016x}{int(np.bitwise_xor.reduce(mix(s + _ODD))):016x}" if len(s) else "" for s in sets]
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(i).slice(row, len(sets)) for i in (1, 2, 3)),
                    pa.array([k == w for k, w in zip(keys, batch.column(2).slice(row, len(sets)).to_pylist())]),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                    pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ], ["family", "set_key", "representative", "same", "shingles", "registers"])

    # A representative's doc_id may stand on several rows; only the row with its set counts.
    texts = documents.join(members, documents.doc_id == members.representative)
    members = texts.select("text", "family", "set_key", "representative").mapInArrow(
        read_sets, "family string, set_key string, representative long, same boolean, shingles binary, registers binary")
    members = stored(members.where("same").drop("same").dropDuplicates(["set_key"]), "families")

    weight = F.octet_length("shingles") / 8 + 1000
    parts = members.groupBy("family").agg(F.ceil(F.sum(weight) / TASK_WEIGHT).cast("int").alias("parts"), F.sum(weight).alias("weight"))
    total = parts.agg(F.sum(F.col("weight") * F.col("parts"))).first()[0] or 0
    bundles = int(total // TASK_WEIGHT) + 1
    part = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    pairs = members.join(parts.drop("weight"), "family").withColumn("part", part)
    pairs = pairs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = pairs.withColumn("block", F.concat_ws("/", "family", F.least("part", "other"), F.greatest("part", "other")))
    pairs = pairs.withColumn("bundle", F.pmod(F.xxhash64("block"), F.lit(bundles)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, block in rows.groupby("block", sort=False):
            if len(block) > 1:
                ids = block["representative"].tolist()
                own = block["part"].to_numpy()
                split = own != own[0] if (own != own[0]).any() else None
                signatures = np.frombuffer(b"".join(block["registers"]), np.uint16).reshape(-1, BUCKETS)
                sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
                links += [(ids[i], ids[j]) for i, j in _linked(signatures, sets, split, percent)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    links = (pairs.select("bundle", "block", "part", "representative", "shingles", "registers")
             .groupBy("bundle").applyInPandas(compare, "a long, b long"))
    copies = named.join(classes.select("set_key", "representative"), "set_key").where("doc_id != representative")
    groups = connected_components(links.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("representative").alias("b"))))
    groups = groups.withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return described.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
