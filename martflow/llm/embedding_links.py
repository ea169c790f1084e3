"""Near-duplicate embeddings, exactly, by comparing slices of similar vectors.

Every unit vector belongs to the nearest of some pivots, which are vectors of the table.
The plane halfway between two pivots parts their vectors, so two slices whose vectors keep
further from that plane than near duplicates are from each other hold no link.  All other
pairs of slices are compared.  Each slice is stored once, as one row, and read by the tasks
that compare it, so that stored data grow with the input and not with the comparisons.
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

# Vectors in a slice, about; a comparison takes two slices.
SLICE_ROWS = 8192
MOST_PIVOTS = 256
# Slices are dealt to at least this many partitions if there are so many, and about four to each if there are more.
PARTITIONS = 24
_STRIP = 512
_CLOSE = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps squares in range
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


class _Groups:
    """Union-find over the vectors of one task."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            low, high = np.minimum(a, b), np.maximum(a, b)
            apart = low < high
            if not apart.any():
                return
            a, b = low[apart], high[apart]
            np.minimum.at(self.root, b, a)
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]


def plane_distances(units: np.ndarray, pivots: np.ndarray, cell: int) -> np.ndarray:
    """For each pivot, how far all ``units`` at least keep from the plane between it and their own pivot ``cell``."""
    apart = np.sqrt(((pivots - pivots[cell]) ** 2).sum(1))
    nearest = np.full(len(pivots), np.inf)
    for start in range(0, len(units), _STRIP):
        dots = units[start:start + _STRIP] @ pivots.T
        nearest = np.minimum(nearest, (dots[:, [cell]] - dots).min(0))
    return np.where(apart > _CLOSE, np.maximum(nearest, 0) / np.maximum(apart, _CLOSE), 0.0)


def links_between(left: np.ndarray, right: np.ndarray, same: bool, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of two sets of unit vectors.

    ``same`` tells that both are one set, whose pairs come in both orders.
    """
    for start in range(0, len(left), _STRIP):
        dots = left[start:start + _STRIP] @ right.T
        i, j = np.nonzero(dots >= cosine - _CLOSE)
        dots = dots[i, j]
        i += start
        # Where rounding could decide, decide pair by pair, alike in every task.
        unsure = np.flatnonzero(dots < cosine + _CLOSE)
        good = np.ones(len(i), bool)
        good[unsure] = (left[i[unsure]] * right[j[unsure]]).sum(1) >= cosine
        if same:
            good &= i != j
        yield i[good], j[good]


def link_embeddings(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links between all vectors with a cosine of at least ``cosine``, in double precision.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers).  Returns one row per
    input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest vec_id reachable) and ``kept``.  A vector that is null, empty, zero, or has
    null or non-finite components links with nothing, as do vectors of different
    lengths and rows without an id.

    Equal vectors are compared once.  Within a task, links are counted and reduced to a
    few that connect the same vectors; pairs never leave it.  Data without structure
    makes nearly all slices neighbours: the comparisons then grow with the square of the
    number of different vectors, in tasks of bounded size that write only the links they find.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    classes = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")
    results = [_link_distinct(classes.where(F.size("embedding") == r.size), r.size, r.n, cosine)
               for r in classes.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).collect()]
    copies = usable.join(classes, "embedding").select("vec_id", "first_id", "copies")
    none = vectors.sparkSession.createDataFrame([], "first_id long, links long, other_id long")
    found = results[0] if results else none
    for more in results[1:]:
        found = found.unionByName(more)
    found = stored(found, "vector-links")
    links = found.select("first_id", "other_id").unionByName(copies.select(F.col("vec_id").alias("first_id"), F.col("first_id").alias("other_id")))
    groups = connected_components(links).select(F.col("node").alias("vec_id"), "component")
    counts = classes.join(found.groupBy("first_id").agg(F.sum("links").alias("links")), "first_id", "left")
    counts = counts.select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.coalesce("component", "vec_id")
    unusable = vectors.where(~(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))).select("vec_id", F.lit(0).cast("long").alias("n_links"))
    return usable.join(counts, "embedding").select("vec_id", "n_links").unionByName(unusable).join(groups, "vec_id", "left").select(
        "vec_id", "n_links", component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _link_distinct(classes: DataFrame, size: int, n: int, cosine: float) -> DataFrame:
    """Links of different vectors of one length: (first_id, links, other_id) from each comparison."""
    chosen = classes.select("embedding", "first_id").orderBy(F.xxhash64("first_id"), "first_id").limit(min(MOST_PIVOTS, -(-n // SLICE_ROWS)))
    pivots = _unit(np.array([r.embedding for r in chosen.collect()], np.float64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _unit(batch.column(0).flatten().to_numpy().reshape(-1, size))
                yield pa.RecordBatch.from_arrays([
                    batch.column(1), batch.column(2), pa.array([v.tobytes() for v in units], pa.binary()),
                    pa.array((units @ pivots.T).argmax(1).astype(np.int32))], ["first_id", "copies", "vector", "cell"])

    placed = stored(classes.select("embedding", "first_id", "copies").mapInArrow(
        place, "first_id long, copies long, vector binary, cell int"), "placed-vectors")
    cells = placed.groupBy("cell").agg(F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias("parts"))
    rows = placed.join(F.broadcast(cells), "cell").withColumn("part", F.pmod(F.xxhash64("first_id"), F.col("parts")).cast("int"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        cell, data = int(group["cell"].iloc[0]), b"".join(group["vector"])
        away = plane_distances(np.frombuffer(data, np.float64).reshape(-1, size), pivots, cell)
        return pd.DataFrame({"cell": [cell], "part": [int(group["part"].iloc[0])], "away": [away], "ids": [group["first_id"].to_numpy().tobytes()],
                             "copies": [group["copies"].to_numpy().tobytes()], "vectors": [data]})

    slices = stored(rows.select("cell", "part", "first_id", "copies", "vector").groupBy("cell", "part").applyInPandas(
        pack, "cell int, part int, away array<double>, ids binary, copies binary, vectors binary"), "vector-slices")
    count = slices.count()
    slices = slices.repartitionByRange(max(min(count, PARTITIONS), -(-count // 4)), "cell", "part")
    left, right = (slices.select(*(F.col(c).alias(f"{side}_{c}") for c in slices.columns)) for side in ("left", "right"))
    apart = F.col("left_away")[F.col("right_cell")] + F.col("right_away")[F.col("left_cell")]
    order = F.struct("left_cell", "left_part") <= F.struct("right_cell", "right_part")
    # Each task reads two partitions of slices; with any other join every slice would be written once for each partner.
    pairs = left.hint("shuffle_replicate_nl").join(right, order & (apart <= float(np.sqrt(2 - 2 * cosine)) + _CLOSE))
    same = (F.col("left_cell") == F.col("right_cell")) & (F.col("left_part") == F.col("right_part"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                same, *sides = (column[k] for column in batch.columns)
                same = same.as_py()
                ids, copies, units = ([np.frombuffer(x.as_buffer(), kind) for x in sides[at::3]] for at, kind in enumerate((np.int64, np.int64, np.float64)))
                n = len(ids[0])
                ids, copies = (x[0] if same else np.concatenate(x) for x in (ids, copies))
                links, groups = np.zeros(len(ids), np.int64), _Groups(len(ids))
                for i, j in links_between(units[0].reshape(-1, size), units[1].reshape(-1, size), same, cosine):
                    j = j if same else j + n
                    np.add.at(links, i, copies[j])
                    if not same:
                        np.add.at(links, j, copies[i])
                    groups.link(i, j)
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[groups.root[linked]])],
                                                 ["first_id", "links", "other_id"])

    return pairs.select(same.alias("same"), *(f"{side}_{c}" for side in ("left", "right") for c in ("ids", "copies", "vectors"))).mapInArrow(
        compare, "first_id long, links long, other_id long")
