"""Quality of texts by histogram gradient-boosted trees over document statistics.

The statistics need no vocabulary and no language: which kinds of characters a text is
made of, how long its words, sentences and lines are, and how much of it repeats.  Spark
grows the trees from binned statistics of a labelled sample; they are then flattened into
arrays, with which tasks score whole batches of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.boosted_trees import flat_trees, tree_chances
from martflow.llm.tables import stored
from martflow.llm.text_blocks import NOT_SPACE, add_text_columns, hash_words, mix, text_blocks

# At most so many labelled texts are learnt from, chosen by a hash.
SAMPLE_TEXTS = 20_000
TREES = 20
DEPTH = 4

_PIECE = 1 << 20
_KINDS = [range(0x41, 0x5B), range(0x61, 0x7B), range(0x30, 0x3A), range(0x80, 0xC0), range(0xC0, 0x100),
          b" ", b"\n", b"\t\v\f\r", b".?", b"!", b",;:", b"'\"()-", b"#$%&*+@^~", b"|/\\_<>=[]{}`"]
_IS_KIND = np.array([[byte in kind for kind in _KINDS] for byte in range(256)], np.float64)


def _kinds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes of each kind in each text."""
    counts = np.zeros((len(offsets) - 1) * 256, np.int64)
    for at in range(0, len(data), _PIECE):
        piece = data[at:at + _PIECE]
        text = np.searchsorted(offsets, np.arange(at, at + len(piece)), "right") - 1
        first = text[0] * 256
        found = np.bincount(text * 256 + piece - first)
        counts[first:first + len(found)] += found
    return counts.reshape(-1, 256) @ _IS_KIND


def _repeats(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text: different hashes, and uses of the most frequent one."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    starts = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])) if len(text) else np.zeros(0, np.int64)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, text[starts], np.diff(np.append(starts, len(text))))
    return np.bincount(text[starts], minlength=n), most


def document_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text of a block; an empty text has zeros."""
    n = len(offsets) - 1
    kinds = _kinds(data, offsets)
    hashes, places = hash_words(data, offsets, NOT_SPACE)
    words = np.diff(places)
    text = np.repeat(np.arange(n), words)
    within = text[1:] == text[:-1]
    repeated = np.bincount(text[1:][within & (hashes[1:] == hashes[:-1])], minlength=n)
    different, most = _repeats(hashes, text, n)
    pairs, most_pairs = _repeats(mix(hashes[:-1] * np.uint64(3) + hashes[1:])[within], text[1:][within], n)

    upper, lower, digits, _, wide, _, lines, _, stops, shouts, *_ = kinds.T
    some = lambda x: np.maximum(x, 1)
    size, letters = np.diff(offsets), upper + lower + wide
    return np.column_stack([
        np.log1p(size), np.log1p(words), kinds[:, 2:] / some(size)[:, None], upper / some(letters), letters / some(size - kinds[:, 5]),
        (letters + digits) / some(words), words / (stops + shouts + 1), words / (lines + 1), (stops + shouts) / (lines + 1),
        repeated / some(words), different / some(words), most / some(words), pairs / some(words - 1), most_pairs / some(words - 1)])


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Probability of good quality for every whole text.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  Only labelled texts that are not
    ``held_out`` (a condition on doc_id) are learnt from, at most ``SAMPLE_TEXTS``, chosen by
    a hash; a document with both labels counts as good.  Adds ``score`` (0 to 1) to the
    input columns, in place of one of that name; a null text is scored as an empty one.  If
    all labels agree every score is that label, and 0.5 without labels.  Texts are scored
    where they are read, without a shuffle.
    """
    spark = documents.sparkSession
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    if held_out is not None:
        labels = labels.where(~held_out)
    chosen = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS))
    known = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select("label", "text")

    def measure(texts: pa.Array) -> np.ndarray:
        return np.concatenate([document_statistics(data, offsets) for _, data, offsets in text_blocks(texts)])

    rows = add_text_columns(known, "statistics array<double>", lambda texts: [pa.array(measure(texts).tolist(), pa.list_(pa.float64()))])
    rows = stored(rows.select("label", array_to_vector("statistics").alias("features")), "quality-sample")
    found = [r.label for r in rows.select("label").distinct().collect()]
    if len(found) < 2:
        return documents.withColumn("score", F.lit(found[0] if found else 0.5))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, maxBins=64, subsamplingRate=0.8, featureSubsetStrategy="onethird", seed=3).fit(rows)
    trees = spark.sparkContext.broadcast(flat_trees(model))
    return add_text_columns(documents, "score double", lambda texts: [pa.array(tree_chances(trees.value, measure(texts)))])
