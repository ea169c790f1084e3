"""Toxic texts by compression distance: which dictionary shortens a text more.

One zstandard dictionary is trained on ordinary texts, the other on excerpts of toxic
texts: places with words that ordinary texts lack.  The toxic dictionary also ends in the
ordinary one's content, so that a window of text compresses alike with both unless it has
toxic wording.  A logistic model calibrates the differences in the lengths of all windows
to a probability.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.tables import stored
from martflow.llm.text_blocks import add_text_columns

WINDOW_BYTES = 50
OVERLAP_BYTES = 12
ORDINARY_BYTES = 30_000
TOXIC_BYTES = 1_000
# For each label, at most so many texts and pieces of them are learnt from.
SAMPLE_TEXTS = 5_000
SAMPLE_PIECES = 5_000
PIECE_CHARS = 2_000

_WORD = re.compile(r"[^\W\d_]+")
_RARE = 15.0
_VARIED = 0.5
_LEAST = 5


def toxic_excerpts(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Places of toxic texts with a word that is far more frequent there than in ordinary ones.

    Compares the shares of texts with each word, with the toxic share taken two standard
    deviations low.  A word must also follow many different words: one that mostly
    follows the same few comes from copies of a passage.
    """
    counts = [Counter(word for t in texts for word in set(_WORD.findall(t))) for texts in (toxic, ordinary)]
    level = _RARE * len(toxic) / max(1, len(ordinary))
    telling = {w for w, n in counts[0].items() if n >= _LEAST and n - 2 * n ** 0.5 >= level * (counts[1][w] + 1)}
    uses, before = Counter(), {w: set() for w in telling}
    for t in toxic:
        words = _WORD.findall(t)
        for last, word in zip(["", *words], words):
            if word in telling:
                uses[word] += 1
                before[word].add(last)
    telling = {w for w in telling if len(before[w]) > _VARIED * uses[w]}
    return [t[max(0, m.start() - 1):m.end() + 1] for t in toxic for m in _WORD.finditer(t) if m[0] in telling]


def _train(samples: list[bytes], size: int) -> bytes:
    """Content of a dictionary trained on samples, or the samples where they are too few."""
    if sum(map(len, samples)) > 8 * size:
        try:
            return zstandard.train_dictionary(size + 256, samples).as_bytes()[-size:]
        except zstandard.ZstdError:
            pass  # the trainer refuses samples that are too much alike
    return b" ".join(samples)[-size:]


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Dictionary contents for toxic wording and for ordinary text."""
    plain = [piece[k:k + 100] for piece in (t.encode() for t in ordinary) for k in range(0, len(piece), 400)]
    return _train([e.encode() for e in toxic_excerpts(toxic, ordinary)], TOXIC_BYTES), _train(plain, ORDINARY_BYTES)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        compression_level=6, strategy=zstandard.STRATEGY_LAZY, min_match=4, search_log=8,
        window_log=16, hash_log=16, chain_log=16, write_content_size=0, write_dict_id=0,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    if len(content) < 8:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def window_savings(documents: DataFrame, toxic: bytes, ordinary: bytes) -> DataFrame:
    """Adds what the toxic dictionary saves in the windows of each text.

    ``saved_mean``, ``saved_top`` (mean of the best three windows) and ``saved_most``, in
    bytes a window, ``n_windows``, and ``n_saving``, windows that save three bytes or more.
    Null and empty texts have one empty window.
    """
    shared = documents.sparkSession.sparkContext.broadcast((toxic, ordinary))
    ready: list = []

    def block(texts: pa.Array) -> list[pa.Array]:
        if not ready:
            toxic, ordinary = shared.value
            # The ordinary content stands last in both, so ordinary text compresses alike.
            ready.extend([_compressor(ordinary).compress, _compressor(toxic + ordinary).compress])
        one, both = ready
        out = []
        for text in texts.to_pylist():
            data = (text or "").lower().encode()
            windows = [data[k:k + WINDOW_BYTES + OVERLAP_BYTES] for k in range(0, max(1, len(data)), WINDOW_BYTES)]
            saved = np.array([len(one(w)) - len(both(w)) for w in windows], np.float64)
            best = np.partition(saved, -min(3, len(saved)))[-3:]
            out.append((saved.mean(), best.mean(), saved.max(), len(saved), int((saved >= 3).sum())))
        columns = list(zip(*out)) or [()] * 5
        return [pa.array(c, pa.float64()) for c in columns[:3]] + [pa.array(c, pa.int64()) for c in columns[3:]]

    return add_text_columns(documents, "saved_mean double, saved_top double, saved_most double, n_windows long, n_saving long", block)


def _features() -> list[Column]:
    size = F.log1p(F.col("n_windows").cast("double"))
    total = F.log1p(F.greatest(F.lit(0.0), F.col("saved_mean") * F.col("n_windows")))
    return [F.least(F.col("saved_mean"), F.lit(8.0)), F.least(F.col("saved_top"), F.lit(20.0)),
            F.least(F.col("saved_most"), F.lit(20.0)), total, size, F.log1p(F.col("n_saving").cast("double"))]


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model by Newton steps; the last one is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weight * (y - p)) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def score_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Probability of being toxic for every whole text.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Only labelled rows that are not
    ``held_out`` (a condition on doc_id) are learnt from, at most ``SAMPLE_TEXTS`` texts
    for each label, chosen by a hash, and at most ``SAMPLE_PIECES`` pieces of them train each
    dictionary.  Adds ``score`` (0 to 1) to the input columns, in place of one of that name;
    a null text is scored as an empty one.  Without toxic or ordinary labels every score is the
    share of toxic ones (0 without labels).  Nothing is stored or shuffled but the sample.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    if held_out is not None:
        labels = labels.where(~held_out)
    chosen = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS) for k in (1, 0)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most two samples of ids
    # Calibration counts toxic texts as often as they are labelled, not as often as sampled.
    totals = dict(labels.groupBy("label").count().collect())
    known = stored(documents.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id"), "toxicity-sample")

    text = F.lower("text")
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text)), F.lit(PIECE_CHARS)))
    pieces = known.where("text != ''").select("doc_id", "label", text.alias("text"), start.alias("start"))
    pieces = pieces.select("doc_id", "label", "start", F.substring("text", F.col("start"), F.lit(PIECE_CHARS)).alias("piece"))
    samples = [[r.piece for r in pieces.where(F.col("label") == k).orderBy(F.xxhash64("doc_id", "start")).limit(SAMPLE_PIECES).collect()]
               for k in (1, 0)]
    toxic, ordinary = train_dictionaries(*samples)

    features = _features()
    rows = window_savings(known, toxic, ordinary).select("label", *(f.alias(f"f{i}") for i, f in enumerate(features)))
    rows = np.array(rows.limit(4 * SAMPLE_TEXTS).collect(), np.float64).reshape(-1, 1 + len(features))
    if len(set(rows[:, 0])) < 2:
        score = F.lit(float(rows[:, 0].mean()) if len(rows) else 0.0)
    else:
        share = {k: totals[int(k)] / (rows[:, 0] == k).sum() for k in (0.0, 1.0)}
        *weights, constant = _fit(rows[:, 1:], rows[:, 0], np.where(rows[:, 0] == 1, share[1.0], share[0.0])).tolist()
        score = 1 / (1 + F.exp(-sum((w * f for w, f in zip(weights, features)), F.lit(constant))))
    scored = window_savings(documents.select(F.struct(*(c for c in documents.columns if c.lower() != "score")).alias("given"), "text"), toxic, ordinary)
    return scored.select("given.*", score.alias("score"))
