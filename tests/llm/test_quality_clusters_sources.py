"""Quality, clusters and source audits against plain Python versions; small tables are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from martflow.llm import jobs, source_divergence
from martflow.llm.centroid_clusters import cluster_vectors, nearest_centroids
from martflow.llm.source_divergence import audit_sources, skyband
from martflow.llm.text_blocks import text_blocks
from martflow.llm.text_quality import document_statistics, score_quality


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_quality_on_held_out_rows(spark, tables):
    scored = jobs.document_quality(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out")
    found = {tuple(r)[:2]: r[2] for r in scored.groupBy("quality", "predicted").count().collect()}
    assert found[0, 0] >= 8 and found[0, 0] + found.get((0, 1), 0) == 11
    assert found[1, 1] >= 57


def test_quality_without_one_of_the_labels(spark):
    docs = spark.createDataFrame([(1, None, 7), (2, "", 8), (None, "text", 9)], "doc_id long, text string, score int")
    for labels, score in (([], 0.5), ([(1, 1), (2, None)], 1.0), ([(1, 0)], 0.0)):
        rows = score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
        assert len(rows) == 3 and all(r.score == score for r in rows)
    assert score_quality(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, quality int")).count() == 0


def test_statistics_do_not_depend_on_neighbours():
    import pyarrow as pa
    texts = [None, "", "One two two. Three!\nOne", "   ", "é" * 50, "a b a b a b", "x" * 3000 + " y"]
    together = np.concatenate([document_statistics(d, o) for _, d, o in text_blocks(pa.array(texts))])
    alone = [document_statistics(d, o)[0] for t in texts for _, d, o in text_blocks(pa.array([t], pa.string()))]
    assert np.array_equal(together, np.stack(alone)) and np.isfinite(together).all()
    assert np.array_equal(together[0], together[1])


def kmeans(vectors, k, rounds):
    """Centroids and assignments by comparing every vector with every centroid."""
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in ids]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        members = defaultdict(list)
        for v in vectors.values():
            members[nearest(v)[1]].append(v)
        for j, rows in members.items():
            centroids[j] = [sum(column) // len(rows) for column in zip(*rows)]
    return {i: (nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for i, v in vectors.items()}


@pytest.mark.parametrize("k", [7, 200])
def test_clusters_match_brute_force(spark, k):
    rng = random.Random(4)
    rows = [(i, [round(rng.gauss(i % 5, 1), 2) for _ in range(6)]) for i in range(90)]
    rows += [(90 + i, rows[0][1]) for i in range(30)]
    odd = [(200, None), (201, []), (202, [1.0] * 5), (203, [None] * 6), (204, [float("nan")] * 6), (205, [float("inf")] * 6)]
    want = kmeans({i: [int(np.floor(256 * x)) for x in v] for i, v in rows}, k, 3)
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string")
    got = cluster_vectors(table, size=6, k=k, rounds=3).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got} == want and len(got) == len(want)
    inertia = Counter()
    for cluster, distance, _ in want.values():
        inertia[cluster] += distance
    assert all((r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values())) for r in got)
    assert cluster_vectors(table.where("vec_id >= 200"), size=6).count() == 0


def test_walk_takes_the_smaller_number_on_ties():
    centroids = np.array([[5, 5], [0, 0], [0, 0], [10, 0], [0, 10]])
    chosen, distance = nearest_centroids(np.array([[0, 0], [5, 0], [10, 10], [-7, 3]]), centroids)
    assert chosen.tolist() == [1, 0, 0, 1] and distance.tolist() == [0, 25, 50, 58]


def audit(docs, least, top):
    """Distances and telling terms by visiting every term for every pair of sources."""
    counts, texts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ([x or "" for x in d] for d in docs):
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups[lang].add(source)
        counts[lang, source].update(words)
        texts[lang].update(set(words))
    out = []
    for lang, sources in groups.items():
        terms = [t for t, n in texts[lang].items() if n >= least]
        share = lambda c: [1 + 10**9 * (c[t] + 5) // (sum(c[t] for t in terms) + 5 * len(terms)) for t in terms]
        shares, whole = {s: share(counts[lang, s]) for s in sources}, share(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(a - b) for a, b in zip(shares[s], shares[o])), o.encode()) for o in sources - {s})
            above = sorted((q - p, t.encode()) for p, q, t in zip(shares[s], whole, terms) if p > q and counts[lang, s][t])
            for part, items in (("pair", pairs), ("term", above[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


def test_sources_match_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    words = ["a", "B", "b", "é", "É", "zz", "中", "\U0001f642", *("".join(rng.choices("abcXYé", k=3)) for _ in range(60))]
    docs = [(rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "s3", "ß", None]),
             " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 40)))) for _ in range(400)]
    docs += [("fr", "one", "bonjour"), ("fr", "two", None), ("it", None, ""), *docs[:20]]
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, term int")
    want = audit(docs, 8, 5)
    assert sorted(map(tuple, audit_sources(table, 8, 5).collect())) == want
    for name, small in (("_HELD_TERMS", 50), ("_CELLS", 20), ("_STRIP", 3), ("_PIECE_BYTES", 7)):
        monkeypatch.setattr(source_divergence, name, small)
    assert sorted(map(tuple, audit_sources(table, 8, 5).collect())) == want
    assert audit_sources(table.limit(0)).count() == 0
    text = "some words, é中 and more".encode()
    assert [t for part in source_divergence._terms(text) for t in part] == re.findall(rb"[a-z\x80-\xff]+", text)


def test_skyband_keeps_what_fewer_than_k_dominate(spark):
    rng = random.Random(8)
    rows = [("l", rng.choice("ab"), f"t{i:04}", rng.randint(1, 30), rng.randint(1, 30)) for i in range(1500)]
    beaten = lambda r: sum(o[1] == r[1] and o[2] < r[2] and o[3] >= r[3] and o[4] <= r[4] for o in rows)
    table = spark.createDataFrame(rows, "lang string, source string, term string, n long, lang_n long").coalesce(1)
    assert sorted(map(tuple, skyband(table, 4).collect())) == sorted(r for r in rows if beaten(r) < 4)
