"""Duplicates, passages and links on small tables against brute force; all texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from martflow.llm import decontamination, embedding_links, near_duplicates, repeated_passages
from martflow.llm.components import connected_components
from martflow.llm.decontamination import benchmark_hits
from martflow.llm.embedding_links import link_embeddings
from martflow.llm.near_duplicates import near_duplicate_groups
from martflow.llm.repeated_passages import anchor_runs, remove_repeats, repeated_starts


@pytest.fixture(params=["as it is", "large input"])
def work(request, monkeypatch):
    """Also runs a test with the work cut into as many pieces as a very large input would need."""
    if request.param == "large input":
        monkeypatch.setattr(decontamination, "PASS_WORDS", 2)
        monkeypatch.setattr(embedding_links, "SLICE_ROWS", 8)
        monkeypatch.setattr(near_duplicates, "TASK_WEIGHT", 50)


def _texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 5)))
    base = [[word() for _ in range(120)] for _ in range(4)]
    texts = [None, "", "   ", "one", "One", "a b c", "ab" * 700, "x" * 450]
    for words in base:
        for edits in (0, 0, 2, 6):
            copy = list(words)
            for k in rng.sample(range(len(copy)), edits):
                copy[k] = word()
            texts.append(" ".join(copy))
    return [(i, t) for i, t in enumerate(texts)] + [(None, texts[8]), (9, texts[12])]


def _documents(spark):
    rows = [(i, t, "other", 1) for i, t in _texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, text_key string, n_bytes int")


def _groups(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 160)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_brute_force(spark, work):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    rows = [(i, shingles(t)) for i, t in _texts()]
    links = [(i, j) for i, a in rows for j, b in rows
             if None not in (i, j) and a and b and 100 * len(a & b) >= 80 * len(a | b)]
    want = _groups(links, {i for i, _ in rows if i is not None})
    got = near_duplicate_groups(_documents(spark)).collect()
    assert sorted((str(r.doc_id), r.n_shingles) for r in got) == sorted((str(i), len(s)) for i, s in rows)
    assert all(r.component_id == want.get(r.doc_id) for r in got)
    assert near_duplicate_groups(_documents(spark).limit(0)).count() == 0


def _without_repeats(texts, length):
    seen: dict[bytes, int] = {}
    for data in texts:
        for k in range(len(data) - length + 1):
            seen[data[k:k + length]] = seen.get(data[k:k + length], 0) + 1
    for data in texts:
        cut = {j for k in range(len(data) - length + 1) if seen[data[k:k + length]] > 1 for j in range(k, k + length)}
        yield len(data), len(cut), bytes(b for j, b in enumerate(data) if j not in cut)


@pytest.mark.parametrize("case", ["as it is", "large input", "hashes collide"])
def test_repeats_match_brute_force(spark, monkeypatch, case):
    if case == "large input":  # many tasks, and no key frequent enough to be broadcast
        monkeypatch.setattr(repeated_passages, "TASK_MEMBERS", 3)
        monkeypatch.setattr(repeated_passages, "TASK_BYTES", 5_000)
        monkeypatch.setattr(repeated_passages, "HOT_KEYS", 1)
    if case == "hashes collide":
        monkeypatch.setattr(repeated_passages, "anchor_runs", lambda *args, found=anchor_runs: (lambda a, w, f, n: (a, w * 0, f, n))(*found(*args)))
    want = _without_repeats([(t or "").encode() for _, t in _texts()], 60)
    got = [(r.n_bytes, r.n_removed, bytes(r.kept_bytes)) for r in remove_repeats(_documents(spark), 60).collect()]
    assert sorted(got) == sorted(want)


def test_suffix_sort_finds_all_repeats_of_periodic_text():
    data = np.frombuffer(b"abcabcabcabcabcabd" * 30 + b"zz" + b"abcabc" * 9, np.uint8)
    starts = np.arange(len(data) - 19)
    strings = [data[k:k + 20].tobytes() for k in starts]
    assert repeated_starts(data, starts, 20).tolist() == [k for k in starts if strings.count(strings[k]) > 1]


def test_benchmark_hits_exact_and_near(spark, work):
    items = spark.createDataFrame([(1, "alpha beta gamma delta"), (2, "Beta, gamma"), (3, None), (None, "omega"), (4, "...")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "x alpha BETA gamma; delta y"), (2, "alpha beta omega"), (3, None), (4, "alpha beta x gamma delta"),
                                  (5, "delta"), (None, "beta gamma")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids)) for r in benchmark_hits(docs, items, window=3).collect()}
    assert got == {1: (6, 4, ["1", "2"]), 2: (3, 1, []), 3: (0, 0, []), 4: (5, 0, []), 5: (1, 0, []), None: (2, 2, ["2"])}
    near = {r.doc_id: r.n_hit for r in benchmark_hits(docs, items, window=3, slop=1).collect()}
    assert near[4] > 0 and near[5] == 0
    assert benchmark_hits(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_embedding_links_match_brute_force(spark, work):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal((6, 32))
    rows = [(i, (centre[i % 6] + 0.25 * rng.standard_normal(32)).tolist()) for i in range(90)]
    rows += [(90, rows[0][1]), (91, [2 * x for x in rows[0][1]]), (92, None), (93, [0.0] * 32), (94, [float("nan")] * 32),
             (95, [None] * 32), (96, [1.0, 2.0]), (97, [2.0, 4.0]), (98, [])]
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 92 or i in (96, 97)}
    links = [(i, j) for i, a in sound.items() for j, b in sound.items() if i != j and len(a) == len(b) and a @ b >= 0.9]
    want = _groups(links, [i for i, _ in rows])
    for r in link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect():
        assert (r.n_links, r.component_id) == (sum(a == r.vec_id for a, _ in links), want[r.vec_id])


def test_embedding_slices_are_not_written_for_each_partner(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "SLICE_ROWS", 8)
    rng = np.random.default_rng(4)
    classes = spark.createDataFrame([(i, 1, rng.standard_normal(16).tolist()) for i in range(200)], "first_id long, copies long, embedding array<double>")
    plan = embedding_links._link_distinct(classes, 16, 200, 0.9)._jdf.queryExecution().executedPlan().toString()
    # Nothing is exchanged once slices have met.
    assert "CartesianProduct" in plan and "Exchange" not in plan[:plan.index("CartesianProduct")]


def test_distant_slices_hold_no_link():
    rng = np.random.default_rng(6)
    units = rng.standard_normal((600, 6))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    pivots, cells = units[:9], (units @ units[:9].T).argmax(1)
    away = np.array([embedding_links.plane_distances(units[cells == c], pivots, c) for c in range(9)])
    i, j = np.nonzero(units @ units.T >= 0.9)
    reach = np.linalg.norm(units[i] - units[j], axis=1)
    assert (away[cells[i], cells[j]] + away[cells[j], cells[i]] <= reach + 1e-9).all() and away.max() > 0
