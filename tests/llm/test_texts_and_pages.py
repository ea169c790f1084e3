"""Encoding, scoring, languages, addresses, lines and pages on small tables; all texts are made up."""

from __future__ import annotations

import os
import random
import time
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import drop_near_duplicates
from martflow.llm import jobs, url_reputation
from martflow.llm.language_id import identify_languages, text_evidence, text_of_markup, train_trigrams
from martflow.llm.line_templates import drop_recurring_lines
from martflow.llm.main_text import Page, extract_main_text
from martflow.llm.sentencepiece_bpe import encode_and_decode
from martflow.llm.toxicity import score_toxicity
from martflow.llm.url_reputation import judge_urls, labelled_texts, page_outcomes, telling_words


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_encoding_equals_the_library(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "  a  b ", "▁x", "<s>", "a\nb\t\x00", "中文🙂é", "a" * 3000, " " * 100]
    texts += ["".join(rng.choices("aabbt heio n  \nÅ中.", k=rng.randint(1, 40))) for _ in range(300)]
    model = jobs.tokenizer_model()
    library = SentencePieceProcessor(model_proto=model)
    rows = encode_and_decode(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, token_ids string"), model)
    for r in rows.collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert list(array("I", bytes(r.token_ids))) == ids and r.decoded_text == library.decode(ids)


def test_toxicity_on_held_out_rows(spark, tables):
    scored = jobs.document_toxicity(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    found = {tuple(r)[:2]: r[2] for r in scored.where("held_out").groupBy("toxic", "predicted").count().collect()}
    toxic = found.get((1, 0), 0) + found[1, 1]
    assert found[1, 1] >= 0.5 * toxic and found.get((0, 1), 0) <= 2


def test_toxicity_keeps_all_columns(spark):
    rng = random.Random(11)
    rude = ["".join(rng.choices("qwxyz", k=7)) for _ in range(5)]  # made-up toxic words
    rows = [(k, " ".join(prose(rng, 40) + ([rng.choice(rude)] + prose(rng, 3)) * 2 * (k % 4 == 0)), "n", 2.0) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_windows string, score double")
    got = score_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")), F.col("doc_id") % 5 == 0).collect()
    assert sorted((r.doc_id, r.text, r.n_windows) for r in got) == [r[:3] for r in rows]
    held = [(r.doc_id % 4 == 0) == (r.score >= 0.5) for r in got if r.doc_id % 5 == 0]
    assert sum(held) >= 0.95 * len(held)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "text")], "doc_id long, text string")
    rows = score_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert len(rows) == 3 and all(r.score == 0 for r in rows)


def test_languages_on_held_out_rows(spark, tables):
    found = jobs.text_languages(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where(jobs.held_out()).select(F.avg((F.col("language") == F.col("lang")).cast("double"))).first()[0] >= 0.95


def test_language_falls_back_on_host_and_markup(spark):
    train = spark.createDataFrame([("the cat and the dog " * 20, "en"), ("der hund und die katze " * 20, "de"), (None, "fr")], "text string, lang string")
    languages, model = train_trigrams(train)
    rows = [(i, "der hund und die katze", "de", "a.example.de") for i in range(30)] + [(i, "the cat and the dog", "en", "b.example.com") for i in range(30, 60)]
    rows += [(60, "", None, "a.example.de"), (61, None, "en", None)]
    table = text_evidence(spark.createDataFrame(rows, "id int, text string, declared string, host string"), model, markup=False)
    got = {r.id: r.language for r in identify_languages(table, languages).collect()}
    assert languages == ["de", "en"] and got[0] == got[60] == "de" and got[30] == got[61] == "en"


def test_languages_without_any_known_one(spark):
    rows = spark.createDataFrame([(1, "some text", None, "a.com", "x"), (2, None, "en", None, "y")], "id int, text string, declared string, host string, prior string")
    languages, model = train_trigrams(spark.createDataFrame([("text", None), (None, "en")], "text string, lang string"))
    got = identify_languages(text_evidence(rows, model, markup=True), languages).orderBy("id").collect()
    assert languages == [] and [(r.host, r.prior, r.language, r.probability) for r in got] == [("a.com", "x", None, None), (None, "y", None, None)]


def test_columns_with_clashing_names_are_kept(spark):
    languages, model = train_trigrams(spark.createDataFrame([("the cat " * 9, "en"), ("der hund " * 9, "de")], "text string, lang string"))
    rows = spark.createDataFrame([("the cat", None, "", 1, 2, "?")], "text string, declared string, host string, domain int, prior int, language string")
    got = identify_languages(text_evidence(rows, model, markup=False), languages).first()
    assert (got.host, got.domain, got.prior, got.language) == ("", 1, 2, "en")


@pytest.mark.parametrize("unit", ["<a ", "<b>x</i>", "<nav>x", "<b>x<p></p>", "<svg>x", "<!--", "<b '>'", "<li>x", "<script>"])
def test_page_parsing_takes_time_in_proportion(unit):
    def seconds(size):
        html, start = unit * (size // len(unit)), time.process_time()
        page = Page(html)
        page.text(page.article(np.full(len(page.features()), 0.5)))
        text_of_markup(html)
        return time.process_time() - start
    seconds(1 << 14)
    assert seconds(1 << 20) < 10  # a pass for each element would take minutes


def test_unclosed_markup():
    assert Page("a<p>b<!-- c <p>d").text([True] * 3) == "a\nb"
    assert Page('<p title="a>b">c</p><p title="d>e').text([True] * 3) == "c\ne"
    assert text_of_markup("<nav>a</nav >b<script>c<i>d</i> &amp; e").split() == ["b", "c", "d", "e"]


def test_urls(spark):
    pages = [(1, "https://A.Net/x?y"), (2, "http://example.net/en/1#t"), (3, "http://x.org/fr/"), (4, None), (5, "nothing"),
             (6, "http://bad.com/a"), (7, "http://net"), (8, "http://xnet/en/")] + [(k, "http://bad.com/b") for k in range(10, 60)]
    pages += [(k, f"http://good{k % 3}.com/") for k in range(60, 160)] + [(200, "http://new.bad.com/"), (201, "http://new.good1.com/")]
    labels = [(k, int(k < 60)) for k in range(10, 160)] + [(10, None)]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, bad int"),
        allow=["example.net/en/", "org/fr/"], block=["net/"]).collect()}
    assert got[1] == ("a.net", "/x", "net/", "block") and got[2] == ("example.net", "/en/1", "example.net/en/", "allow")
    assert got[3][2:] == ("org/fr/", "allow") and got[4] == got[5] == ("", "", None, "allow")
    assert got[6] == ("bad.com", "/a", None, "block") and got[7][2] is None and got[8][2] is None and got[60][3] == "allow"
    assert got[200][3] == "block" and got[201][3] == "allow"


def reputations(outcomes, prior=0.05):
    """Lower bound of each host's share of bad pages, level by level in plain Python."""
    split = lambda host: (host.split(".")[-1], ".".join(host.split(".")[-2:]), host)
    sums = [{}, {}, {}]
    for host, bad in outcomes:
        for level, key in enumerate(split(host)):
            n, x = sums[level].get(key, (0, 0))
            sums[level][key] = (n + (bad is not None), x + (bad or 0))
    known = [bad for _, bad in outcomes if bad is not None]
    above = {None: (sum(known) + prior) / (len(known) + 1)}
    for level, members in enumerate(sums):
        parent = {key: above[None if not level else ".".join(key.split(".")[-level:])] for key in members}
        noise = {key: m * (1 - m) for key, m in parent.items()}
        weight = sum(n * (n - 1) * noise[key] for key, (n, _) in members.items())
        rho = sum((x - n * parent[key]) ** 2 - n * noise[key] for key, (n, x) in members.items()) / weight if weight else 0
        rho = min(1, max(0, rho))
        above = {key: (rho * x + (1 - rho) * parent[key]) / max(rho * n + 1 - rho, 1e-12) if n else parent[key] for key, (n, x) in members.items()}
    return {key: m - 1.645 * (max(0, m * (1 - m)) * rho / (rho * members[key][0] + 1)) ** 0.5 for key, m in above.items()}


def test_reputations_match_plain_python(spark):
    rng = random.Random(9)
    share = {f"{sub}{site}.{end}": rng.random() ** 3 for sub in ("", "a.", "b.") for site in ("x", "y", "z", "q") for end in ("com", "info")}
    pages = [(k, host := rng.choice(sorted(share)), int(rng.random() < share[host]) if rng.random() < 0.7 else None) for k in range(900)]
    got = judge_urls(spark.createDataFrame([(k, f"http://{host}/") for k, host, _ in pages], "page_id long, url string"),
                     spark.createDataFrame([(k, bad) for k, _, bad in pages], "page_id long, bad int")).collect()
    low = reputations([(host, bad) for _, host, bad in pages])
    assert {r.host: r.host_bad_share_low for r in got} == pytest.approx(low)
    assert {r.verdict for r in got} == {"allow", "block"} and all((r.verdict == "block") == (low[r.host] > 0.5) for r in got)


def test_urls_without_labels(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (None, None)], "page_id long, url string")
    rows = judge_urls(pages, spark.createDataFrame([], "page_id long, bad int")).collect()
    assert len(rows) == 2 and all(r.verdict == "allow" for r in rows)


def test_toxic_pages_decide_on_their_host(spark):
    # All texts are made up.
    word = lambda k: "abcdefghij"[k % 10] * (k // 10 % 7 + 2)
    texts = [(f"{word(k)} grobian {word(k + 3)} and the same old passage", 1) for k in range(40)] + [(f"{word(k)} {word(k + 3)} and so on", 0) for k in range(200)]
    words = telling_words(spark.createDataFrame([*texts, (None, 0)], "text string, toxic int"))
    assert words == ["grobian"]  # the passage is in toxic texts only, but always the same
    pages = [(k, f"http://{'bad' if k < 30 else 'good'}.com/{k}", f"<p class='grobian'>{'Grobian!' if k < 29 else 'hello'}</p>") for k in range(60)]
    pages = spark.createDataFrame([*pages, (60, "http://bad.com/", None)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, page_outcomes(pages, words)).collect()}
    assert got == {k: "block" if k < 30 or k == 60 else "allow" for k in range(61)}
    assert page_outcomes(pages, []).where("bad = 0").count() == 61


@pytest.mark.parametrize("usual", [0, 1, None])
@pytest.mark.parametrize("sent", [100, 0])
def test_labels_are_sent_to_the_texts(spark, monkeypatch, capsys, usual, sent):
    monkeypatch.setattr(url_reputation, "SENT_LABELS", sent)
    labels = {k: (0, 1, None)[k % 3] if k < 12 else usual for k in range(40)}
    rows = [(k, f"text {k}") for k in range(40)] + [(3, "again"), (4, None), (None, "no id")]
    known = labelled_texts(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [(k, v) for k, v in labels.items() if v is not None or k % 2] + [(99, 1)], "doc_id long, toxic int"))
    assert sorted(map(repr, map(tuple, known.collect()))) == sorted(repr((t, labels[k])) for k, t in rows if labels.get(k) is not None)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many labels for Spark to choose it
    try:
        known.select("*").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert ("hashpartitioning" in capsys.readouterr().out) == (sent == 0)


def test_recurring_lines(spark):
    own = lambda k: " ".join("abcdefghijklmnopqrst"[(k + j * j) % 20] * 3 for j in range(7))
    terms = "these terms hold " + " ".join(f"clause{'abcdefgh'[j % 8] * (j // 8 + 1)}" for j in range(60))
    rows = [(k, f"{own(k)}\nPage {k} of 99 printed by us") for k in range(20)]
    rows += [(20, None), (21, ""), (22, "Page 5 of 99 printed by us"), (23, "a clean line of prose\nand another one")]
    rows += [(k, f"{own(k - 30)} {own(k - 29)}\n{terms}") for k in range(30, 45)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_recurring_lines(
        spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, dropped int")).collect()}
    assert all("printed" not in got[k][0] and got[k][1:] == (2, 1) for k in range(1, 20))
    assert all("clause" not in got[k][0] and got[k][1:] == (2, 1) for k in range(30, 45))
    assert got[20] == (None, 0, 0) and got[22] == (rows[22][1], 1, 0) and got[23] == (rows[23][1], 2, 0)


def prose(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n)]


def edited(rng, lines):
    """The lines with about one word in twenty replaced."""
    return "\n".join(" ".join(w if rng.random() > 0.05 else prose(rng, 1)[0] for w in line) for line in lines)


def test_edited_copies_keep_their_lines(spark):
    rng = random.Random(3)
    body = [prose(rng, n) for n in (8, 25, 90, 12)]
    footer = "\nall rights of this site are reserved"
    bodies = {k: edited(rng, body) for k in range(20)}
    signed = {k: edited(rng, body[::-1]) for k in range(20, 60)} | {k: edited(rng, [prose(rng, 15)]) for k in range(60, 75)}
    rows = [*bodies.items(), *((k, text + footer) for k, text in signed.items())]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == bodies | signed


def test_short_lines_recur_too(spark):
    rng = random.Random(4)
    own = {k: edited(rng, [prose(rng, 12)]) for k in range(15)}
    rows = [(k, f"Imprint\n\r\n{text}\n{k}\nAbout us") for k, text in own.items()]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: f"\r\n{text}\n{k}" for k, text in own.items()}


@pytest.mark.parametrize("values, copies", [(5, 1), (40, 1), (12, 12)])
def test_variable_fields_are_variable_at_any_size(spark, values, copies):
    rng = random.Random(7)
    names, days = ([f"{part}{w}" for w in prose(rng, values)] for part in ("N", "D"))
    own = {k: " ".join(prose(rng, 25)) for k in range(values * values * copies)}
    rows = [(k, f"{text}\nThis was posted by {names[k % values]} on {days[k // values % values]}") for k, text in own.items()]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == own


def test_a_short_line_needs_a_share_of_the_documents(spark):
    rng = random.Random(8)
    rows = [(k, " ".join(prose(rng, 12)) + ("\nThanks." if k < 15 else "") + ("\nAll rights reserved here" if k % 100 == 0 else "")) for k in range(2000)]
    got = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum("Thanks." in r.text for r in got) == 15 and not any("rights" in r.text for r in got)


def test_copied_passage_stays_once(spark):
    rng = random.Random(5)
    passage = " ".join(prose(rng, 60))
    copies = [prose(rng, 30) for _ in range(4)]
    rows = [(k, edited(rng, [prose(rng, 30)]) + "\n" + passage) for k in range(4)]
    rows += [(k, edited(rng, copies) + "\n" + " ".join(copies[0])) for k in range(4, 7)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(passage in text for text in got.values()) == 1
    assert all(got[k] == text.split("\n")[0] for k, text in rows[:4] if passage not in got[k])
    assert all(got[k] == text for k, text in rows[4:])


def test_near_duplicates_by_id_and_text(spark):
    a, b, c = (" ".join(prose(random.Random(k), 40)) for k in range(3))
    rows = [(1, a), (1, a), (2, a + " end"), (2, b), (3, c), (3, c), (4, None), (5, ""), (6, ""), (None, a), (None, a)]
    left = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, [(1, a), (2, b), (3, c), *rows[6:]]))


def test_main_text_of_an_unseen_layout(spark, tables):
    real = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "html")
    html = ('<body><header><p>Site name</p></header><div class="sidebar"><ul><li><a href=x>One</a></li></ul></div><main><div class="content">'
            "<h1>A title of the story</h1><p>First &amp; long   paragraph of the story, with words. And more of them.</p>"
            "<p>Second one,\nwhich also has a good number of words in it.</p></div>"
            '<section class="comments"><div class="comment"><p>Nice story, thanks a lot.</p></div></section></main><footer>Imprint</footer>')
    odd = spark.createDataFrame([(-1, html), (-2, None), (-3, ""), (-4, "<")], "page_id long, html string")
    got = {r.page_id: r.main_text for r in extract_main_text(real.unionByName(odd)).where("page_id < 0").collect()}
    assert got[-1].split("\n") == ["A title of the story", "First & long paragraph of the story, with words. And more of them.",
                                   "Second one, which also has a good number of words in it."]
    assert got[-2] == got[-3] == ""
