"""Main text of web pages by boosted trees over the blocks of a page.

Every block element is described by its tag, the words of its class and id, its place,
and how dense its text is against that of its siblings.  Gradient-boosted trees judge
whether a block belongs to the article, and a pass over the page's tree settles on
choices that agree: an article starts at some block, and what is cut from it stays cut
with everything inside.
"""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter
from html import escape, unescape

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.boosted_trees import flat_trees, tree_chances
from martflow.llm.tables import stored
from martflow.llm.text_blocks import add_text_columns

# Pages whose texts fill the training layouts, and layouts made of them.
SAMPLE_PAGES = 150
LAYOUTS = 500

# Elements that hold blocks of a page; any other element is part of its block's text.
BLOCKS = ("article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th blockquote pre figure "
          "figcaption address details summary nav header footer aside form fieldset menu dialog hgroup search").split()
UNREAD = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "title", "textarea", "select", "button"}
# Start tags that end an open element of these names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NOT_IN_P = set(BLOCKS) - {"li", "dt", "dd", "tr", "td", "th", "figcaption", "summary"}
# Words of classes, ids and roles that tell articles from the rest of a page.
ARTICLE_WORDS = set("article articlebody blog blogpost body content copy entry main maincontent post postbody prose story text".split())
OTHER_WORDS = set("""ad ads advert advertisement alert aside author banner breadcrumb breadcrumbs byline comment comments consent
    contact cookie cookies copyright disqus feedback footer form gdpr header links login masthead menu meta modal nav navbar
    navigation newsletter notice pagination pager popup privacy promo recommended related replies reply respond search share
    sharing shop sidebar signup skip social sponsor sponsored subscribe tags toolbar widget""".split())
TAG_GROUPS = [{"article"}, {"main"}, {"section", "div"}, {"p", "pre", "blockquote"}, {"h1"}, {"h2", "h3", "h4", "h5", "h6"},
              {"ul", "ol", "dl", "menu"}, {"li", "dt", "dd"}, {"table", "tr", "td", "th"}, {"form", "fieldset", "search"},
              {"nav"}, {"header"}, {"footer"}, {"aside", "dialog"}]

# Quoted values may hold ">"; where quotes do not match up, a tag ends at the first one.
_TOKEN = re.compile(r"""(?s)<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+(?=>)|[^>]*)>""")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
_WORD = re.compile("[A-Za-z][a-z]*|[A-Z]+")


class Page:
    """Blocks of a page in page order: tags, parents, attribute words and texts.

    One pass over the page; elements left open or closed twice do not make it slower.
    """

    def __init__(self, html: str):
        self.tags, self.parent, self.words = ["body"], [-1], [set()]
        self.pieces: list[tuple[int, str, bool]] = []  # block, text, within a link
        stack: list[tuple[str, int]] = [("", 0)]
        blocks = [0]  # places of blocks in the stack
        open_tags: Counter[str] = Counter()
        endless: set[str] = set()

        def close_from(place: int) -> None:
            for tag, _ in stack[place:]:
                open_tags[tag] -= 1
            del stack[place:]
            while blocks[-1] >= place:
                blocks.pop()

        at, last = 0, html.rfind(">") + 1
        if (comment := html.find("<!--", last)) >= 0:
            html = html[:comment]
        while at < len(html):
            # No tag can end beyond the last ">".
            token = _TOKEN.search(html, at, last) if at < last else None
            if (end := token.start() if token else len(html)) > at:
                self.pieces.append((stack[-1][1], html[at:end], open_tags["a"] > 0))
            if not token:
                break
            at = token.end()
            closing, name, attributes = token.groups()
            if not name:
                if at == last and token[0].startswith("<!--") and not token[0].endswith("-->"):
                    break  # the comment never ends
                continue
            name = name.lower()
            if closing:
                if open_tags[name] > 0:
                    place = len(stack) - 1
                    while stack[place][0] != name:
                        place -= 1
                    close_from(place)
                    if name in BLOCK_SET:
                        self.pieces.append((stack[-1][1], "\0", False))
            elif name in UNREAD:
                close = None if name in endless else re.compile(rf"(?i)</{re.escape(name)}\s*>").search(html, at)
                if not close:
                    endless.add(name)
                at = close.end() if close else (len(html) if name in ("script", "style") else at)
            elif name in BLOCK_SET:
                ends = ENDS.get(name, {"p"} if name in NOT_IN_P else ())
                for place in itertools.takewhile(bool, reversed(blocks)):
                    if stack[place][0] in ends:
                        close_from(place)
                        break
                    if stack[place][0] != "p":
                        break
                self.tags.append(name)
                self.parent.append(stack[-1][1])
                self.words.append({w.lower() for v in _NAMES.findall(attributes) for w in _WORD.findall(v)})
                blocks.append(len(stack))
                stack.append((name, len(self.tags) - 1))
                open_tags[name] += 1
                self.pieces.append((stack[-1][1], "\0", False))
            elif name in ("br", "hr", "img", "wbr", "input", "meta", "link", "source", "embed", "col", "area", "track", "base"):
                self.pieces.append((stack[-1][1], " ", False))
            elif name not in ("html", "head", "body") and not attributes.endswith("/"):
                stack.append((name, stack[-1][1]))
                open_tags[name] += 1

    def features(self) -> np.ndarray:
        n = len(self.tags)
        size, link, stops, blocks = [0] * n, [0] * n, [0] * n, [1] * n  # characters, those in links, sentence ends, blocks
        for block, text, linked in self.pieces:
            size[block] += len(text)
            link[block] += len(text) * linked
            stops[block] += text.count(". ") + text.count(".\n") + text.endswith(".")
        for i in range(n - 1, 0, -1):
            for sums in (size, link, stops, blocks):
                sums[self.parent[i]] += sums[i]
        children, place = [0] * n, [0] * n
        for i in range(1, n):
            place[i] = children[self.parent[i]]
            children[self.parent[i]] += 1
        out: list[tuple] = []
        for i, (tag, words) in enumerate(zip(self.tags, self.words)):
            groups = TAG_FEATURES.get(tag, NO_GROUP)
            good, bad = len(words & ARTICLE_WORDS) if words else 0, len(words & OTHER_WORDS) if words else 0
            up = self.parent[i]
            if i:
                above = out[up][len(TAG_GROUPS):len(TAG_GROUPS) + 6]
                above = (good, bad, above[2] + 1, max(above[3], good), max(above[4], bad, sum(groups[9:14])), max(above[5], groups[0], groups[1]))
            else:
                above = (good, bad, 0, 0, 0, 0)
            some = max(1, size[i])
            out.append((*groups, *above, math.log1p(size[i]), math.log1p(size[i] / blocks[i]), link[i] / some, 100 * stops[i] / some,
                        size[i] / max(1, size[up] if i else size[i]), size[i] / max(1, size[0]), place[i] / max(1, children[up] if i else 1), children[i]))
        return np.array(out, np.float64)

    def article(self, chance: np.ndarray) -> list[bool]:
        """Blocks to keep: the best choice in which no block returns to an article it was cut from.

        From the top down a block is before the article, in it, or cut from it, and may
        only move on in this order.
        """
        keep, drop = np.log(chance).tolist(), np.log1p(-chance).tolist()
        n = len(keep)
        best = [[d, k, d] for k, d in zip(keep, drop)]
        for i in range(n - 1, 0, -1):
            before, inside, cut = best[i]
            up = best[self.parent[i]]
            up[0] += max(before, inside)
            up[1] += max(inside, cut)
            up[2] += cut
        state = [0] * n
        state[0] = int(best[0][1] > best[0][0])
        for i in range(1, n):
            up = state[self.parent[i]]
            state[i] = up if up == 2 or best[i][up] >= best[i][up + 1] else up + 1
        return [s == 1 for s in state]

    def text(self, kept: list[bool]) -> str:
        """Text of the kept blocks, one line each, with single spaces."""
        joined = "".join(text if text == "\0" else unescape(text).replace("\0", " ") for block, text, _ in self.pieces if kept[block] or text == "\0")
        return "\n".join(line for part in joined.split("\0") if (line := " ".join(part.split())))


BLOCK_SET = set(BLOCKS)
TAG_FEATURES = {tag: tuple(int(tag in group) for group in TAG_GROUPS) for tag in BLOCKS}
NO_GROUP = (0,) * len(TAG_GROUPS)
FEATURES = len(TAG_GROUPS) + 14


def _layout(rng: random.Random, article: list[str], others: list[str]) -> str:
    """A made-up page for training: an article among menus, notices and comments.

    Blocks of the article carry the attribute ``data-keep``.
    """
    pick = rng.choice
    words = lambda n: " ".join((pick(others).split() or ["x"])[:n])
    links = lambda: "<ul>" + "".join(f'<li><a href="#">{escape(words(rng.randint(1, 3)))}</a></li>' for _ in range(rng.randint(2, 8))) + "</ul>"
    some = lambda: "".join(f"<p>{escape(pick(others))}</p>" for _ in range(rng.randint(1, 3)))

    def box(kind: str, tags: list[str], inner: str) -> str:
        tag = pick(tags)
        named = tag == "div" or rng.random() < 0.5
        return f'<{tag} {pick(["class", "id"])}="{kind}">{inner}</{tag}>' if named else f"<{tag}>{inner}</{tag}>"

    extras = [
        lambda: box(pick(["nav", "menu", "navbar", "breadcrumbs"]), ["nav", "div"], links()),
        lambda: box(pick(["header", "masthead", "banner"]), ["header", "div"], f"<h2>{escape(words(4))}</h2>" + pick(["", links()])),
        lambda: box(pick(["footer", "copyright"]), ["footer", "div"], f"&copy; {escape(words(12))}"),
        lambda: box(pick(["sidebar", "widget", "related"]), ["aside", "div"], f"<h3>{escape(words(3))}</h3>" + pick([links, some])()),
        lambda: box(pick(["notice", "cookie-notice", "alert", "consent"]), ["div"], pick([some(), escape(pick(others))])),
        lambda: box(pick(["ad", "ads", "advert", "sponsored", "promo"]), ["div"], pick([some(), escape(pick(others))])),
        lambda: f"<form><p>{escape(words(8))}</p><input name=q></form>",
        lambda: f'<{(t := pick(["section", "div"]))} {pick(["id", "class"])}="{pick(["comments", "comment-list", "replies"])}"><h3>{escape(words(2))}</h3>'
                + "".join(f'<{(u := pick(["div", "article", "li"]))} class="comment">{some()}</{u}>' for _ in range(rng.randint(1, 5))) + f"</{t}>"]
    inside = []
    for k, block in enumerate(article):
        tag = "h1" if k == 0 else "p" if rng.random() < 0.85 else pick(["h2", "blockquote", "li", "pre"])
        block = f"<{tag} data-keep>{escape(block)}</{tag}>"
        inside.append(f"<ul data-keep>{block}</ul>" if tag == "li" else block)
        if rng.random() < 0.08:
            inside.append(pick(extras[3:])())
    tag = pick(["article", "article", "main", "div", "section"])
    name = pick(["content", "post", "entry-content", "article-body", "story", "main"])
    body = f'<{tag}{f""" class="{name}" """ if tag in ("div", "section") or rng.random() < 0.3 else ""} data-keep>{"".join(inside)}</{tag}>'
    if rng.random() < 0.4:
        body = f'<div class="{pick(["wrapper", "container", "page", "row"])}">{body}{pick(extras)() if rng.random() < 0.5 else ""}</div>'
    return "".join(pick(extras)() for _ in range(rng.randint(0, 4))) + body + "".join(pick(extras)() for _ in range(rng.randint(0, 4)))


def training_blocks(htmls: list[str], layouts: int = LAYOUTS) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of made-up layouts, filled with the texts of real pages."""
    rng = random.Random(11)
    texts = [page.text([True] * len(page.tags)).split("\n") for page in map(Page, htmls)]
    lines = [line for text in texts for line in text if line] or ["text"]
    rows, labels = [], []
    for _ in range(layouts):
        article = [pick if rng.random() < 0.8 else " ".join(pick.split()[:rng.randint(1, 12)])
                   for pick in rng.choices(lines, k=rng.randint(1, 12))]
        others = [" ".join(line.split()[:rng.randint(3, 40)]) for line in rng.choices(lines, k=12)]
        html = _layout(rng, article, others)
        page = Page(html)
        marked = ["data-keep" in t.group(3) for t in _TOKEN.finditer(html) if t.group(2) and not t.group(1) and t.group(2) in BLOCK_SET]
        rows.append(page.features())
        labels += [False, *marked]
    return np.concatenate(rows), np.array(labels)


def train_blocks(spark: SparkSession, htmls: list[str]) -> list[tuple[np.ndarray, ...]]:
    """Boosted trees as arrays: feature, threshold, left, right and value of each node."""
    features, labels = training_blocks(htmls)
    rows = spark.createDataFrame([(row.tolist(), float(label)) for row, label in zip(features, labels)], "features array<double>, label double")
    rows = stored(rows.select(array_to_vector("features").alias("features"), "label"), "page-blocks")
    model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=3).fit(rows)
    return flat_trees(model)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds ``main_text``: the article of each page's ``html``, one line for each block.

    Character references are decoded, white space within a block becomes one space, and
    menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out.  A null or empty page has an empty text.  The trees learn
    from made-up layouts filled with texts of at most ``SAMPLE_PAGES`` pages; extraction
    works page by page, without a shuffle.
    """
    spark = pages.sparkSession
    # Pages are chosen by the hash of their text; only hashes are compared for that.
    keyed = pages.select("html", F.xxhash64("html").alias("key")).where("html is not null")
    last = keyed.select("key").orderBy("key").limit(SAMPLE_PAGES).agg(F.max("key")).first()[0]
    sample = keyed.where(F.col("key") <= last).limit(SAMPLE_PAGES).collect() if last is not None else []
    trees = spark.sparkContext.broadcast(train_blocks(spark, [r.html for r in sample]))

    def block(htmls: pa.Array) -> list[pa.Array]:
        found = [Page(h or "") for h in htmls.to_pylist()]
        features = [p.features() for p in found]
        chances = tree_chances(trees.value, np.concatenate(features)).clip(1e-4, 1 - 1e-4) if found else np.zeros(0)
        out, at = [], 0
        for page, rows in zip(found, features):
            out.append(page.text(page.article(chances[at:at + len(rows)])))
            at += len(rows)
        return [pa.array(out, pa.string())]

    return add_text_columns(pages, "main_text string", block, text="html")
