"""Main text of web pages by a linear-chain conditional random field over DOM leaf blocks.

A page is cut into blocks of text. Each block is described by the tags and class names around it and by its
text, and the likeliest sequence of "main text" and "other" is found by Viterbi decoding. The field is trained
on labelled pages, which :func:`labelled_page` lays out in the ways of common site templates.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from allplay.llm.hashing import text_slices
from allplay.llm.storage import read_table

TRAINING_PAGES = 300
EPOCHS = 12
#: Tags that stay inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is never page text: bare characters up to the end tag (or the page's end), and elements
#: that hide what is in them once they are closed. An element that is never closed hides nothing.
BARE = "script style title textarea iframe".split()
HIDING = frozenset("template select svg object canvas audio video".split())
#: Parts of a drawing that may hold page elements, and tags that end a drawing anywhere else.
_IN_DRAWING = frozenset("foreignobject desc title".split())
_ENDS_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small "
    "span strong strike sub sup table tt u ul var".split())
_COMMENT = r"<!--.*?(?:-->|\Z)"
_BARE = r"|<(?P<bare>" + "|".join(BARE) + r")(?=[\s/>])[^>]*(?:/>|>.*?(?:</(?P=bare)\s*>|\Z))"
_TAG = r"|<(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z][^>]*>|<[!?][^>]*>"
_TOKENS = re.compile(_COMMENT + _BARE + _TAG, re.S | re.I)
_DRAWING_TOKENS = re.compile(_COMMENT + _TAG, re.S | re.I)
_NOSCRIPT_END = re.compile(r"</noscript\s*>", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PARTS = re.compile(r"[a-z]+")
#: Open elements that a new one of the same kind closes.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Block:
    text: str
    path: tuple[tuple[str, ...], ...]
    linked: bool


def leaf_blocks(html: str) -> list[Block]:
    """Blocks of text between block-level tags, in page order, each with the elements around it."""
    blocks, path, run, in_link, linked, at = [], [], [], False, 0, 0
    hiding, noscript_ends = [], True  # open elements that hide their content, each with the state before it

    def flush():
        nonlocal linked, run
        text = " ".join(unescape("".join(run)).split())
        if text:
            blocks.append(Block(text, tuple(path), linked * 2 > len(text)))
        run = []
        linked = 0

    def add(part):
        nonlocal linked
        run.append(part)
        linked += len(part) * in_link

    def hide(i):
        """Forget all that came since the hiding element ``i`` was opened."""
        nonlocal run, linked, in_link
        _, n_blocks, path[:], run, n_run, linked, in_link = hiding[i]
        del blocks[n_blocks:], run[n_run:], hiding[i:]

    while m := (_DRAWING_TOKENS if hiding and hiding[-1][0] == "svg" else _TOKENS).search(html, at):
        if m.start() > at:
            add(html[at : m.start()])
        at = m.end()
        closing, tag, attributes = m["closing"], (m["tag"] or "").lower(), m["attributes"]
        if not tag:
            continue
        if tag == "noscript":
            if not closing and not attributes.endswith("/") and noscript_ends:
                end = _NOSCRIPT_END.search(html, at)
                noscript_ends = end is not None
                at = end.end() if end else at
            continue
        drawn = bool(hiding) and hiding[-1][0] == "svg"
        if tag in HIDING or tag in _IN_DRAWING and (drawn or closing):
            if not closing:
                if not attributes.endswith("/"):
                    hiding.append((tag, len(blocks), tuple(path), run, len(run), linked, in_link))
            elif (i := next((i for i in range(len(hiding) - 1, -1, -1) if hiding[i][0] == tag), None)) is not None:
                hide(i)
            continue
        if drawn and (tag == "p" or any(e[0] == tag for e in hiding[-1][2]) if closing else tag in _ENDS_DRAWING):
            while hiding and hiding[-1][0] == "svg":
                hide(-1)
        if tag in INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                run.append(" ")
            continue
        flush()
        if closing:
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] == tag:
                    del path[i:]
                    break
        elif tag not in VOID:
            if path and path[-1][0] == "p":
                path.pop()
            if path and path[-1][0] in _ENDS.get(tag, ()):
                path.pop()
            names = [x for found in _NAMES.findall(attributes) for x in _PARTS.findall("".join(found).lower())] if attributes else []
            path.append((tag, *names))
    add(html[at:])
    flush()
    return blocks


@lru_cache(maxsize=50_000)
def _path_features(path: tuple[tuple[str, ...], ...]) -> tuple[str, ...]:
    inner = [e for e in path if e[0] not in ("html", "body")]
    around = {f"in:{e[0]}" for e in inner} | {f"named:{x}" for e in inner for x in e[1:]}
    return ("any", f"own:{inner[-1][0] if inner else '-'}", *sorted(around))


def block_features(block: Block) -> tuple[str, ...]:
    words = block.text.count(" ") + 1
    return *_path_features(block.path), f"words:{min(words.bit_length(), 6)}", f"linked:{block.linked}"


@dataclass
class ChainField:
    """Weights of features for the two labels (0 other, 1 main text) and of steps from label to label."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def scores(self, blocks: list[tuple[str, ...]]) -> np.ndarray:
        none = np.zeros(2)
        return np.array([sum((self.weights.get(f, none) for f in features), none) for features in blocks]).reshape(-1, 2)

    def decode(self, blocks: list[tuple[str, ...]]) -> list[int]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        if not blocks:
            return []
        (a, b), (c, d) = self.steps.tolist()
        rows, back = self.scores(blocks).tolist(), []
        x, y = rows[0]
        for p, q in rows[1:]:
            back.append((int(y + c > x + a), int(y + d > x + b)))
            x, y = max(x + a, y + c) + p, max(x + b, y + d) + q
        labels = [int(y > x)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]

    def learn(self, blocks: list[tuple[str, ...]], labels: list[int], rate: float) -> None:
        """One gradient step on the likelihood of a labelled page (forward-backward)."""
        scores, n = self.scores(blocks), len(labels)
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = scores[0]
        for i in range(1, n):
            ahead[i] = scores[i] + np.logaddexp(*(ahead[i - 1][:, None] + self.steps))
            behind[-i - 1] = np.logaddexp(*(self.steps + scores[-i] + behind[-i]).T)
        total = np.logaddexp(*ahead[-1])
        wrong = np.eye(2)[labels] - np.exp(ahead + behind - total)
        for features, miss in zip(blocks, wrong, strict=True):
            for f in features:
                self.weights[f] = self.weights.get(f, np.zeros(2)) * (1 - 1e-4) + rate * miss
        for i in range(1, n):
            pair = ahead[i - 1][:, None] + self.steps + scores[i] + behind[i]
            self.steps = self.steps - rate * np.exp(pair - total)
            self.steps[labels[i - 1], labels[i]] += rate


#: Elements that site templates put around each part of a page: the parts that are not main text, and the article.
OTHER_PARTS = {
    "header": ["header", "div class=header", "div id=masthead", "div class='site-header top'", "div id=banner"],
    "menu": ["nav", "div class=menu", "div id=navigation", "ul class=nav", "div class=breadcrumbs", "div role=navigation"],
    "notice": ["div class=cookie-notice", "div id=consent", "div class=notice", "div class='alert banner'", "div class=newsletter"],
    "advert": ["div class=ad", "div class=advert", "aside class=promo", "div class=sponsored", "div id=ads", "div class='banner advertisement'"],
    "sidebar": ["aside", "div class=sidebar", "div id=sidebar", "div class=widget", "div class=related"],
    "form": ["form", "form class=search", "div class=subscribe", "fieldset"],
    "comments": ["section id=comments", "div class=comments", "ol class=comment-list", "div id=disqus", "div class='user comment'"],
    "footer": ["footer", "div class=footer", "div id=footer", "div class='site-footer bottom'", "div class=copyright"],
}
ARTICLE_PARTS = ["article", "main", "div class=content", "div class='post-body'", "div id=main", "section class=article", "div class=entry", "div", "td", "div role=main"]


def labelled_page(rng: np.random.Generator) -> list[tuple[Block, int]]:
    """The blocks of an invented page and whether each is main text."""

    def element(told: str, inside: str) -> str:
        return f"<{told}>{inside}</{told.split()[0]}>"

    def words(least: int, most: int, mark: int) -> str:
        return " ".join(["main" if mark else "other"] + ["word"] * (int(np.exp(rng.uniform(np.log(least), np.log(most)))) - 1))

    def other(kind: str) -> str:
        told = str(rng.choice(OTHER_PARTS[kind]))
        if kind == "menu" or rng.random() < 0.2:
            items = "".join(f"<li><a href=x>{words(1, 4, 0)}</a></li>" for _ in range(rng.integers(1, 8)))
            return element(told, items if told.startswith("ul") else f"<ul>{items}</ul>")
        many = rng.integers(1, 4)
        return element(told, "".join(str(rng.choice(["<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>"])).format(words(1, 80, 0)) for _ in range(many)) if rng.random() < 0.6 else words(1, 60, 0))

    body = [f"<h1>{words(1, 14, 1)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.integers(1, 14)):
        tag = str(rng.choice(["p", "p", "p", "p", "p", "h2", "h3", "blockquote", "pre", "li", "td", "div"]))
        inside = element(tag, words(1, 200, 1))
        body.append(f"<ul>{inside}</ul>" if tag == "li" else f"<table><tr>{inside}</tr></table>" if tag == "td" else inside)
        if rng.random() < 0.06:
            body.append(other(str(rng.choice(["advert", "form", "notice"]))))
    if rng.random() < 0.1:
        body.append(other("comments"))
    before = [other(k) for k in ("header", "menu", "notice", "advert", "sidebar") if rng.random() < 0.5]
    after = [other(k) for k in ("comments", "sidebar", "form", "advert", "footer") if rng.random() < 0.5]
    page = "".join([*before, element(str(rng.choice(ARTICLE_PARTS)), "".join(body)), *after])
    return [(b, int(b.text.startswith("main"))) for b in leaf_blocks(f"<html><body>{page}</body></html>")]


@lru_cache(maxsize=1)
def trained_field(pages: int = TRAINING_PAGES, epochs: int = EPOCHS, seed: int = 3) -> ChainField:
    rng, model = np.random.default_rng(seed), ChainField()
    sample = [page for _ in range(pages) if (page := labelled_page(rng))]
    rows = [([block_features(b) for b, _ in page], [y for _, y in page]) for page in sample]
    for epoch in range(epochs):
        for i in rng.permutation(len(rows)):
            model.learn(*rows[i], rate=0.2 / (1 + epoch / 3))
    return model


def main_text(html: str, model: ChainField) -> str:
    blocks = leaf_blocks(html)
    return "\n".join(b.text for b, keep in zip(blocks, model.decode([block_features(b) for b in blocks]), strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each whole page: page_id, url, text, n_chars (code points).

    ``pages`` has page_id, url and html. Blocks keep their order and are joined by a line end, white space within
    a block becomes one space, and character references are decoded. Null and empty pages, and pages without
    main text, give an empty text. Markup that is never closed is read as browsers do, up to the page's end.
    """
    model = pages.sparkSession.sparkContext.broadcast(trained_field())

    def extract(batches):
        for rows, part in text_slices(batches, "html"):
            texts = [main_text(h.decode(), model.value) for h in part]
            yield pa.RecordBatch.from_arrays(
                [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
