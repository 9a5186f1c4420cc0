"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text at its block elements.  A classifier gives
each block a cost for either label, which becomes the capacity of its edge to a
terminal.  Elements, class names and ids that name their purpose are hints for it.
Names that containers of articles have too are weak hints, which fade with each level
below their element.  If no text is left, the container with the most text of its own is taken for the article.  Blocks that follow each other or share a container are joined by
edges that are stronger the closer they are in the element tree.  The minimum
cut, found as a maximum flow, separates the article from the rest.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.llm.training import logistic

# Pages that the classifier is trained on, at most.
TRAINING_PAGES = 1000
# Capacity of the edge between two neighbours in one container; it halves with every level between them.
SMOOTHNESS = 1.0
# Words of an article that nothing in the markup names, at least.
LEAST_UNNAMED = 25

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*>""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements whose text is never part of the page's text.
_UNSEEN = frozenset("script style title noscript template svg iframe textarea select button annotation annotation-xml".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var br img wbr input math semantics mi mn mo ms mtext mrow mfrac msqrt mroot msup msub msubsup mover munder munderover "
    "annotation annotation-xml".split()
)
_OUTSIDE_TAGS = frozenset("nav footer aside form header menu dialog".split())
# Words in class names, ids and roles that mark the parts around an article, and the article.
_OUTSIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright disqus footer gdpr login masthead modal nav navbar navigation newsletter notice "
    "notification pagination pager popup promotion recommended related replies reply respond share sharing sidebar signup "
    "sponsor sponsored subscribe toolbar".split()
)
# Words that such parts have in common with containers of articles.
_PERHAPS_OUTSIDE = frozenset("form header menu promo search social widget".split())
_INSIDE = frozenset("article content entry main post story".split())


@dataclass
class Block:
    """Text of one block with its place in the page."""

    text: str
    linked: int
    tag: str
    path: tuple[int, ...]
    hint: float


def _hint(tag: str, attributes: str, inherited: float, named: bool) -> float:
    """1 inside an article, -1 in a part around it, 0 if the markup doesn't tell, and less than 0 where it may be such a part.

    Names count only if ``named``.
    """
    names: set[str] = set()
    if attributes and named:
        names = {w.lower() for m in _NAMES.finditer(attributes) for w in _WORDS.findall(m[1] or m[2] or m[3] or "")}
    if -1 < inherited < 0 and tag not in _INLINE:
        inherited /= 2
    if names & _OUTSIDE and not (tag in ("body", "html", "main") or names & _INSIDE and tag == "article"):
        return -1
    if tag in ("article", "main"):
        return 1
    if tag in _OUTSIDE_TAGS and not (tag == "header" and inherited == 1):
        return -1
    if names & _INSIDE:
        return 1 if -1 < inherited <= 0 else inherited
    return -0.5 if names & _PERHAPS_OUTSIDE and inherited > -0.5 and tag not in ("body", "html") else inherited


def page_blocks(html: str, named: bool = True, article: int | None = None) -> list[Block]:
    """The blocks of a page in page order, with character references decoded and white space made single spaces.

    Without ``named``, class names, ids and roles give no hints.  The element with the number ``article`` counts as one.
    """
    blocks: list[Block] = []
    # Open elements: tag, number, hint, and whether it is a link.
    opened: list[tuple[str, int, float]] = [("", 0, 0)]
    parts: list[str] = []
    linked, links, at, count = 0, 0, 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            frames = [e for e in opened if e[0] not in _INLINE]
            blocks.append(Block(text, min(linked, len(text)), frames[-1][0], tuple(e[1] for e in frames), opened[-1][2]))
        parts.clear()
        linked = 0

    while match := _TAG.search(html, at):
        text, at = html[at : match.start()], match.end()
        if text:
            parts.append(text)
            linked += len(text) * (links > 0)
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag not in _INLINE:
            close()
        if match[1]:
            if any(e[0] == tag for e in opened):
                while True:
                    last = opened.pop()[0]
                    links -= last == "a"
                    if last == tag:
                        break
        elif tag in _UNSEEN:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag in _EMPTY:
            parts.append(" ")
        else:
            if tag not in _INLINE:
                # A new block ends an open paragraph; a new item ends the item before it.
                ends = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}.get(tag, "p")
                frames = [i for i, e in enumerate(opened) if e[0] not in _INLINE]
                if opened[frames[-1]][0] in (ends, "p", tag if tag in ("li", "dt", "dd") else "p"):
                    links -= sum(e[0] == "a" for e in opened[frames[-1] :])
                    del opened[frames[-1] :]
            count += 1
            opened.append((tag, count, 1 if count == article else _hint(tag, match[3], opened[-1][2], named)))
            links += tag == "a"
    parts.append(html[at:])
    close()
    return blocks


def block_features(pages: list[list[Block]]) -> np.ndarray:
    """One row per block of all pages: a constant, two hints of the markup, then what its text and place tell."""
    rows = []
    for blocks in pages:
        for i, b in enumerate(blocks):
            words = b.text.count(" ") + 1
            rows.append((
                1.0, b.hint == 1, max(0.0, -b.hint), np.log1p(words), b.linked / len(b.text), b.text[-1] in ".!?…。\"”»)", b.tag in ("li", "td", "th"),
                b.tag in ("h1", "h2", "h3"), b.text[0] == "©", i == 0, i == len(blocks) - 1,
            ))
    return np.array(rows, float).reshape(-1, 11)


#: Log odds by feature where no page of the sample tells its parts apart.
_UNTRAINED = np.array([-2.0, 4.0, -4.0, 1.0, -3.0, 0.5, -1.0, 0.5, -4.0, 0.0, -0.5])


def train_blocks(pages: list[str]) -> np.ndarray:
    """Weights of the block classifier, learned from pages whose markup names the article and the parts around it.

    Every such block counts twice, once with its hints hidden, so that blocks
    without hints are judged by their text and place.  Blocks with weak hints don't count.
    """
    blocks = [page_blocks(html) for html in pages]
    rows = block_features(blocks)
    told = (rows[:, 1] == 1) | (rows[:, 2] == 1)
    rows, labels = rows[told], rows[told, 1]
    if len(set(labels)) < 2:
        return _UNTRAINED
    hidden = rows.copy()
    hidden[:, 1:3] = 0
    return logistic(np.concatenate([rows, hidden]), np.concatenate([labels, labels]), penalty=1.0)


def _edges(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Pairs of blocks to hold together: neighbours on the page, and the next in the same container."""
    edges, last = [], {}
    for i, b in enumerate(blocks):
        before = {i - 1, last.get(b.path[:-1], i - 1)} - {-1}
        for j in before:
            other = blocks[j].path
            common = next((k for k, (x, y) in enumerate(zip(b.path, other, strict=False)) if x != y), min(len(b.path), len(other)))
            edges.append((j, i, SMOOTHNESS * 0.5 ** max(0, max(len(b.path), len(other)) - common - 1)))
        last[b.path[:-1]] = i
    return edges


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for each node on the side of the source.

    A positive number is the capacity from the source to the node, a negative
    one that from the node to the sink; edges have one capacity both ways.
    """
    rest = list(odds)
    near: list[dict[int, float]] = [{} for _ in rest]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    inside = [False] * len(rest)
    for start in range(len(rest)):
        while rest[start] > 1e-12 and not inside[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, capacity in near[node].items():
                    if capacity > 1e-12 and other not in came and not inside[other]:
                        came[other] = node
                        if rest[other] < -1e-12:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                # Nothing reached from here can reach the sink any more.
                for node in came:
                    inside[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path[:-1], strict=True))
            flow = min(rest[start], -rest[end], *(near[a][b] for a, b in steps))
            rest[start] -= flow
            rest[end] += flow
            for a, b in steps:
                near[a][b] -= flow
                near[b][a] += flow
    return inside


def _kept(pages: list[list[Block]], weights: np.ndarray) -> list[list[str]]:
    """The texts of the blocks of each page that the cut leaves with the article."""
    odds = iter((block_features(pages) @ weights).tolist())
    sides = [minimum_cut([next(odds) for _ in page], _edges(page)) for page in pages]
    return [[b.text for b, keep in zip(page, side, strict=True) if keep] for page, side in zip(pages, sides, strict=True)]


def _fullest_container(html: str) -> int | None:
    """The element that directly holds the most text in blocks, or None if no one holds enough for an article.

    Links and elements for other parts of a page don't count, whatever their names.
    """
    words: dict[int, list[int]] = {}
    for block in page_blocks(html, named=False):
        if block.hint >= 0 and len(block.path) > 1 and 2 * block.linked < len(block.text):
            words.setdefault(block.path[-2], []).append(len(block.text.split()))
    number, counts = max(words.items(), key=lambda item: sum(item[1]), default=(None, []))
    return number if len(counts) > 1 and sum(counts) >= LEAST_UNNAMED else None


def main_texts(pages: list[str], weights: np.ndarray) -> list[str]:
    """The main text of each page, its blocks joined by an empty line."""
    kept = _kept([page_blocks(html) for html in pages], weights)
    for i, html in enumerate(pages):
        if html and not kept[i] and (article := _fullest_container(html)):
            kept[i], = _kept([page_blocks(html, article=article)], weights)
    return ["\n\n".join(texts) for texts in kept]


def main_text(html: Column, weights: np.ndarray) -> Column:
    """Main text of an HTML column; null and pages without an article give an empty text."""

    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in columns:
            texts: list[str] = []
            for start in range(0, len(pages), 200):
                texts += main_texts([p or "" for p in pages.slice(start, 200).to_pylist()], weights)
            yield pa.array(texts, pa.string())

    return F.arrow_udf(extract, "string")(html)


def extracted_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every whole page; one row per input row.

    Returns the id and URL columns, ``text`` and ``n_chars``, its code points.
    The classifier is trained on a bounded sample of the pages, chosen by a
    hash.  Other columns are ignored.
    """
    html = F.col(html_col)
    # The hashes are chosen first, so that only the sample's pages travel, each once.
    marked = pages.where(html.isNotNull()).select(F.xxhash64(html).alias("mark"), html.alias("html"))
    marks = [r.mark for r in marked.select("mark").distinct().orderBy("mark").limit(TRAINING_PAGES).collect()]
    sample = marked.where(F.col("mark") <= (marks[-1] if marks else 0)).groupBy("mark").agg(F.min("html").alias("html"))
    weights = train_blocks([r.html for r in sample.orderBy("mark").collect()])
    found = pages.select(F.col(id_col), F.col(url_col), main_text(html, weights).alias("found"))
    return found.select(id_col, url_col, F.col("found").alias("text"), F.length("found").cast("long").alias("n_chars"))
