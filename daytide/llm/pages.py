"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is content or not.  What a node looks
like (tag, class and id words, text, links) speaks for one or the other, and so does
its parent's state.  Messages passed from the leaves to the root and back give the
exact chance of each node to be content.  The weights follow the gradient of the
likelihood over labelled pages: pages that mark their article themselves, and a few
patterns of common furniture.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most pages of the table that the model learns from.
EXAMPLES = 400
TABLE, STEPS, RATE = 1 << 12, 120, 0.3
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")
#: Elements whose content is not markup, and those of them that are shown.
RAW, SHOWN = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}, {"xmp"}
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag closes when it is still open above it, up to the given borders.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
MAIN, FURNITURE = {"article", "main"}, {"nav", "aside", "footer", "form", "button", "select"}


@dataclass
class Tree:
    """Block elements in page order, parents first, and the text blocks they hold."""

    parent: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    marks: list[list[str]] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)


def parse(page: str) -> Tree:
    """The tree of a page, whatever its tags lack."""
    tree = Tree([-1], ["html"], [[]], [], [0])
    open_blocks, open_links, text = [0], 0, []

    def end_block() -> None:
        joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if joined:
            tree.blocks.append((open_blocks[-1], joined))
        text.clear()

    def close(tags: set[str], borders: set[str]) -> None:
        for i in range(len(open_blocks) - 1, 0, -1):
            if tree.tag[open_blocks[i]] in tags:
                end_block()
                del open_blocks[i:]
                return
            if tree.tag[open_blocks[i]] in borders:
                return

    place = 0
    while match := _TOKEN.match(page, place):
        place = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            if match[0][:2] not in ("<!", "<?"):
                text.append(match[0])
                if open_links:
                    tree.linked[open_blocks[-1]] += len(match[0])
        elif tag == "a":
            open_links = 0 if match[1] else 1
        elif tag in INLINE:
            if tag == "br":
                text.append(" ")
        elif match[1]:
            close({tag}, set())
        else:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, place) if tag in RAW else None
            if tag in RAW:
                if tag in SHOWN:
                    text.append(html.escape(page[place : end.start() if end else len(page)]))
                place = end.end() if end else len(page)
                continue
            close(*CLOSES.get(tag, ({"p"}, {"td", "th", "button"})))
            end_block()
            if tag in EMPTY:
                continue
            marks = [w.lower() for m in _ATTRIBUTE.finditer(match[3]) for w in re.findall(r"[A-Za-z]+", m[2] or m[3] or m[4] or "")]
            for column, value in ((tree.parent, open_blocks[-1]), (tree.tag, tag), (tree.marks, marks), (tree.linked, 0)):
                column.append(value)
            open_blocks.append(len(tree.tag) - 1)
            if not match[3].endswith("/") or tag not in ("svg", "path"):
                continue
            open_blocks.pop()
    end_block()
    return tree


@dataclass
class Forest:
    """The trees of many pages as arrays; parents stand before their children."""

    parent: np.ndarray
    depth: np.ndarray
    features: np.ndarray
    owner: np.ndarray


def _hash(feature: str) -> int:
    return zlib.crc32(feature.encode()) % TABLE


def plant(trees: list[Tree]) -> Forest:
    parent, depth, features, owner = [], [], [], []
    for tree in trees:
        first, size = len(parent), [0] * len(tree.tag)
        for node, text in tree.blocks:
            size[node] += len(text)
        for i, (above, tag, marks) in enumerate(zip(tree.parent, tree.tag, tree.marks, strict=True)):
            parent.append(above + first if i else -1)
            depth.append(depth[above + first] + 1 if i else 0)
            links = "linked" if size[i] and 2 * tree.linked[i] > size[i] else "plain"
            # Marks count several times: they tell more than a tag that serves for anything.
            own = [f"tag {tag}", f"text {links if size[i] else 'none'}", "any", *(f"mark {m}" for m in marks for _ in range(2))]
            features += [_hash(f) for f in own]
            owner += [len(parent) - 1] * len(own)
    return Forest(*(np.array(x, np.int64) for x in (parent, depth, features, owner)))


def content_chances(forest: Forest, weights: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each node to be content, and of each pair of its parent's state and its own.

    ``edges[p, c]`` is the weight of a child in state ``c`` under a parent in state ``p``.
    """
    n = len(forest.parent)
    up = np.zeros((n, 2))
    up[:, 1] = np.bincount(forest.owner, weights=weights[forest.features], minlength=n)
    message, levels = np.zeros((n, 2)), [np.flatnonzero(forest.depth == d) for d in range(int(forest.depth.max(initial=0)) + 1)]
    for nodes in reversed(levels[1:]):
        both = up[nodes][:, None, :] + edges
        message[nodes] = np.logaddexp(both[..., 0], both[..., 1])
        for state in (0, 1):
            np.add.at(up[:, state], forest.parent[nodes], message[nodes, state])
    full, pairs = up.copy(), np.zeros((n, 2, 2))
    for nodes in levels[1:]:
        above = full[forest.parent[nodes]] - message[nodes]
        both = above[:, :, None] + edges + up[nodes][:, None, :]
        full[nodes] = np.logaddexp(both[:, 0], both[:, 1])
        both = np.exp(both - both.max(axis=(1, 2), keepdims=True))
        pairs[nodes] = both / both.sum(axis=(1, 2), keepdims=True)
    return 1 / (1 + np.exp(np.clip(full[:, 0] - full[:, 1], -500, 500))), pairs


#: Class words of what surrounds an article, and of the article itself, as pages commonly name them.
AROUND = """ad ads advert advertisement banner sponsored promo cookie consent notice alert popup modal newsletter subscribe signup login search menu
nav navigation navbar breadcrumb breadcrumbs header masthead footer copyright sidebar widget related recommended social share sharing comment comments
reply respond disqus form pagination tags toolbar""".split()
ARTICLE = "article content main post entry story body text".split()


def patterns() -> list[str]:
    """Made-up pages that show where furniture stands; ``<article>`` or ``<main>`` marks the main text."""
    words = "some words of an article that go on for a while and say something at last"
    pages = []
    for i, name in enumerate(AROUND):
        own, other, tag = ARTICLE[i % len(ARTICLE)] if i % 3 else "", AROUND[(i * 7 + 3) % len(AROUND)], ("article", "main")[i % 2]
        box = f'<div class="{name}"><p>{words}</p><p>{words[:20]}</p></div>'
        pages.append(
            f'<body><header><p>{words[:30]}</p></header><div id="{other}"><ul><li><a href="/">{words[:9]}</a></li></ul></div>'
            f'<div><{tag} class="{own}"><h1>{words[:25]}</h1><p>{words * 2}</p>{box}<section><h2>{words[:9]}</h2><p>{words}</p>'
            f"<ul><li>{words[:30]}</li></ul><blockquote>{words}</blockquote></section></{tag}></div>"
            f'{box}<aside><p>{words}</p></aside><form><label>{words[:9]}</label><p>{words[:30]}</p></form><footer><p>{words[:40]}</p></footer></body>'
        )
    return pages


def _labels(tree: Tree) -> np.ndarray | None:
    """1 for nodes inside the part that the page marks as its article, but for furniture in there."""
    if not MAIN.intersection(tree.tag):
        return None
    state: list[int] = []
    for above, tag, marks in zip(tree.parent, tree.tag, tree.marks, strict=True):
        inside = tag in MAIN or (above >= 0 and state[above] == 1)
        state.append(int(inside and tag not in FURNITURE and not set(marks).intersection(AROUND)))
    return np.array(state)


def train(pages: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and of parent-child pairs."""
    labelled = [(tree, truth) for tree in map(parse, [*patterns(), *(p or "" for p in pages)]) if (truth := _labels(tree)) is not None]
    forest, truth = plant([tree for tree, _ in labelled]), np.concatenate([t for _, t in labelled])
    # Articles are also learned without their tag, for pages that don't use it.
    bare = forest.features.copy()
    bare[np.isin(bare, [_hash(f"tag {t}") for t in MAIN])] = _hash("tag div")
    weights, edges, squares = np.zeros(TABLE), np.zeros((2, 2)), np.full(TABLE, 1e-6)
    inner = np.flatnonzero(forest.parent >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[forest.parent[inner]], truth[inner]), 1 / max(len(inner), 1))
    for step in range(STEPS):
        features = bare if step % 2 else forest.features
        chance, pairs = content_chances(Forest(forest.parent, forest.depth, features, forest.owner), weights, edges)
        slope = np.bincount(features, weights=(truth - chance)[forest.owner], minlength=TABLE)
        squares += slope**2
        weights += RATE * slope / np.sqrt(squares)
        edges += 4 * RATE * (seen - pairs[inner].mean(axis=0))
    return weights, edges


def main_text(trees: list[Tree], weights: np.ndarray, edges: np.ndarray) -> list[str]:
    """The text blocks of content nodes in page order, an empty line between."""
    chance, _ = content_chances(plant(trees), weights, edges)
    out, first = [], 0
    for tree in trees:
        out.append("\n\n".join(text for node, text in tree.blocks if chance[first + node] >= 0.5))
        first += len(tree.tag)
    return out


def _extract(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                rows = batch.slice(first, 200)
                texts = main_text([parse(p or "") for p in rows.column("html").to_pylist()], *shared.value)
                yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts)], ["page_id", "url", "text"])

    return run


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A page without main text, a null one too, has an empty text.  White space
    inside a block is one space; blocks are joined by an empty line.  At most
    `EXAMPLES` different pages, by hash, are learned from.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    known = rows.filter("html is not null").select("html", F.xxhash64("html").alias("key"))
    keys = known.select("key").distinct().orderBy("key").limit(EXAMPLES)
    sample = known.join(F.broadcast(keys), "key").distinct().orderBy("key").toArrow()["html"].to_pylist()
    model = pages.sparkSession.sparkContext.broadcast(train(sample))
    return rows.mapInArrow(_extract(model), "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
