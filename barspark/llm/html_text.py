"""Extracting a page's main text with boosted trees over its DOM nodes.

Every block element is judged by its tag, the words of its class, id and role,
those of the elements around it, its depth, its siblings and how dense its
text and links are. A page keeps the set of nodes with the highest total score
in which nothing is kept under a node that is dropped, so an ancestor and its
descendants never contradict each other.

The trees learn from pages composed here out of the parts that web pages have,
with their roles known.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barspark.llm import boosting
from barspark.llm.shingles import batches_of_rows

# A quote only matters where it opens an attribute's value.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+)(?:>|\Z)
    |<[!?][^>]*>""", re.S | re.X)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names that tell a page's state or topic, as comments-open, has-sidebar or tag-cookies do, not what an element is.
_STATE = re.compile(r"(?<!\S)(?:(?:has|is|no|with|without|tag|category|type|status|format)[-_]\S+"
                    r"|\S+[-_](?:open|closed|enabled|disabled|allowed|visible|hidden|active|on|off))(?!\S)", re.I)

# Elements whose content is never text of the page.
_SILENT = frozenset("script style noscript template svg title select button textarea iframe object annotation annotation-xml".split())
# Those that hold raw text: without an end tag they go on to the end of the page.
_RAW = frozenset("script style noscript title textarea iframe".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset("""html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td
    th caption blockquote pre figure figcaption address nav header footer aside form fieldset details summary""".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_EDGES = frozenset("nav header footer aside form fieldset".split())
# Opening one of these closes an open element of the same group.
_CLOSES = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}

_CONTENT = frozenset("article content main post entry story text body prose".split())
_AROUND = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer header login menu nav navbar navigation newsletter notice notification pagination popup promo promoted
    recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe teaser
    toolbar widget contentinfo complementary""".split())


class _Node:
    __slots__ = ("tag", "parent", "depth", "content", "around", "pieces", "children", "chars", "linked", "marks")

    def __init__(self, tag: str, parent: _Node | None, names: str) -> None:
        self.tag, self.parent, self.depth = tag, parent, parent.depth + 1 if parent else 0
        words = {w.lower() for w in _WORDS.findall(_STATE.sub("", names))} if names else ()
        self.content, self.around = bool(_CONTENT.intersection(words)), bool(_AROUND.intersection(words))
        # Text comes with 1 if it is a link's, else 0.
        self.pieces: list[tuple[str, int] | _Node] = []
        self.children: list[_Node] = []
        self.chars = self.linked = self.marks = 0
        if parent:
            parent.children.append(self)
            parent.pieces.append(self)

    def measure(self) -> None:
        for piece, linked in self.pieces:
            n = len(piece) - piece.count(" ") if not piece.isspace() else 0
            self.chars += n
            self.linked += n * linked
            self.marks += piece.count(".") + piece.count(",")


def _parse(page: str) -> list[_Node]:
    """The page's block elements in page order, the root first."""
    at, top = 0, _Node("html", None, "")
    found, node, link = [top], top, 0
    endless: set[str] = set()

    def text(piece: str) -> None:
        if piece:
            piece = html.unescape(piece) if "&" in piece else piece
            node.pieces.append((piece, link))

    while token := _TOKEN.search(page, at):
        text(page[at : token.start()])
        at, tag = token.end(), (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            if tag == "a":
                link = 0
            elif tag in _BLOCKS:
                up = node
                while up and up.tag != tag:
                    up = up.parent
                if up and up.parent:
                    node = up.parent
        elif tag in _SILENT:
            if not token[3].endswith("/") and tag not in endless:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif tag in _RAW:
                    at = len(page)
                else:
                    endless.add(tag)
        elif tag == "option":
            # Its end tag is optional, and it holds text only.
            after = _TOKEN.search(page, at)
            at = after.start() if after else len(page)
        elif tag in _BLOCKS:
            if tag not in ("html", "body") or len(found) == 1:
                up, closes = node, _CLOSES.get(tag, "p").split()
                while up.tag in closes and up.parent:
                    up = up.parent
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[3])) if "=" in token[3] else ""
                node = _Node(tag, up, names)
                found.append(node)
        elif tag == "a":
            link = 1
        elif tag in _EMPTY:
            node.pieces.append((" ", 0))
    text(page[at:])
    return _with_loose_text(found)


def _with_loose_text(nodes: list[_Node]) -> list[_Node]:
    """The nodes, and as nodes of their own the runs of text between an element's blocks, to be judged apart from it."""
    out = []
    for n in nodes:
        out.append(n)
        if n.children:
            pieces, n.pieces, n.children, run = n.pieces, [], [], []
            for piece in [*pieces, None]:
                if isinstance(piece, tuple):
                    run.append(piece)
                    continue
                if not all(text.isspace() for text, _ in run):
                    out.append(_Node("loose", n, ""))
                    out[-1].pieces = run
                    out[-1].measure()
                run = []
                if piece:
                    n.pieces.append(piece)
                    n.children.append(piece)
        else:
            n.measure()
    return out


FEATURES = ("paragraph", "heading", "list", "container", "loose", "main_tag", "edge_tag", "own_content", "own_around",
            "in_content", "in_around", "in_edge", "nearest_name", "in_main", "has_title", "depth", "log_chars", "link_share", "density", "marks", "siblings", "place", "like_siblings")


def _features(nodes: list[_Node]) -> np.ndarray:
    total = {id(n): [n.chars, n.linked, 1, n.marks, n.tag == "h1"] for n in nodes}
    for n in reversed(nodes[1:]):
        for i, v in enumerate(total[id(n)]):
            total[id(n.parent)][i] += v
    rows, inherited, place = [], {}, {id(c): i for n in nodes for i, c in enumerate(n.children, 1)}
    for n in nodes:
        chars, linked, size, marks, titles = total[id(n)]
        up = inherited[id(n.parent)] if n.parent else (False, False, False, 0, False)
        main = n.tag in ("article", "main")
        good, bad = n.content or main, n.around or n.tag in _EDGES
        inherited[id(n)] = (up[0] or good, up[1] or n.around, up[2] or n.tag in _EDGES,
                            good - bad if good or bad else up[3], up[4] or main)
        siblings = len(n.parent.children) if n.parent else 1
        rows.append((
            n.tag == "p", n.tag in _HEADINGS, n.tag in ("ul", "ol", "li", "dl", "dt", "dd"), n.tag in ("div", "section"),
            n.tag == "loose", main, n.tag in _EDGES, n.content, n.around, *up, titles > 0, n.depth, math.log1p(chars),
            linked / chars if chars else 0, math.log1p(chars / size), marks / chars if chars else 0, siblings,
            place.get(id(n), 1) / siblings, chars / (total[id(n.parent)][0] or 1) if n.parent else 1))
    return np.array(rows, dtype=np.float64)


def _keep(nodes: list[_Node], odds: np.ndarray) -> list[bool]:
    """The best choice of nodes that keeps none under a dropped one."""
    best = dict(zip(map(id, nodes), odds.tolist(), strict=True))
    for n in reversed(nodes[1:]):
        best[id(n.parent)] += max(0.0, best[id(n)])
    kept: dict[int, bool] = {}
    for n in nodes:
        kept[id(n)] = best[id(n)] > 0 and (n.parent is None or kept[id(n.parent)])
    return list(kept.values())


def _text(nodes: list[_Node], kept: list[bool]) -> str:
    """The kept nodes' own text in page order, a block for each run between block elements."""
    keep = {id(n) for n, k in zip(nodes, kept, strict=True) if k}
    blocks, run = [], []
    work: list[_Node | tuple[str, int] | None] = [nodes[0]]
    while work:
        piece = work.pop()
        if isinstance(piece, tuple):
            run.append(piece[0])
            continue
        blocks.append(" ".join("".join(run).split()))
        run = []
        if piece is not None and id(piece) in keep:
            work.append(None)
            work.extend(reversed(piece.pieces))
    return "\n\n".join(b for b in blocks if b)


def _example(rng: random.Random) -> str:
    """A page of the usual parts; text of the article holds the letter x, all other text does not."""
    def words(low: int, high: int, letter: str) -> str:
        n = rng.randint(low, high)
        return " ".join(letter * rng.randint(2, 9) + rng.choice(["", "", "", "", ",", "."]) for _ in range(n))

    def links(letter: str) -> str:
        return "<ul>" + "".join(f'<li><a href="/{i}">{words(1, 4, letter)}</a></li>' for i in range(rng.randint(2, 9))) + "</ul>"

    def around(kind: str) -> str:
        inner = rng.choice([links("o"), words(3, 40, "o"), f"<p>{words(3, 60, 'o')}</p>" * rng.randint(1, 5),
                            f"<h3>{words(1, 4, 'o')}</h3><p>{words(3, 60, 'o')}</p>",
                            f"<div><p>{words(3, 50, 'o')}</p></div>" * rng.randint(1, 6)])
        if kind in _EDGES:
            name = f"<h1>{words(1, 4, 'o')}</h1>" if kind == "header" and rng.random() < 0.5 else ""
            return f"<{kind}>{name}{inner if not name or rng.random() < 0.5 else ''}</{kind}>"
        tag = rng.choice(["div", "div", "section", "aside", "p"])
        return f'<{tag} {rng.choice(["class", "id"])}="{kind}{rng.choice(["", "-box", " wide"])}">{inner}</{tag}>'

    def block() -> str:
        return rng.choices([f"<p>{words(2, 120, 'x')}</p>", f"<h2>{words(1, 9, 'x')}</h2>", f"<p>{words(1, 8, 'x')}",
                            f"<ul><li>{words(1, 20, 'x')}</li><li>{words(1, 20, 'x')}</ul>",
                            f"<blockquote><p>{words(5, 40, 'x')}</p></blockquote>", f"<pre>{words(3, 30, 'x')}</pre>",
                            f"<table><tr><td>{words(1, 5, 'x')}<td>{words(1, 5, 'x')}</table>",
                            f'<p>{words(5, 40, "x")} <a href="#">{words(1, 6, "x")}</a></p>'], [12, 3, 2, 2, 1, 1, 1, 2])[0]

    def parts(n: int) -> str:
        kinds = [*sorted(_AROUND | _EDGES), "header", "header", "header"]
        return "".join(around(rng.choice(kinds)) for _ in range(rng.randint(0, n)))

    title = f"<h1>{words(2, 12, 'x')}</h1>" if rng.random() < 0.8 else ""
    if title and rng.random() < 0.4:
        byline = rng.choice(["", f"<p>{words(2, 8, 'x')}</p>", f"<div>{words(2, 8, 'x')}</div>", words(2, 8, "x")])
        start = rng.choice(["header", "header", 'div class="entry-header"', 'header class="post-header"'])
        title = f"<{start}>{title}{byline}</{start.split()[0]}>"
    body = [title, *(block() for _ in range(rng.randint(1, 14)))]
    if rng.random() < 0.5:
        body.insert(rng.randint(1, len(body)), parts(2))
    if rng.random() < 0.3:
        body.insert(rng.randint(1, len(body)), words(5, 60, "x"))
    inner = "".join(body)
    opened = rng.choice(["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="main-content">',
                         '<div class="post-body">', '<div class="entry">', "<div>", '<section class="story">',
                         f'<article class="post {rng.choice(sorted(_AROUND))}">'])
    # Loose text outside the article: a link that skips the menu, a line of credits.
    skip = rng.choice(["", f'<a href="#main">{words(2, 4, "o")}</a>', words(2, 9, "o")])
    page = f"<body>{skip}{parts(4)}{opened}{inner}{''.join(f'</{t}>' for t in reversed(re.findall('<([a-z]+)', opened)))}{parts(4)}"
    return page if rng.random() < 0.7 else page.replace("<body>", '<body><div class="wrap">') + "</div></body>"


def train(pages: int = 800, seed: int = 5) -> boosting.BoostedTrees:
    """Fit the trees to composed pages: a node belongs if most of its text is the article's."""
    rng, x, y = random.Random(seed), [], []
    for _ in range(pages):
        nodes = _parse(_example(rng))
        own = {id(n): np.array([sum(p[0].count(c) for p in n.pieces if isinstance(p, tuple)) for c in "xo"]) for n in nodes}
        for n in reversed(nodes[1:]):
            own[id(n.parent)] = own[id(n.parent)] + own[id(n)]
        x.append(_features(nodes))
        # A container of both is kept for the article in it; its other parts are dropped by themselves.
        y += [own[id(n)][0] > 0 for n in nodes]
    return boosting.fit(np.concatenate(x), np.array(y, dtype=float), rounds=40, depth=4)


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url and text: the article's blocks in page order, joined by an
    empty line, with character references decoded and white space inside a block
    made one space. Null, empty and text-free pages give an empty text. Broken
    markup is read as far as it goes. Equal rows get equal results; an empty
    table gives no rows.
    """
    trees = train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of_rows(batches, 100):
            parsed = [_parse(page or "") for page in batch.column("html").to_pylist()]
            odds = trees.log_odds(np.concatenate([_features(nodes) for nodes in parsed]))
            odds = np.split(odds, np.cumsum([len(nodes) for nodes in parsed])[:-1])
            texts = [_text(nodes, _keep(nodes, o)) for nodes, o in zip(parsed, odds, strict=True)]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array(texts, pa.string())})

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
