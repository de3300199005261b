"""Main text of web pages by maximum-scoring subsequence.

A page is a sequence of words and tags. Words score positive where they stand
in the kind of place that holds content, tags score negative, and one linear
scan finds the stretch with the greatest sum: the article. The scores come from
pages whose markup names the main content itself (``article`` or ``main``), by
how often words and tags of each kind lie inside it.

Menus, page headers and footers, sidebars, notices, adverts, forms and reader
comments are left out of the text also where they stand inside the article (but
not what looks like one of them and wraps the page's content), and
an ``article`` or ``main`` element around the found stretch is taken whole, as
are headings right before it.

Rows: null and empty pages give an empty text, and so do pages with no word that
scores positive. Unclosed and stray tags, cut-off pages and pages without any
markup are read as far as they go.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duescope.llm.common import bounded_sample, map_batches

#: A comment or declaration, an element whose content is no markup, a tag, or text.
PIECES = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|<(title|textarea|iframe|template|noscript)(?=[\s/>])(?:(?!<\2[\s/>]).)*?</\2\s*>"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>"""
    r"""|<(/?)([a-z][^\s/>]*)([^<>]*)\Z"""
    r"""|([^<]+|<)""", re.I | re.S)
CONTAINERS = frozenset("address article aside body center details dialog div fieldset figure footer form header html "
                       "main menu nav ol section table ul".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover "
                   "mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext "
                   "mtr munder munderover none semantics".split())
#: Elements whose content is not the page's text.
SKIPPED = frozenset("button iframe noscript object select svg template textarea title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Tags that can't stand in an open ``SKIPPED`` element, so that one without an end ends there.
BLOCKS = CONTAINERS | HEADINGS | frozenset("blockquote dd dl dt figcaption hr li p pre tbody td tfoot th thead tr".split())
BOILERPLATE = frozenset("aside dialog fieldset footer form menu nav".split())
#: First or last parts of class names and ids of what is no content.
HINTS = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies copyright disqus footer gdpr login menu modal nav navbar navigation newsletter notice "
                  "notification pagination popup promo recommended related replies respond search share sharing sidebar "
                  "signup social sponsor sponsored subscribe toolbar widget".split())
#: What else the name of such a part may hold: inside an article, only parts named by
#: nothing but these two lists are left out. ``share-buttons`` is one, ``share-price`` none.
LAYOUT = frozenset("area articles bar block box button buttons container content form group icons inner items link links list "
                   "module outer panel posts row section slot stories unit wrap wrapper".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


@dataclass
class Piece:
    """Some words of a block, or a tag (``text`` is then None)."""

    kind: str
    text: str | None
    boilerplate: bool
    mains: tuple[int, ...]


def _boilerplate_signs(name: str, attributes: str, inside_main: bool) -> dict[str, bool]:
    """What marks a container as boilerplate, and whether that may also stand on
    what wraps a whole page: forms do, and so do classes such as ``has-sidebar``,
    of which only one end is a hint."""
    signs = {}
    if name in BOILERPLATE or name == "header" and not inside_main:
        signs[name] = name in ("form", "fieldset")
    if name in ("html", "body", "main") or not attributes:
        return signs
    for key, *values in ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key == "hidden":
            signs["hidden"] = False
        # in an article, a section, table or list has its topic as id
        if key not in ("class", "id", "role") or key == "id" and inside_main and name != "div":
            continue
        for value in "".join(values).lower().split():
            parts = re.split(r"[-_]+", value)
            if key == "role":
                if value in ROLES:
                    signs[value] = value == "form"
            elif {parts[0], parts[-1]} & HINTS and not (inside_main and set(parts) - HINTS - LAYOUT):
                signs["." + value] = not {parts[0], parts[-1]} <= HINTS
    return signs


def _ends(matches: list[re.Match]) -> dict[int, int]:
    """For each ``SKIPPED`` element that is closed, where it starts and ends in ``matches``."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for at, match in enumerate(matches):
        name = (match[4] or "").lower()
        if name in SKIPPED:
            if not match[3]:
                if name != "svg" or not match[5].endswith("/"):
                    opened.setdefault(name, []).append(at)
            elif opened.get(name):
                ends[opened[name].pop()] = at
    return ends


def _boilerplate(signs: list[dict[str, bool]], words: list[tuple[int, tuple[int, ...]]],
                 main: tuple[int, ...]) -> list[bool]:
    """Which marked containers are boilerplate, from the ``signs`` of each, the
    number of words of each text with the marked containers around it, and those
    around the main element. What wraps the page's content is none: containers
    around the main element, and signs under which most of the words stand."""
    total = 0
    under: dict[str, int] = {}
    for n, around in words:
        found = {sign: wraps for k in around if k not in main for sign, wraps in signs[k].items()}
        if all(found.values()):
            total += n
            for sign in found:
                under[sign] = under.get(sign, 0) + n
    return [k not in main and any(not wraps or under.get(sign, 0) * 2 <= total for sign, wraps in own.items())
            for k, own in enumerate(signs)]


def pieces(html: str | None) -> list[Piece]:
    """The page in order. Text of one block is one piece unless a tag that ends
    blocks lies between; its white space is single."""
    out: list[Piece] = []
    marked: list[tuple[int, ...]] = []  # for each piece, the containers around it that bear signs of boilerplate
    signs: list[dict[str, bool]] = []
    stack: list[tuple[str, int | None]] = []  # containers around, and their place in signs
    mains: tuple[int, ...] = ()
    main_elements: dict[int, list] = {}  # words, and marked containers around, of those in no other article
    numbers = 0
    block, text = "body", []

    def add(kind: str, words: str | None) -> None:
        out.append(Piece(kind, words, False, mains))
        marked.append(tuple(k for _, k in stack if k is not None))

    def flush() -> None:
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            add(block, words)
            nearest = next((m for m in reversed(mains) if m in main_elements), None)
            if nearest is not None:
                main_elements[nearest][0] += words.count(" ") + 1

    matches = list(PIECES.finditer(html or ""))
    ends = _ends(matches)
    resume, unclosed = 0, False
    for at, match in enumerate(matches):
        _, _, slash, name, attributes, cut_slash, cut_name, cut_attributes, content = match.groups()
        if at < resume:
            continue
        if content is not None:
            if not unclosed:
                text.append(unescape(content))
            continue
        name, slash = (name or cut_name or "").lower(), slash or cut_slash
        attributes = attributes or cut_attributes or ""
        if name in SKIPPED:
            if at in ends:
                resume = ends[at] + 1
            elif slash:
                unclosed = False
            elif not attributes.endswith("/"):
                unclosed = True
            continue
        if not name or unclosed and name not in BLOCKS:
            continue
        unclosed = False
        if name in INLINE:
            if name in ("br", "annotation"):
                text.append(" ")
            continue
        flush()
        if name in CONTAINERS:
            if not slash:
                found = _boilerplate_signs(name, attributes, bool(mains))
                if name in ("article", "main"):
                    numbers += 1
                    mains += (numbers,)
                    if all(n != "article" for n, _ in stack):
                        main_elements[numbers] = [0, tuple(k for _, k in stack if k is not None)]
                stack.append((name, len(signs) if found else None))
                if found:
                    signs.append(found)
            elif any(n == name for n, _ in stack):
                while True:
                    closed = stack.pop()[0]
                    if closed in ("article", "main"):
                        mains = mains[:-1]
                    if closed == name:
                        break
        add(f"<{name}>", None)
        block = name if not slash else "body"
    flush()
    if signs:
        main = max(main_elements.values(), key=lambda m: m[0], default=[0, ()])[1]
        words = [(p.text.count(" ") + 1, around) for p, around in zip(out, marked) if p.text is not None]
        boilerplate = _boilerplate(signs, words, main)
        for piece, around in zip(out, marked):
            if any(boilerplate[k] for k in around):
                piece.boilerplate = True
                piece.kind = "boilerplate tag" if piece.text is None else "boilerplate"
    return out


@dataclass
class ContentScores:
    """How likely words and tags of each kind are content, from 0 to 1."""

    shares: dict[str, float] = field(default_factory=dict)

    def of(self, piece: Piece) -> float:
        """Words: up to a half each, below zero where content is rare. Tags:
        from -1 to 0."""
        if piece.text is None:
            return self.shares.get(piece.kind, 0.5) - 1
        share = self.shares.get(piece.kind, 0.0 if piece.boilerplate else 1.0)
        return (share - 0.5) * (piece.text.count(" ") + 1)


def main_text(html: str | None, scores: ContentScores) -> str:
    """The article's text, its blocks joined by one space."""
    page = pieces(html)
    best = (0.0, 0, 0)
    total, start = 0.0, 0
    for at, piece in enumerate(page):
        if total <= 0:
            total, start = 0.0, at
        total += scores.of(piece)
        if total > best[0]:
            best = (total, start, at + 1)
    if not best[0]:
        return ""
    start = best[1]
    for at in range(start - 1, -1, -1):  # a short heading can't outweigh the tags after it
        if page[at].text is not None:
            if page[at].boilerplate or page[at].kind not in HEADINGS:
                break
            start = at
    found = page[start:best[2]]
    words = [p for p in found if p.text is not None and not p.boilerplate]
    around = set.intersection(*(set(p.mains) for p in words)) if words else set()
    if around:  # the outermost article or main element that holds all of it
        found = [p for p in page if min(around) in p.mains]
    return " ".join(p.text for p in found if p.text is not None and not p.boilerplate)


def learn_content(pages: DataFrame, max_pages: int = 5_000) -> ContentScores:
    """Count where words and tags of each kind stand in about ``max_pages`` pages
    that mark up their main content."""
    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).select("page_id", "html")
    sample = bounded_sample(labelled, "page_id", max_pages)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        counts: dict[str, list[int]] = {}
        for html in batch.column(0).to_pylist():
            for piece in pieces(html):
                n = 1 if piece.text is None else piece.text.count(" ") + 1
                counts.setdefault(piece.kind, [0, 0])[bool(piece.mains) and not piece.boilerplate] += n
        return {"kind": list(counts), "outside": [c[0] for c in counts.values()],
                "inside": [c[1] for c in counts.values()]}

    kinds = (map_batches(sample.select("html"), rows, "kind string, outside long, inside long")
             .groupBy("kind").agg(F.sum("inside").alias("i"), F.sum("outside").alias("o")).collect())  # one row for each tag name in use
    return ContentScores({r["kind"]: (r["i"] + 1) / (r["i"] + r["o"] + 2) for r in kinds})


def extract_text(pages: DataFrame, scores: ContentScores) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row."""
    shared = pages.sparkSession.sparkContext.broadcast(scores)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        texts = [main_text(h, shared.value) for h in batch.column(2).to_pylist()]
        return {"page_id": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": [len(t) for t in texts]}

    return map_batches(pages.select("page_id", "url", "html"), rows,
                       "page_id long, url string, text string, n_chars long")
