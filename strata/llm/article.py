"""Main text of web pages, by containers on which the pages of a host agree.

Each page scores its containers by the running text they hold and votes for the
best one by generalised path: tags and classes from the root, digits left out.
The votes are counted by host, so one odd page cannot mislead, and the path that
wins is used to extract every page of the host again. On each page it is widened
by what belongs to the article around it, and a page whose article stands
elsewhere keeps its own best container.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches
from strata.llm.staging import staged
from strata.operators.enrich import sized_broadcast

CONTAINERS = frozenset("body main article section div td center".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tr th hr figure figcaption "
    "nav header footer aside form fieldset address details summary".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup, and those that never hold the article.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
OUTSIDE = frozenset("nav footer aside form menu dialog button select svg head".split())
# Words in class, id or role of regions beside the article.
_BESIDE = re.compile(
    r"(?:^|[\s_-])(?:nav(?:bar|igation)?|menu|masthead|header|footer|side-?bar|aside|widget|cookies?|consent|notice|alert|"
    r"banner|ads?|advert\w*|sponsor\w*|promo\w*|social|share|sharing|related|recommend\w*|comments?|repl(?:y|ies)|"
    r"disqus|subscribe|newsletter|popup|modal|breadcrumbs?|pagination|search|login)(?:$|[\s_-])",
    re.I,
)
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([A-Za-z][A-Za-z0-9:-]*)([^>]*)>""",
    re.S,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_SENTENCE = re.compile(r"[.!?\u2026\u3002\uff01\uff1f][\"'\u201d\u2019)\]]*$")

Block = tuple[str, str, int]  # container path, text, characters in links; no text for a region beside the article


def _opened(name: str, attributes: str, within: str, article: bool) -> tuple[str, bool]:
    """Path of a new element's container, and whether it stands beside the article."""
    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)} if attributes else {}
    beside = name in OUTSIDE or name == "header" and not article
    beside = beside or name not in ("body", "html", "article", "main") and any(map(_BESIDE.search, names.values()))
    if name not in CONTAINERS or article:
        return within, beside
    classes = ".".join(sorted(re.sub(r"\d+", "", names.get("class", "")).split()))
    return f"{within}>{name}.{classes}".rstrip("."), beside


def blocks(html: str) -> Iterator[Block]:
    """Blocks of text outside the regions beside the article, in page order.

    Each such region is a block without text in the container that it stands in.
    """
    stack: list[tuple[str, str, bool, bool]] = []  # name, path, beside, inside an article
    path, beside, article, links = "", False, False, 0
    text: list[str] = []
    linked = at = 0

    def finish() -> Iterator[Block]:
        nonlocal text, linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            yield path, joined, linked
        text, linked = [], 0

    while at < len(html):
        tag = _TAG.search(html, at)
        piece = html[at : tag.start() if tag else len(html)]
        if piece and not beside:
            text.append(piece)
            linked += len(piece) * bool(links)
        if not tag:
            break
        at = tag.end()
        closing, name = tag[1] or tag[4], (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            yield from finish()
        elif name == "br":
            text.append(" ")
        if name == "a":
            links = 0 if closing else 1
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID and (name in BLOCKS or name in OUTSIDE or name == "span"):
            if name in ("p", "li") and stack and stack[-1][0] == name:
                stack.pop()
            above = stack[-1] if stack else ("", "", False, False)
            inner, aside = _opened(name, tag[3] or tag[6] or "", above[1], above[3])
            if aside and not above[2] and name != "span":
                yield above[1], "", 0
            stack.append((name, inner, above[2] or aside, above[3] or name == "article"))
        _, path, beside, article = stack[-1] if stack else ("", "", False, False)
    yield from finish()


def best_container(found: list[Block]) -> str:
    """The container with most running text, inner containers included.

    Of those with as much, it is the one with most text of any kind, so that a
    headline which is a link stays, and then the innermost.
    """
    running: Counter[str] = Counter()
    held: Counter[str] = Counter()
    for path, text, linked in found:
        while path:
            running[path] += max(0, len(text) - 2 * linked)
            held[path] += len(text)
            path = path.rpartition(">")[0]
    return max((p for p in running if running[p]), key=lambda p: (running[p], held[p], p.count(">"), p), default="")


def _within(path: str, container: str) -> bool:
    return f"{path}>".startswith(f"{container}>")


def widened(agreed: str, found: list[Block]) -> str:
    """The outermost container around the agreed one with no further region beside the article in it."""
    beside = {path for path, text, _ in found if not text and not _within(path, agreed)}
    while (outer := agreed.rpartition(">")[0]) and not any(_within(path, outer) for path in beside):
        agreed = outer
    return agreed


def main_text(html: str | None, agreed: str | None) -> str:
    """Text of the article: what is inside the agreed container, widened, and directly around it.

    Headlines and leads often stand beside the inner container, next to share
    buttons and comments, so blocks held by a container around it count too, up
    to the page's body. If the agreed container has less than half of the sentences
    of the page's own best one, it holds no more than a teaser here, and the own
    one is taken.
    """
    found = list(blocks(html or ""))
    own = best_container(found)
    prose = lambda container: sum(max(0, len(t) - 2 * linked) for path, t, linked in found if _SENTENCE.search(t) and _within(path, container))
    if agreed and any(text and _within(path, agreed) for path, text, _ in found):
        core = widened(agreed, found)
        if 2 * prose(core) >= prose(own):
            around = {p for p in _outer(core) if p.count(">") > 1}
            return "\n\n".join(text for path, text, _ in found if text and (_within(path, core) or path in around))
    return "\n\n".join(text for path, text, _ in found if text and (not own or _within(path, own)))


def _outer(container: str) -> list[str]:
    """The containers around a container, from the inside out."""
    paths = []
    while container := container.rpartition(">")[0]:
        paths.append(container)
    return paths


def agreed_containers(pages: DataFrame) -> DataFrame:
    """The winning container path of each host, from ``host`` and ``html``."""

    def build():
        return lambda batch: {
            "host": batch.column(0),
            "container": [best_container(list(blocks(html or ""))) for html in batch.column(1).to_pylist()],
        }

    votes = map_batches(pages.select("host", "html"), "host string, container string", build).filter("container <> ''")
    totals = votes.groupBy("host", "container").agg(F.count(F.lit(1)).alias("pages"))
    return totals.groupBy("host").agg(F.max_by("container", F.struct("pages", "container")).alias("container"))


def extract_articles(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of each page: ``id_col``, ``url_col`` and ``text``.

    Blocks are joined by an empty line. A null or empty page has an empty text;
    pages without a host in their address are taken as one host; repeated rows
    vote and are extracted each on their own; other columns are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = df.select(F.col(id_col).alias("__id"), F.col(url_col).alias("__url"), host.alias("host"), F.col(html_col).alias("html"))
    agreed = sized_broadcast(staged(agreed_containers(pages), "containers"))

    def build():
        return lambda batch: {
            "__id": batch.column(0),
            "__url": batch.column(1),
            "text": [main_text(*page) for page in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())],
        }

    kind = df.schema[id_col].dataType.simpleString()
    rows = pages.join(agreed, "host", "left").select("__id", "__url", "html", "container")
    return map_batches(rows, f"__id {kind}, __url string, text string", build).toDF(id_col, url_col, "text")
