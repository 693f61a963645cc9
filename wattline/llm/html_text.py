"""Main text of web pages, by their markup and by what they share with the page at the nearest URL.

Pages are put in order of host and path. Each is paired with the neighbour on its host whose path
has the longest common start with its own, their lines of text are aligned by longest common
subsequence, and shared lines are deleted: they belong to the site. Lines inside a declared
article are exempt, since articles may quote each other. Elements that are never article text,
such as menus, scripts or forms, are left out beforehand, unless they are wrapped around the article.
"""

from __future__ import annotations

import html
import os.path
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.ordered import in_order

TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*>""", re.S)
HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
#: Elements whose content is text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "ruby", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
NEVER_TEXT = {"aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "header", "menu", "nav",
              "noscript", "object", "select", "svg", "template", "video"} | RAW
ARTICLE = {"article", "main"}
#: Parts of class, id and role names of elements that frame an article.
FRAMING = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
           "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu",
           "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted", "related",
           "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: A new element of these kinds ends an open one of the same group.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}


#: Place of an element that is left out whatever it holds.
NEVER = -1


def _framing(name: str, attributes: str, in_article: bool) -> bool | int:
    """Whether an element frames an article; ``NEVER`` if it cannot be wrapped around one either."""
    if name in ("html", "body"):
        return False
    if name in NEVER_TEXT and not (name == "header" and in_article):
        return NEVER if name != "form" or HIDDEN.search(attributes) else True
    if not attributes or not attributes.strip():
        return False
    if HIDDEN.search(attributes):
        return NEVER
    hints = " ".join(HINT.findall(attributes))
    return not FRAMING.isdisjoint(re.split(r"[^a-z]+", hints.lower())) and name != "main"


def _wrappers(declared: list[tuple[str, int, tuple[int, ...]]]) -> set[int]:
    """Framing elements around the page's articles, each given by name, number of framing elements
    outside it, and places of these and its own if it is one.

    Of several articles those in the fewest framing elements count, since comments and teasers are
    often declared as articles too.
    """
    found: set[int] = set()
    for kind in ARTICLE:
        around = [(outside, len(frames), frames) for name, outside, frames in declared if name == kind and NEVER not in frames]
        fewest = min((x[:2] for x in around), default=None)
        found.update(*(frames for *count, frames in around if tuple(count) == fewest))
    return found


def page_lines(page: str | None) -> list[tuple[str, bool]]:
    """Text of each block in page order, and whether it is inside a declared article.

    White space within a block is one space and character references are decoded. Menus, forms,
    scripts and other framing elements are left out, but not those around a declared article.
    """
    page = page or ""
    lines: list[tuple[str, bool, tuple[int, ...]]] = []
    declared: list[tuple[str, int, tuple[int, ...]]] = []
    parts: list[str] = []
    open_: list[tuple[str, tuple[int, ...], bool]] = []  # name, places of framing elements around, in an article
    frames: tuple[int, ...] = ()
    inside = False

    def end_block() -> None:
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                lines.append((text, inside, frames))
            parts.clear()

    at, hit = 0, TAG.search(page)
    while hit:
        if NEVER not in frames and hit.start() > at:
            parts.append(page[at:hit.start()])
        at = hit.end()
        name = (hit[2] or "").lower()
        if not name:
            pass
        elif hit[1]:
            if name not in INLINE:
                end_block()
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == name:
                    del open_[k:]
                    break
                if name in INLINE and open_[k][0] not in INLINE:
                    break
        elif name == "br":
            parts.append(" ")
        elif name not in VOID:
            if name not in INLINE:
                end_block()
                ended = ENDS_OPEN.get(name, set()) | {"p"}
                while open_ and (open_[-1][0] in ended or open_[-1][0] in INLINE and any(n in ended for n, _, _ in open_)):
                    open_.pop()
            before_out, before_in = open_[-1][1:] if open_ else ((), False)
            out = before_out
            if NEVER not in out and (framing := _framing(name, hit[3], before_in)):
                out = (*out, NEVER if framing == NEVER else hit.start())
            if name in RAW:
                close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = close.end() if close else len(page)
            elif out or name not in INLINE:
                open_.append((name, out, before_in or name in ARTICLE))
                if name in ARTICLE:
                    declared.append((name, len(before_out), out))
        now = open_[-1][1:] if open_ else ((), False)
        if now != (frames, inside):
            end_block()
            frames, inside = now
        hit = TAG.search(page, at)
    if NEVER not in frames:
        parts.append(page[at:])
    end_block()
    wrappers = _wrappers(declared)
    return [(text, inside) for text, inside, frames in lines if wrappers.issuperset(frames)]


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both, one bit for each line of ``b``."""
    common = {*a} & {*b}
    mine, other = [k for k, x in enumerate(a) if x in common], [x for x in b if x in common]
    where: dict[str, int] = {}
    for k, x in enumerate(other):
        where[x] = where.get(x, 0) | 1 << k
    full = (1 << len(other)) - 1
    free, rows = full, []
    for k in mine:
        met = free & where[a[k]]
        free = ((free + met) | (free - met)) & full
        rows.append(free)
    found, row, col = set(), len(mine), len(other)
    while row and col:
        if rows[row - 1] >> (col - 1) & 1:
            col -= 1
        else:
            row -= 1
            if not (row and not rows[row - 1] >> (col - 1) & 1):
                found.add(mine[row])
                col -= 1
    return found


def main_text(lines: list[tuple[str, bool]], neighbour: list[tuple[str, bool]] | None) -> str:
    """The page's lines without those it shares with ``neighbour``, joined by line feeds.

    If the page declares an article, that is its text.
    """
    shared = shared_lines([x for x, _ in lines], [x for x, _ in neighbour]) if neighbour else set()
    declared = any(inside for _, inside in lines)
    return "\n".join(text for k, (text, inside) in enumerate(lines) if inside or not declared and k not in shared)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    Needs ``page_id``, ``url`` and ``html``. Null html gives an empty text. Pages without a host
    in their URL, or alone on their host, have no neighbour and are judged by markup only.
    """
    address = r"^[a-zA-Z][\w+.-]*://([^/?#]*)([^?#]*)"
    host, path = F.lower(F.regexp_extract("url", address, 1)), F.regexp_extract("url", address, 2)
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html",
                        F.concat_ws(" ", F.coalesce(host, F.lit("")), F.coalesce(path, F.lit("")),
                                    F.lpad(F.coalesce(F.col("page_id"), F.lit(0)).cast("string"), 20, "0")).alias("address"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = page = None
        out: list[tuple] = []

        def settled(after: tuple | None) -> None:
            if page and not page[5]:
                near = [x for x in (before, after) if x and x[4] == page[4] and x[2][0] and x[2][0] == page[2][0]]
                best = max(near, key=lambda x: len(os.path.commonprefix([x[2][1], page[2][1]])), default=None)
                out.append((page[0], page[1], main_text(page[3], best and best[3])))

        def made() -> pa.RecordBatch:
            columns = zip(*out) if out else [()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string()))],
                                              ["page_id", "url", "text"])

        for batch in batches:
            for page_id, url, source, address, key_range, guest in zip(*(c.to_pylist() for c in batch.columns)):
                new = (page_id, url, address.split(" ", 1), page_lines(source), key_range, guest)
                settled(new)
                before, page = page, new
            yield made()
            out.clear()
        settled(None)
        yield made()

    return in_order(rows, "address").select("page_id", "url", "html", "address", "key_range", "guest").mapInArrow(
        run, "page_id bigint, url string, text string")
