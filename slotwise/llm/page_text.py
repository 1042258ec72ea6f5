"""Main text of web pages, by wrappers that are inferred for each host.

Pages of a host come from a few templates. A wrapper is a regular expression without
alternatives over their markup: elements in order, each of which may be optional or
repeated, and slots for text. It is inferred by aligning page after page: where a page and
the wrapper differ, what only one of them has becomes optional, and neighbours alike
become one repeated group. Wrappers of parts of a host's pages are aligned with each other
in the same way, first in many groups and then those of the groups, so a host of any size is
spread over all tasks.

A wrapper knows how much text each slot holds and whether it changes from page to page.
That tells the region of the article from the template around it.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.common import part_of, saved

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content isn't the article's text.
ASIDE = frozenset("aside button dialog footer head menu nav search select".split())
#: Words in a class, id or role that mark what surrounds an article, or the element that has both.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promoted promotion related "
    "replies respond share sharing sidebar skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing about the content, so "ad-box" is an advert, but "related-work" may be a chapter.
PLAIN_WORDS = frozenset("area bar block bottom box buttons container group inner left links list items posts right section top wrap wrapper".split())
#: Words of reader comments, and of adverts. They tell what an element is if its name ends, or for adverts begins, with one.
COMMENT_WORDS = frozenset("comment comments commentlist disqus replies respond".split())
ADVERT_WORDS = frozenset("ad ads adsbygoogle adslot advert advertisement adverts promo promoted sponsor sponsored".split())
#: First words of names that tell what an element has or allows, not what it is, as in "has-comments".
STATE_WORDS = frozenset("after allow before close closed disable disabled enable enabled has hide is no not open show with without".split())
#: Ends of the labels of elements that are beside the article by their whole name, or may be by a part of it.
BESIDE, UNSURE = "!", "~"
#: Elements of running text.
TEXT = frozenset("blockquote dl h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: Elements without an end tag.
VOID = frozenset(("hr",))
#: What an opening tag ends if it is still open.
ENDS = {"li": "li", "tr": "tr", "td": "td", "th": "td", "dt": "dd", "dd": "dt", "option": "option"}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*|[^>]*)>|<[!?][^>]*>|([^<]+|<)",
    re.S | re.I,
)
_MARKS = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_CLASS = re.compile(r"\bclass\s*=\s*[\"']?\s*([\w-]+)", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A text slot that is the same at least so many times belongs to the template; fewer don't show that it is one.
SAME_PAGES = 3


@lru_cache(1 << 14)
def _element(tag: str, attributes: str) -> tuple[str, bool]:
    """The label of an opening tag with its mark, and whether it can't have the article."""
    named = [(kind.lower(), [w.lower() for w in _WORDS.findall(x)]) for kind, m in _MARKS.findall(attributes) for x in m.strip("\"'").split()]
    names = [set(words) for _, words in named]
    marked = [x for x in names if not x.isdisjoint(ASIDE_WORDS)]
    name = _CLASS.search(attributes)
    label = f"{tag}.{re.sub(r'[0-9]+', '0', name[1])}" if name else tag
    if tag in ASIDE or marked and "comment" in label:
        return label, True
    if tag in ("html", "body", "article", "main"):
        return label, False
    if any(x <= ASIDE_WORDS | PLAIN_WORDS for x in marked):
        return label + BESIDE, any(x & COMMENT_WORDS for x in marked)
    # a heading's or section's id is often made of its title
    telling = [x for kind, x in named if x and x[0] not in STATE_WORDS and (kind == "class" or tag not in TEXT and tag != "section")]
    if any(x[-1] in COMMENT_WORDS or x[0] == "disqus" for x in telling):
        return label + BESIDE, True
    if any(x[0] in ADVERT_WORDS or x[-1] in ADVERT_WORDS for x in telling):
        return label + BESIDE, False
    return label + UNSURE * (tag == "form" or bool(marked) and tag not in TEXT and tag != "section"), False


def blocks(html: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """The text blocks of a page outside menus, comments and the like, with their path.

    The path's labels say which elements are marked as something beside an article. Character references are decoded, white space becomes one space.
    """
    open_: list[tuple[str, str, bool]] = []
    text: list[str] = []

    def block() -> Iterator[tuple[tuple[str, ...], str]]:
        found = " ".join(unescape("".join(text)).split())
        text.clear()
        if found and not any(beside for _, _, beside in open_):
            yield tuple(label for _, label, _ in open_), found

    for match in _TOKEN.finditer(html or ""):
        _, end, tag, attributes, words = match.groups()
        if words:
            text.append(words)
        elif tag:
            tag = tag.lower()
            if tag == "br":
                text.append(" ")
            elif tag in BLOCKS:
                yield from block()
                if end:
                    if any(tag == name for name, _, _ in open_):
                        while open_.pop()[0] != tag:
                            pass
                    continue
                last = open_[-1][0] if open_ else None
                if last == "p" or last in (tag, ENDS.get(tag)) and tag in ENDS:
                    open_.pop()
                if tag not in VOID:
                    open_.append((tag, *_element(tag, attributes)))
    yield from block()


# A wrapper is [label, optional, repeated, pages, slot, parts]; a slot is [characters, checksum, changes, blocks].
def _wrapper(label: str) -> list:
    return [label, False, False, 1, None, []]


def page_wrapper(html: str | None) -> list:
    """The wrapper that fits one page: its elements in order, neighbours alike as one group."""
    root = _wrapper("")
    trail: list[tuple[str, list]] = [("", root)]
    for path, text in blocks(html):
        depth = 1
        while depth < len(trail) and depth <= len(path) and trail[depth][0] == path[depth - 1]:
            depth += 1
        if depth > len(path) and depth > 1:
            depth = len(path)  # another block in the same kind of element
        del trail[depth:]
        for label in path[depth - 1 :]:
            parts = trail[-1][1][5]
            if parts and parts[-1][0] == label:
                parts[-1][2] = True
            else:
                parts.append(_wrapper(label))
            trail.append((label, parts[-1]))
        node = trail[-1][1]
        node[4] = _slot(node[4], [len(text), zlib.crc32(text.encode("utf-8", "replace")), False, 1])
    return root


def _slot(a: list | None, b: list | None) -> list | None:
    if not a or not b:
        return a or b
    return [a[0] + b[0], a[1], a[2] or b[2] or a[1] != b[1], a[3] + b[3]]


def align(a: list, b: list) -> list:
    """The wrapper that fits all pages that wrapper a or b fits."""
    left, right = a[5], b[5]
    # longest common subsequence of the labels
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left) - 1, -1, -1):
        for j in range(len(right) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if left[i][0] == right[j][0] else max(best[i + 1][j], best[i][j + 1])
    parts, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        if i < len(left) and j < len(right) and left[i][0] == right[j][0]:
            new, i, j = align(left[i], right[j]), i + 1, j + 1
        else:
            first = j == len(right) or i < len(left) and best[i + 1][j] >= best[i][j + 1]
            new = [*(left[i] if first else right[j])]
            new[1] = True
            i, j = i + first, j + (not first)
        if parts and parts[-1][0] == new[0]:
            new = align(parts.pop(), new)
            new[2] = True
        parts.append(new)
    return [a[0], a[1] or b[1], a[2] or b[2], a[3] + b[3], _slot(a[4], b[4]), parts]


def _changing(node: list) -> int:
    """Characters below a wrapper's node that change from page to page, without marked elements."""
    own = node[4][0] if node[4] and (node[4][2] or node[4][3] < SAME_PAGES) else 0
    return own + sum(_changing(x) for x in node[5] if not x[0].endswith(BESIDE))


def _below(node: list, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], list]]:
    """All nodes below a node, with their paths."""
    for part in node[5]:
        yield (*path, part[0]), part
        yield from _below(part, (*path, part[0]))


def _tag(node: list) -> str:
    return re.split(r"[.!~]", node[0])[0]


def _titled(node: list) -> bool:
    """Whether a node is or has a headline that changes."""
    return _tag(node) == "h1" and _changing(node) > 0 or any(map(_titled, node[5]))


def _site_header(path: tuple[str, ...]) -> bool:
    """Whether a path leads through a header that isn't an article's."""
    tags = [_tag([x]) for x in path]
    return "header" in tags and not {"article", "main"}.intersection(tags[: tags.index("header")])


def article(wrapper: list) -> dict:
    """Where a wrapper has the article: `within` and `without` paths, and the `fixed` slots.

    The region is the article or else main element that has most of a page's changing text.
    Without them it is the smallest element that has most of it. Headlines and introductions
    beside the region belong to it, marked elements and teasers in it don't.
    """
    nodes = dict(_below(wrapper))
    fixed = [path for path, node in nodes.items() if node[4] and not node[4][2] and node[4][3] >= SAME_PAGES]
    # a marked element that has nearly all of the text is the one around the article
    top, root = (), wrapper
    while True:
        marked = [(_changing(x), p) for p, x in nodes.items() if p[: len(top)] == top and p != top and p[-1].endswith(BESIDE)]
        most, path = max(marked, default=(0, ()))
        if most <= 4 * _changing(root):
            break
        top, root = path, nodes[path]

    def clean(path: tuple[str, ...]) -> bool:
        return path[: len(top)] == top and not any(x.endswith(BESIDE) for x in path[len(top) :])

    inside = {p: x for p, x in nodes.items() if clean(p)}
    total = _changing(root)
    # by page that has the element, as a host may have several templates
    share = {p: _changing(x) / x[3] / (total / root[3]) for p, x in inside.items()} if total else {}
    articles = [p for p in share if _tag(nodes[p]) == "article" and not any(_tag([x]) == "article" for x in p[:-1])]
    within = [p for p in articles if share[p] > 0.5]
    teasers = [] if within or sum(_changing(nodes[p]) for p in articles) > 0.5 * total else articles
    within = within or [p for p in share if _tag(nodes[p]) == "main" and share[p] > 0.5]
    if not within:
        node, path = root, top
        while part := next((x for x in node[5] if x[5] and clean((*path, x[0])) and _changing(x) > 0.6 * total), None):
            node, path = part, (*path, part[0])
        within = [path]
    found = set(within)
    for path in within:
        named = _tag(nodes.get(path, wrapper)) in ("article", "main")
        for depth in range(len(path), len(top), -1):
            parent = nodes.get(path[: depth - 1], wrapper)
            before = True
            for part in parent[5]:
                beside = (*path[: depth - 1], part[0])
                if beside == path[:depth]:
                    before = False
                elif not clean(beside) or not _changing(part) or (named or _site_header(beside)) and not _titled(part):
                    continue
                elif _tag(part) in TEXT or before and not part[2] and _tag(part) not in ("article", "main"):
                    found.add(beside)
    without = {*teasers}
    for path in found:
        region = nodes.get(path, wrapper)
        for below, node in _below(region, path):
            if top[: len(below)] == below:
                continue
            # a form in an article is one to fill in, unless it has most of the text
            least = _changing(region) / 2 if _tag(node) == "form" else 0
            if below[-1].endswith(BESIDE) or below[-1].endswith(UNSURE) and _changing(node) <= least or _tag(node) == "header" and _site_header(below) and not _titled(node):
                without.add(below)
    return {"within": sorted(found), "without": sorted(without), "fixed": sorted(set(fixed))}


def main_text(html: str | None, rule: dict) -> str:
    """The article's blocks in page order, one a line."""
    within, without, fixed = ({tuple(x) for x in rule[k]} for k in ("within", "without", "fixed"))
    found = list(blocks(html))

    def under(path: tuple[str, ...], roots: set[tuple[str, ...]]) -> bool:
        return any(path[:n] in roots for n in range(len(path) + 1))

    inside = [text for path, text in found if under(path, within) and not under(path, without)]
    # a page that lacks the region is one of another kind: all of it but the template counts
    rest = [(path, text) for path, text in found if path not in fixed]
    return "\n".join(inside or [t for p, t in rest if not _site_header(p) and not any(x.endswith(BESIDE) for x in p)] or [t for _, t in rest])


@lru_cache(10_000)
def _rule(text: str) -> dict:
    return json.loads(text)


def wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host: host, wrapper (JSON). `pages` has host and html."""

    def merged(rows: Iterator[tuple[str, list]]) -> dict[str, list]:
        by_host: dict[str, list] = {}
        for host, wrapper in rows:
            by_host[host] = align(by_host[host], wrapper) if host in by_host else wrapper
        return by_host

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = merged((host, page_wrapper(html)) for host, html in zip(batch["host"], batch["html"]))
            yield pd.DataFrame({"host": list(found), "wrapper": [json.dumps(x) for x in found.values()]})

    def combine(part: pd.DataFrame) -> pd.DataFrame:
        # sorted, so that the result doesn't depend on which task came first
        found = merged((host, json.loads(x)) for host, x in sorted(zip(part["host"], part["wrapper"])))
        return pd.DataFrame({"host": list(found), "wrapper": [json.dumps(x) for x in found.values()]})

    kind = "host string, wrapper string"
    parts = pages.select("host", "html").mapInPandas(infer, kind)
    # a host's wrappers meet in one task only after they were merged in parts
    return parts.groupBy("host", part_of("wrapper")).applyInPandas(combine, kind).groupBy("host").applyInPandas(combine, kind)


def page_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Text is what the article has outside menus, site headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and comments. An element that is named like one of these
    but has the article counts as part of it. Text counts as a host's template if it is the same in at
    least three places, so on hosts with one or two pages only elements and names tell it apart. A block's white space is one space, and
    blocks are joined by a line feed. Null or empty pages have an empty text. Pages whose
    `url` is null or names no host share a wrapper. Repeated rows are returned each; other
    columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def rules(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"host": batch["host"], "rule": [json.dumps(article(json.loads(x))) for x in batch["wrapper"]]})

    found = saved(wrappers(pages).mapInPandas(rules, "host string, rule string"), "wrappers")

    @F.pandas_udf("string")
    def extract(html: pd.Series, rule: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, _rule(r)) for h, r in zip(html, rule)], dtype="object")

    # Spark broadcasts the rules only if their table is under its limit
    rows = pages.join(found, "host").select("page_id", "url", extract("html", "rule").alias("text"))
    return rows.withColumn("n_chars", F.char_length("text").cast("bigint"))
