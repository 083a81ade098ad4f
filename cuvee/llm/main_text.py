"""Main text of web pages, by consensus: pages of one host agree on where their article stands.

Each page scores its containers by the text they hold, outside links and page furniture, and widens the
best one to the whole article around it. The paths of tags and classes that pages of a host often find in
this way, one for each kind of page, win, and every page is read again at the one that suits it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.batches import map_batches
from cuvee.session import work_dir

#: Up to this many hosts, the winning paths (one short row per host) are sent to every executor.
BROADCAST_HOSTS = 100_000
#: A path wins with this share of its host's pages, and with two pages at least; the most frequent one always does.
KIND_SHARE = 0.1
#: A page is read at a path that others chose only if that holds this share of the text at its own best path.
LEAST_SHARE = 0.5

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*+)>|<[!?/][^>]*>|<[/!?]?\w[^<>]*\Z""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

CONTAINERS = frozenset("body main article section div td".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea iframe noscript template noembed noframes xmp".split())
FURNITURE_TAGS = frozenset("nav aside footer form button select object svg dialog menu canvas".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
#: Parts of class names and ids that mark page furniture.
FURNITURE = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|login|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|signup|"
    r"social|sponsor\w*|subscribe|toolbar)(?![a-z])", re.I)
#: Class names that tell what a container has beside it or not, such as ``has-sidebar``.
_ABOUT_OTHERS = re.compile(r"(?<!\S)(?:has|with|without|no|not)[-_]\S*", re.I)
#: What only looks like page furniture, by its name or as a form, is the article itself if it holds over half of a
#: page's text outside links, this many characters at least, and all furniture together leaves less than this share.
ARTICLE_LENGTH, LEFT_OVER = 300, 0.1
#: Start tags that end an open element of the same group, up to the element that may hold them.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}


def read_blocks(html: str | None) -> list[tuple[str, bool, str]]:
    """Text of a page in order, as (path of containers, whether it is a link's, text), without page furniture."""
    marked = list(_mark_blocks(html))
    held: dict[int, int] = defaultdict(int)
    total = left = 0
    for _, link, text, furniture in marked:
        length = 0 if link else len(text.strip())
        total += length
        left += 0 if furniture else length
        for element in furniture if length else ():
            held[element] += length
    article = {e for e, size in held.items() if e >= 0 and size >= ARTICLE_LENGTH and 2 * size > total} if left < LEFT_OVER * total else set()
    return [(path, link, text) for path, link, text, furniture in marked if article.issuperset(furniture)]


def _mark_blocks(html: str | None) -> Iterator[tuple[str, bool, str, tuple[int, ...]]]:
    """Text of a page with the numbers of the furniture elements around it; -1 stands for those that are certain.

    Scripts, styles and comments are left out. A single space stands for every block boundary and line break.
    Unclosed elements end where HTML ends them.
    """
    html = html or ""
    open_tags: list[tuple[str, str, tuple[int, ...], bool]] = [("", "", (), False)]  # tag, path, furniture, link
    at = 0

    def close(names: set[str], within: set[str]) -> None:
        for i in range(len(open_tags) - 1, 0, -1):
            if open_tags[i][0] in names:
                del open_tags[i:]
                return
            if open_tags[i][0] in within:
                return

    while at < len(html):
        found = _TAG.search(html, at)
        _, path, furniture, link = open_tags[-1]
        if text := html[at : found.start() if found else len(html)]:
            yield path, link, unescape(text), furniture
        if not found:
            return
        at = found.end()
        if not (tag := (found[2] or "").lower()):
            continue
        if tag not in INLINE:
            yield path, link, " ", furniture
        if found[1]:
            close({tag}, {"td", "th"} - {tag} if tag in INLINE or tag == "p" else set())
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            close({"p"}, CONTAINERS | {"li", "blockquote", "table"})
        if tag in _ENDS:
            close(*_ENDS[tag])
        _, path, furniture, link = open_tags[-1]
        attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(found[3] or "")}
        if tag not in ("html", "body", "main", "article"):
            inside = "article" in path or "main" in path
            named = _ABOUT_OTHERS.sub("", f"{attributes.get('class', '')} {attributes.get('id', '')}")
            if ("hidden" in attributes or attributes.get("aria-hidden") == "true" or attributes.get("role") in FURNITURE_ROLES
                    or tag in FURNITURE_TAGS - {"form"} or tag == "header" and not inside):
                furniture = (*furniture, -1)
            elif tag == "form" or FURNITURE.search(named):
                furniture = (*furniture, at)
        if tag in CONTAINERS:
            names = sorted(set(re.sub(r"\d+", "", attributes.get("class", "")).split()))
            path = f"{path}>{'.'.join([tag, *names])}"
        if not (found[3] or "").endswith("/") or tag not in ("svg", "path"):
            open_tags.append((tag, path, furniture, link or tag == "a"))


def best_path(blocks: list[tuple[str, bool, str]]) -> str | None:
    """The path of the whole article around the containers that hold most text."""
    scores: dict[str, float] = defaultdict(float)
    plain, linked = defaultdict(int), defaultdict(int)
    for path, link, text in blocks:
        length = len(text.strip())
        size = -float(length) if link else float(length)
        while path and length:
            scores[path] += size
            (linked if link else plain)[path] += length
            path, size = path.rpartition(">")[0], size * 0.95
    return widen(max(scores, key=lambda p: (scores[p], p)), plain, linked) if scores else None


def widen(path: str, plain: dict[str, int], linked: dict[str, int]) -> str:
    """The nearest article around a path, or the outermost container, up to ``main``, that adds no more links than text.

    ``plain`` and ``linked`` are the lengths of the text outside and inside links, by path.
    """
    around = [path]
    while outer := around[-1].rpartition(">")[0]:
        around.append(outer)
    tags = [p.rpartition(">")[2].partition(".")[0] for p in around]
    if "article" in tags:
        return around[tags.index("article")]
    for outer in around[: tags.index("main") + 1 if "main" in tags else None]:
        if linked[outer] - linked[path] <= plain[outer] - plain[path]:
            path = outer
    return path


def text_at(blocks: list[tuple[str, bool, str]], path: str | None) -> str:
    """Text of all containers at a path, white space collapsed; without a path, that of the whole page."""
    return " ".join("".join(text for own, _, text in blocks
                            if path is None or own == path or own.startswith(path + ">")).split())


def page_text(html: str | None, winners: list[str] | None) -> str:
    """Main text of a page, at its own best path if that is among the host's winners or none of them suits it."""
    blocks = read_blocks(html)
    own = best_path(blocks)
    text = text_at(blocks, own)
    if own not in (winners or []):
        for path in winners or []:
            other = text_at(blocks, path)
            if other and len(other) >= LEAST_SHARE * len(text):
                return other
    return text


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url and ``text``, the main text with its blocks joined by one space.

    Pages where the containers that their host agreed on hold little of the text, and pages without a host,
    use their own best one; a page outside any container is taken whole. Null and empty pages have an empty text. Repeated
    rows vote and are extracted like any other; other columns are ignored.
    """
    work_dir(pages.sparkSession)
    id_type = dict(pages.dtypes)[id_col].replace("bigint", "long")
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).withColumn(
        "host", F.lower(F.regexp_extract("url", r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/?#:]+)", 1)))
    votes = map_batches(pages.where("host <> ''").select("host", "html"),
                        lambda b: {"host": b["host"], "path": [best_path(read_blocks(h)) for h in b["html"]]}, "host string, path string")
    counts = votes.where("path is not null").groupBy("host", "path").count().checkpoint()
    hosts = counts.groupBy("host").agg(F.sum("count").alias("pages"), F.max_by("path", F.struct("count", "path")).alias("top"))
    often = (F.col("count") >= 2) & (F.col("count") >= KIND_SHARE * F.col("pages"))
    winners = counts.join(hosts, "host").where(often | (F.col("path") == F.col("top"))).groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct("count", "path")), False)["path"].alias("paths")).checkpoint()
    small = winners.count() <= BROADCAST_HOSTS

    def extract(batch: dict) -> dict:
        return {id_col: batch["id"], url_col: batch["url"], "text": list(map(page_text, batch["html"], batch["paths"]))}

    return map_batches(pages.join(F.broadcast(winners) if small else winners, "host", "left").select("id", "url", "html", "paths"),
                       extract, f"{id_col} {id_type}, {url_col} string, text string")
