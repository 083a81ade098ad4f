"""Stored HTML pages → well-formed XML that Spark's ``xpath`` functions can read.

Shop pages are not well-formed XML (doctype, unclosed ``p``/``br``, named
entities, ``</p>`` inside scripts), and Spark's XPath functions reject them. One
Arrow-batched pass per page repairs the markup with the standard library's HTML
tokenizer: void and implied end tags are closed, entities decoded, scripts,
styles, comments and the doctype dropped, and characters XML forbids removed.
Field selection afterwards is native (``xpath``, ``try_element_at``, regular
expressions) and stays in the JVM.

``xpath`` parses the whole page again for every path. Where many fields are read
of each page, :func:`read_pages` therefore collects the values of all paths
during the one pass over the markup, without writing XML; rules over the found
values stay native.

Both passes can also cut out *blocks* — repeated elements such as the items
of a description list — so that fields that must be read per item stay aligned.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.session import ship_package, spread

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr", "keygen"}
DROP_CONTENT = {"script", "style"}
_P_CLOSERS = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
              "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
              "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
# Opening tag → (tags it closes, tags that bound the search).
_IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
}
_BAD_XML = re.compile("[^\t\n\r\x20-\ud7ff\ue000-\ufffd\U00010000-\U0010ffff]")
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_.\-]*$")
_STEP = re.compile(r"(//|/)([A-Za-z_*][A-Za-z0-9_\-]*)((?:\[@[A-Za-z_:\-]+(?:=(?:'[^']*'|\"[^\"]*\"))?\])*)")
_PRED = re.compile(r"\[@([A-Za-z_:\-]+)(?:=(?:'([^']*)'|\"([^\"]*)\"))?\]")
# A path, or the n-th element on it, and what is read there: its texts, an attribute, or just that it is there.
_VALUE = re.compile(r"(?:\((?P<numbered>.+)\)\[(?P<nth>[0-9]+)\]|(?P<path>.+?))(?:/(?P<text>text\(\))|/@(?P<attribute>[A-Za-z_:\-]+))?")

#: Pages per Arrow batch. Pages can be long, so batches hold fewer than Spark's default.
PAGES_PER_BATCH = 500


def parse_block_path(path: str) -> list[tuple[str, str, dict]]:
    """Parse ``//tag[@a='v']/tag…`` (child and descendant steps, attributes there or equal to a text)."""
    steps, pos = [], 0
    for m in _STEP.finditer(path):
        if m.start() != pos:
            raise ValueError(f"unsupported block path: {path}")
        preds = {p.group(1): p.group(2) if p.group(2) is not None else p.group(3) for p in _PRED.finditer(m.group(3))}
        steps.append((m.group(1), m.group(2).lower(), preds))
        pos = m.end()
    if pos != len(path) or not steps:
        raise ValueError(f"unsupported block path: {path}")
    return steps


def _matches(stack: list[tuple[str, dict]], steps) -> bool:
    def step_ok(el, st):
        tag, attrs = el
        return st[1] in ("*", tag) and all(k in attrs if v is None else attrs.get(k) == v for k, v in st[2].items())

    def rec(pi: int, si: int) -> bool:
        if not step_ok(stack[pi], steps[si]):
            return False
        if si == 0:
            return steps[0][0] == "//" or pi == 0
        if steps[si][0] == "/":
            return pi > 0 and rec(pi - 1, si - 1)
        return any(rec(j, si - 1) for j in range(pi - 1, -1, -1))

    return bool(stack) and rec(len(stack) - 1, len(steps) - 1)


def _esc_text(s: str) -> str:
    return _BAD_XML.sub("", s).replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _esc_attr(s: str) -> str:
    # Written as references, line breaks and tabs survive the XML parser.
    return _esc_text(s).replace('"', "&quot;").replace("\n", "&#10;").replace("\r", "&#13;").replace("\t", "&#9;")


class _Markup(HTMLParser):
    """Elements and texts of a page as a browser would nest them, told to ``_opened``, ``_text`` and ``_closed``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, dict]] = []
        self.skip = 0

    def _close_top(self) -> None:
        tag, _ = self.stack.pop()
        self._closed(tag)

    def _close_to(self, tag: str) -> None:
        while self.stack:
            top = self.stack[-1][0]
            self._close_top()
            if top == tag:
                break

    def _implied(self, tag: str) -> None:
        if tag in _P_CLOSERS:
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.stack[i][0]
                if t == "p":
                    self._close_to("p")
                    break
                if t in {"button", "table", "td", "th", "li", "dd", "dt", "div", "section", "article", "main",
                         "body", "html", "header", "footer", "nav", "aside", "form", "blockquote"}:
                    break
        rule = _IMPLIED.get(tag)
        if rule:
            closes, bounds = rule
            for i in range(len(self.stack) - 1, -1, -1):
                t = self.stack[i][0]
                if t in closes:
                    self._close_to(t)
                    break
                if t in bounds:
                    break

    def handle_starttag(self, tag, attrs):
        if self.skip:
            if tag in DROP_CONTENT:
                self.skip += 1
            return
        if tag in DROP_CONTENT:
            self.skip = 1
            return
        tag = tag.replace(":", "_")
        if not _NAME.match(tag):
            return
        self._implied(tag)
        clean: dict[str, str] = {}
        for k, v in attrs:
            if k and _NAME.match(k) and k not in clean:
                clean[k] = "" if v is None else v
        self.stack.append((tag, clean))
        self._opened(tag, clean)
        if tag in VOID:
            self._close_top()

    def handle_startendtag(self, tag, attrs):
        if tag in DROP_CONTENT:  # nothing follows that would have to be skipped
            return
        self.handle_starttag(tag, attrs)
        if not self.skip and tag not in VOID and self.stack and self.stack[-1][0] == tag.replace(":", "_"):
            self._close_top()

    def handle_endtag(self, tag):
        if self.skip:
            if tag in DROP_CONTENT:
                self.skip -= 1
            return
        tag = tag.replace(":", "_")
        if any(t == tag for t, _ in self.stack):
            self._close_to(tag)

    def handle_data(self, data):
        if not self.skip and data:
            self._text(data)

    def finish(self) -> None:
        self.close()
        while self.stack:
            self._close_top()


class _Repair(_Markup):
    """Writes the page as XML."""

    def __init__(self, blocks: dict[str, list]):
        super().__init__()
        self.out: list[str] = []
        self.blocks = blocks
        self.captures: list[tuple[int, str, list[str]]] = []
        self.fragments: dict[str, list[str]] = {k: [] for k in blocks}

    def _emit(self, s: str) -> None:
        self.out.append(s)
        for _, _, parts in self.captures:
            parts.append(s)

    def _opened(self, tag: str, attrs: dict) -> None:
        for name, steps in self.blocks.items():
            if _matches(self.stack, steps):
                self.captures.append((len(self.stack) - 1, name, []))
        text = "".join(f' {k}="{_esc_attr(v)}"' for k, v in attrs.items())
        self._emit(f"<{tag}{text}/>" if tag in VOID else f"<{tag}{text}>")

    def _text(self, data: str) -> None:
        self._emit(_esc_text(data))

    def _closed(self, tag: str) -> None:
        if tag not in VOID:
            self._emit(f"</{tag}>")
        while self.captures and self.captures[-1][0] == len(self.stack):
            _, name, parts = self.captures.pop()
            self.fragments[name].append("".join(parts))

    def finish(self) -> str:
        super().finish()
        return "<doc>" + "".join(self.out) + "</doc>"


class Paths:
    """The paths that a kind of page, or a block of one, is read for.

    Each path that :func:`xp` asks for gets a place in ``column``, where :func:`read_pages` puts what it finds.
    Paths end in ``/text()``, ``/@name`` or at an element; ``(path)[n]`` takes the n-th element, ``|`` joins paths.
    """

    def __init__(self, column: Column):
        self.column = column
        self.places: dict[str, int] = {}

    def values(self, path: str) -> Column:
        return F.get(self.column, self.places.setdefault(path, len(self.places)))

    def rules(self) -> tuple[int, dict[str, list]]:
        """The number of paths, and by the tag that each ends at: (place, steps, n, text, attribute)."""
        by_tag = defaultdict(list)
        for path, place in self.places.items():
            for part in path.split(" | "):
                m = _VALUE.fullmatch(part)
                steps = parse_block_path(m["numbered"] or m["path"])
                by_tag[steps[-1][1]].append((place, steps, int(m["nth"] or 0), m["text"], m["attribute"]))
        return len(self.places), dict(by_tag)


class _Scope:
    """What is found from one element of the stack on: the page, or a block."""

    def __init__(self, base: int, rules: tuple[int, dict[str, list]]):
        self.base, self.rules = base, rules[1]
        self.found: list[list[str]] = [[] for _ in range(rules[0])]
        self.seen: dict[int, int] = defaultdict(int)


class _Reader(_Markup):
    """Collects the values of paths, as ``xpath`` finds them in the page written as XML."""

    def __init__(self, rules, block: list | None = None, block_rules=None):
        super().__init__()
        self.scopes = [_Scope(0, rules)]
        self.block, self.block_rules = block, block_rules
        self.blocks: list[list[list[str]]] = []
        self.pending: list[str] = []
        # For each open element, the lists that its own texts go to.
        self.wanted: list[list[list[str]]] = []

    def _end_text(self) -> None:
        if self.pending:
            # An XML parser reads every kind of line break as one.
            text = _BAD_XML.sub("", "".join(self.pending)).replace("\r\n", "\n").replace("\r", "\n")
            self.pending = []
            if text:
                for values in self.wanted[-1]:
                    values.append(text)

    def _opened(self, tag: str, attrs: dict) -> None:
        self._end_text()
        if self.block and _matches(self.stack, self.block):
            self.scopes.append(_Scope(len(self.stack) - 1, self.block_rules))
        wanted = []
        for scope in self.scopes:
            for place, steps, nth, text, attribute in (*scope.rules.get(tag, ()), *scope.rules.get("*", ())):
                if not _matches(self.stack[scope.base:] if scope.base else self.stack, steps):
                    continue
                if nth:
                    scope.seen[place] += 1
                    if scope.seen[place] != nth:
                        continue
                if text:
                    wanted.append(scope.found[place])
                elif not attribute:
                    scope.found[place].append("")
                elif attribute in attrs:
                    scope.found[place].append(_BAD_XML.sub("", attrs[attribute]))
        self.wanted.append(wanted)

    def _text(self, data: str) -> None:
        if self.wanted and self.wanted[-1]:
            self.pending.append(data)

    def _closed(self, tag: str) -> None:
        self._end_text()
        self.wanted.pop()
        if len(self.scopes) > 1 and self.scopes[-1].base == len(self.stack):
            self.blocks.append(self.scopes.pop().found)


def repair_html(html: str | None, blocks: dict[str, list] | None = None) -> tuple[str | None, dict]:
    """Well-formed XML of an HTML page (wrapped in ``<doc>``) and the captured blocks.

    Both are null for a null page, and for one that the tokenizer gives up on: part of a page is never
    taken for the whole.
    """
    blocks = blocks or {}
    if html is None:
        return None, {k: None for k in blocks}
    p = _Repair(blocks)
    try:
        p.feed(html)
        xml = p.finish()
    except (AssertionError, ValueError):
        return None, {k: None for k in blocks}
    return xml, p.fragments


def to_xml(pages: DataFrame, blocks: dict[str, str] | None = None, keep_html: bool = False) -> DataFrame:
    """Add ``xml`` (repaired page) and one ``array<string>`` column per block path.

    Filter pages *before* this step: Catalyst cannot push predicates through it.
    When the input has fewer partitions than the cluster has cores (for example
    one large row group), it is spread round-robin first so the repair runs in
    parallel.
    """
    blocks = blocks or {}
    parsed = {k: parse_block_path(v) for k, v in blocks.items()}

    def read(html: str | None, _) -> list:
        xml, fragments = repair_html(html, parsed)
        return [xml, *(fragments[k] for k in parsed)]

    return _map_pages(pages, {"xml": "string"} | {k: "array<string>" for k in blocks}, read, keep_html)


def read_pages(pages: DataFrame, paths: dict[str, Paths], blocks: dict[str, tuple[str, Paths]] | None = None) -> DataFrame:
    """Add ``found`` and ``blocks``: the values on each page of the paths that its website is read for.

    ``paths`` and ``blocks`` are by website; a block is a path and what is read within each element there. Build all
    columns that use the paths before this step. Both columns are null where :func:`repair_html` gives none.
    """
    rules = {site: p.rules() for site, p in paths.items()}
    inner = {site: (parse_block_path(path), p.rules()) for site, (path, p) in (blocks or {}).items()}

    def read(html: str | None, website: str) -> list:
        if html is None:
            return [None, None]
        reader = _Reader(rules.get(website, (0, {})), *inner.get(website, ()))
        try:
            reader.feed(html)
            reader.finish()
        except (AssertionError, ValueError):
            return [None, None]
        return [reader.scopes[0].found, reader.blocks]

    return _map_pages(pages, {"found": "array<array<string>>", "blocks": "array<array<array<string>>>"}, read)


def _map_pages(pages: DataFrame, added: dict[str, str], read: Callable[[str | None, str], list],
               keep_html: bool = False) -> DataFrame:
    """Add the columns ``added`` (name and type) that ``read(html, website)`` gives for each page."""
    spark = pages.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(PAGES_PER_BATCH))
    pages = spread(pages)
    kept = [f for f in pages.schema.fields if keep_html or f.name != "html"]
    names, has_site = [f.name for f in kept], "website" in pages.columns
    schema = T.StructType([*kept, *T.StructType.fromDDL(", ".join(f"{k} {v}" for k, v in added.items())).fields])

    def arrow_type(name: str) -> pa.DataType:
        return pa.list_(arrow_type(name[6:-1])) if name.startswith("array<") else pa.string()

    def run(batches):
        for b in batches:
            sites = b.column("website").to_pylist() if has_site else [None] * b.num_rows
            rows = [read(h, site) for h, site in zip(b.column("html").to_pylist(), sites)]
            columns = [pa.array([r[i] for r in rows], arrow_type(kind)) for i, kind in enumerate(added.values())]
            yield pa.RecordBatch.from_arrays([*(b.column(n) for n in names), *columns], names=[*names, *added])

    return pages.mapInArrow(run, schema)


# Selection helpers --------------------------------------------------------

def xp(xml, path: str):
    """All string values of an XPath (text or attribute nodes) as an array; ``xml`` is a column or :class:`Paths`."""
    return xml.values(path) if isinstance(xml, Paths) else F.xpath(xml, F.lit(path))


def xp_first(xml, path: str):
    """First value of an XPath, NULL when nothing matches."""
    return F.try_element_at(xp(xml, path), F.lit(1))


def xp_nth(xml, path: str, n: int):
    """n-th value (0-based; negative counts from the end), NULL when absent."""
    return F.try_element_at(xp(xml, path), F.lit(n + 1 if n >= 0 else n))


def xp_exists(xml, path: str):
    return F.size(xml.values(path)) > 0 if isinstance(xml, Paths) else F.xpath_boolean(xml, F.lit(path))


def explode_blocks(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """One row per captured fragment of ``column``, with its 0-based position ``pos``."""
    return df.select(*keep, F.posexplode(column).alias("pos", "frag")).withColumn("pos", F.col("pos").cast("int"))
