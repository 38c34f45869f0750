"""Pull the few fields the engine needs out of a captured HTML page.

Card listing ids live in the *parent* of the card element, so pages are read
as a tree of open elements rather than matched with patterns.  The element
handlers live in :class:`PageFieldParser`, a standard-library ``html.parser``
subclass; :func:`fast_parse_page` feeds the same handlers from one regular
expression pass over the tags, which is about twice as fast and gives the same
fields (the tests compare the two on every sample page).  Parsing runs inside
``mapInArrow`` on executors, one Arrow batch at a time; everything downstream
of it is built-in Spark expressions.

Field rules:

* element text is its text nodes concatenated, runs of white space made one
  space, trimmed;
* ``title`` is the first ``title`` element's text; ``h1s`` the texts of all
  ``h1`` elements in document order;
* ``has_summary`` is whether any element has test id ``summary``;
  ``summary_text`` the text of the first ``h1`` with that test id;
* ``card_keys`` holds, for each element whose test id starts with
  ``listing-card-wrapper``, its parent's test id (``None`` when the parent has
  none);
* ``price_text`` is the text of the first ``div`` with the price test id;
* ``features`` holds, for each feature ``span`` inside the first features
  wrapper ``div``, its non-blank text nodes, trimmed and joined by newlines;
  ``None`` when there is no wrapper; ``wrappers`` counts the wrappers;
* ``has_tag`` is whether a listing-tag ``span`` exists.

Test ids match case-sensitively.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa

from leaseline.profile import DEFAULT_PROFILE, SiteProfile


# HTML elements that never have an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

FIELD_SCHEMA = pa.schema(
    [
        ("title", pa.string()),
        ("h1s", pa.list_(pa.string())),
        ("has_summary", pa.bool_()),
        ("summary_text", pa.string()),
        ("card_keys", pa.list_(pa.string())),
        ("price_text", pa.string()),
        ("features", pa.list_(pa.string())),
        ("wrappers", pa.int32()),
        ("has_tag", pa.bool_()),
    ]
)


def element_text(parts: list[str]) -> str:
    return " ".join("".join(parts).split())


class _Collector:
    __slots__ = ("role", "parts")

    def __init__(self, role: str) -> None:
        self.role = role
        self.parts: list[str] = []


class _Element:
    __slots__ = ("tag", "testid", "collectors")

    def __init__(self, tag: str, testid: str | None) -> None:
        self.tag = tag
        self.testid = testid
        self.collectors: list[_Collector] = []


class PageFieldParser(HTMLParser):
    """One pass over a page, keeping only the elements the fields need."""

    def __init__(self, profile: SiteProfile = DEFAULT_PROFILE) -> None:
        super().__init__(convert_charrefs=True)
        self.profile = profile
        self.stack: list[_Element] = []
        self.active: list[_Collector] = []
        self.title: str | None = None
        self.h1s: list[str] = []
        self.has_summary = False
        self.summary_text: str | None = None
        self.card_keys: list[str | None] = []
        self.price_text: str | None = None
        self.features: list[str] | None = None
        self.wrappers = 0
        self.has_tag = False
        self._in_first_wrapper = 0
        self._first_wrapper_done = False

    def handle_starttag(self, tag, attrs):
        testid = None
        for name, value in attrs:
            if name == "data-testid":
                testid = value
                break
        element = _Element(tag, testid)
        p = self.profile
        if testid is not None:
            if testid == p.summary_id:
                self.has_summary = True
            if testid.startswith(p.card_prefix):
                parent = self.stack[-1].testid if self.stack else None
                self.card_keys.append(parent)
            if tag == "span" and testid == p.tag_id:
                self.has_tag = True
            if tag == "div" and testid == p.features_wrapper_id:
                self.wrappers += 1
                if not self._first_wrapper_done and not self._in_first_wrapper:
                    self._in_first_wrapper = 1
                    self.features = []
                    element.collectors.append(_Collector("wrapper"))
            if tag == "span" and testid == p.feature_id and self._in_first_wrapper:
                element.collectors.append(_Collector("feature"))
            if tag == "div" and testid == p.price_id and self.price_text is None:
                element.collectors.append(_Collector("price"))
        if tag == "title" and self.title is None:
            element.collectors.append(_Collector("title"))
        if tag == "h1":
            element.collectors.append(_Collector("summary" if testid == p.summary_id else "h1"))
        if tag in VOID_ELEMENTS:
            return
        self.stack.append(element)
        self.active.extend(element.collectors)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag == tag:
                break
        else:
            return
        while len(self.stack) > depth:
            self._close(self.stack.pop())

    def handle_data(self, data):
        for collector in self.active:
            collector.parts.append(data)

    def _close(self, element: _Element) -> None:
        for collector in element.collectors:
            self.active.remove(collector)
            role = collector.role
            if role == "title":
                if self.title is None:
                    self.title = element_text(collector.parts)
            elif role == "h1":
                self.h1s.append(element_text(collector.parts))
            elif role == "summary":
                text = element_text(collector.parts)
                self.h1s.append(text)
                if self.summary_text is None:
                    self.summary_text = text
            elif role == "price":
                if self.price_text is None:
                    self.price_text = element_text(collector.parts)
            elif role == "feature":
                lines = [p.strip() for p in collector.parts if p.strip()]
                if self.features is not None:
                    self.features.append("\n".join(lines))
            elif role == "wrapper":
                self._in_first_wrapper = 0
                self._first_wrapper_done = True

    def finish(self) -> dict:
        self.close()
        while self.stack:
            self._close(self.stack.pop())
        return self.result()

    def result(self) -> dict:
        return {
            "title": self.title,
            "h1s": self.h1s,
            "has_summary": self.has_summary,
            "summary_text": self.summary_text,
            "card_keys": self.card_keys,
            "price_text": self.price_text,
            "features": self.features,
            "wrappers": self.wrappers,
            "has_tag": self.has_tag,
        }


# One token of markup: a comment, a start or end tag (attributes may hold
# quoted '>'), or a declaration / processing instruction.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([A-Za-z][^\t\n\f\r />\x00]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<![^>]*>|<\?[^>]*>",
    re.S,
)
_ATTR = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
# Elements whose content is raw text up to their end tag.
_RAW_TEXT = frozenset(("script", "style"))


def _testid(attrs: str) -> str | None:
    if "testid" not in attrs.lower():
        return None
    for m in _ATTR.finditer(attrs):
        if m.group(1).lower() == "data-testid":
            value = m.group(2) if m.group(2) is not None else m.group(3)
            if value is None:
                value = m.group(4)
            return unescape(value) if value and "&" in value else (value or "")
    return None


def fast_parse_page(body: str | None, profile: SiteProfile = DEFAULT_PROFILE) -> dict:
    """Same fields as :func:`parse_page`, from a single regex pass over the tags.

    The tag handlers are those of :class:`PageFieldParser`; only tokenising
    differs, which skips the standard parser's per-tag bookkeeping.
    """
    if body is None:
        return dict(EMPTY_FIELDS)
    parser = PageFieldParser(profile)
    pos, n = 0, len(body)
    search = _TOKEN.search
    while pos < n:
        m = search(body, pos)
        end = m.start() if m else n
        if end > pos and parser.active:
            text = body[pos:end]
            parser.handle_data(unescape(text) if "&" in text else text)
        if not m:
            break
        pos = m.end()
        name = m.group(2)
        if name is None:
            continue
        tag = name.lower()
        if m.group(1):
            parser.handle_endtag(tag)
            continue
        attrs = m.group(3) or ""
        testid = _testid(attrs)
        pairs = [("data-testid", testid)] if testid is not None else []
        if attrs.rstrip().endswith("/"):
            parser.handle_startendtag(tag, pairs)
        else:
            parser.handle_starttag(tag, pairs)
            if tag in _RAW_TEXT:
                close = re.compile(r"</" + tag + r"\s*>", re.I).search(body, pos)
                stop = close.start() if close else n
                if parser.active and stop > pos:
                    parser.handle_data(body[pos:stop])
                if close:
                    parser.handle_endtag(tag)
                pos = close.end() if close else n
    while parser.stack:
        parser._close(parser.stack.pop())
    return parser.result()


EMPTY_FIELDS = {
    "title": None,
    "h1s": [],
    "has_summary": False,
    "summary_text": None,
    "card_keys": [],
    "price_text": None,
    "features": None,
    "wrappers": 0,
    "has_tag": False,
}


def parse_page(body: str | None, profile: SiteProfile = DEFAULT_PROFILE) -> dict:
    """Fields of one page; a missing body gives empty fields."""
    if body is None:
        return dict(EMPTY_FIELDS)
    parser = PageFieldParser(profile)
    parser.feed(body)
    return parser.finish()


#: Pages parsed at a time, so that memory does not grow with the size of Spark's batches.
PAGES_AT_ONCE = 200


def parse_batches(batches, passthrough: list[str], profile: SiteProfile = DEFAULT_PROFILE):
    """``mapInArrow`` body: replace ``body`` by the page fields, few pages at a time."""
    for whole in batches:
        for start in range(0, whole.num_rows, PAGES_AT_ONCE):
            batch = whole.slice(start, PAGES_AT_ONCE)
            rows = [fast_parse_page(b.as_py(), profile) for b in batch.column("body")]
            columns = [batch.column(name) for name in passthrough]
            fields = [
                pa.array([r[f.name] for r in rows], type=f.type) for f in FIELD_SCHEMA
            ]
            yield pa.RecordBatch.from_arrays(
                columns + fields, names=passthrough + FIELD_SCHEMA.names
            )
