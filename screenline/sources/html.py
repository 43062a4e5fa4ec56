"""A small reader of HTML pages, built on a regular-expression tokenizer, for use inside Arrow tasks.

It handles void and unclosed tags, entities, comments and script text, and matches the
simple selectors the page rules use: ``tag``, ``.class``, ``tag.class``, ``[attr]``,
``[class*=part]`` and comma-separated lists of these. Text follows the familiar
``get_text(strip=True)`` rule: each text node is stripped and the pieces are joined with no
separator. Comments are not text.

A page is kept as flat lists in document order, not as a tree of objects: an element's
descendants and its text are then ranges. Equal start tags share one :class:`Tag`, whose
attributes are read only when a rule asks for them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from html import unescape

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
# Elements whose content is no text of the elements around them.
HIDDEN = {"script", "style", "template"}


class Tag:
    """A start tag as written in the page."""
    __slots__ = ("name", "source", "opens", "_attrs", "_classes")

    def __init__(self, name: str, source: str = ""):
        self.name = name
        self.source = source
        self.opens = name not in VOID and name not in _RAW_TEXT and not _closes(source)
        self._attrs = self._classes = None

    @property
    def attrs(self) -> dict:
        if self._attrs is None:
            self._attrs = _attributes(self.source)
        return self._attrs

    @property
    def classes(self) -> list:
        if self._classes is None:
            # Most tags have no class; their attributes need not be read to see that.
            self._classes = (self.attrs.get("class") or "").split() if "class" in self.source.lower() else []
        return self._classes


class Page:
    """Elements and text pieces in document order; element 0 is the root.

    Element ``i`` holds the elements from ``i + 1`` up to ``ends[i]`` and the text pieces from
    ``text_starts[i]`` up to ``text_ends[i]``.
    """
    __slots__ = ("tags", "ends", "texts", "text_starts", "text_ends", "hidden", "_named", "_places")

    def __init__(self):
        self.tags, self.ends, self.text_starts, self.text_ends = [Tag("#root")], [1], [0], [0]
        self.texts: list[str] = []
        self.hidden: list[int] = []
        self._named: dict[str, list[Tag]] | None = None
        self._places: dict[Selector, list[int]] = {}

    def places(self, selector: "Selector") -> list[int]:
        """The elements that ``selector`` matches."""
        found = self._places.get(selector)
        if found is None:
            if self._named is None:
                self._named = {}
                for tag in set(self.tags):
                    self._named.setdefault(tag.name, []).append(tag)
            match = selector.matches
            hits = {tag for name in selector.names or self._named for tag in self._named.get(name, ())
                    if (tag.source or not selector.attributed) and match(tag)}
            found = self._places[selector] = [i for i, tag in enumerate(self.tags) if tag in hits] if hits else []
        return found


class Node:
    """One element of a page."""
    __slots__ = ("page", "place")

    def __init__(self, page: Page, place: int):
        self.page = page
        self.place = place

    @property
    def children(self) -> list:
        """Child elements and text pieces in document order."""
        page, i = self.page, self.place
        found, text, child = [], page.text_starts[i], i + 1
        while child < page.ends[i]:
            found += page.texts[text:page.text_starts[child]]
            found.append(Node(page, child))
            text, child = page.text_ends[child], page.ends[child]
        return found + page.texts[text:page.text_ends[i]]

    def text(self) -> str:
        """Each text node stripped, the non-empty pieces joined with no separator."""
        page, i = self.page, self.place
        start, end, pieces = page.text_starts[i], page.text_ends[i], []
        if page.hidden:
            for h in page.hidden[bisect_left(page.hidden, i + 1):bisect_left(page.hidden, page.ends[i])]:
                pieces += page.texts[start:page.text_starts[h]]
                start = max(start, page.text_ends[h])
        return "".join([s.strip() for s in pieces + page.texts[start:end]])

    def select(self, selector: "Selector") -> list:
        """The descendants that match, in document order."""
        page, places = self.page, self.page.places(selector)
        first = bisect_left(places, self.place + 1)
        return [Node(page, i) for i in places[first:bisect_left(places, page.ends[self.place], first)]]

    def select_one(self, selector: "Selector"):
        """The first descendant that matches, or None."""
        places = self.page.places(selector)
        first = bisect_left(places, self.place + 1)
        if first < len(places) and places[first] < self.page.ends[self.place]:
            return Node(self.page, places[first])
        return None

    def get(self, name: str):
        return self.page.tags[self.place].attrs.get(name)


# One markup token: a comment, a declaration, a processing instruction, an end tag, or a start
# tag with its attribute text. Only after "=" does a quote open a value, which may hold ">".
_TOKEN = re.compile(r"""<(?:/([a-zA-Z][^\t\n\r\f />]*)[^>]*>"""
                    r"""|([a-zA-Z][^\t\n\r\f />]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*)>"""
                    r"""|!--.*?(?:--!?>|\Z)|![^>]*>|\?[^>]*>)""", re.S)
_ATTR = re.compile(r"""([^\s/>][^\s/=>]*)(?:\s*=+\s*("[^"]*"|'[^']*'|(?!['"])[^>\s]*))?""")
# Elements whose content is raw text up to their end tag.
_RAW_TEXT = {"script": re.compile(r"</script\s*>", re.I), "style": re.compile(r"</style\s*>", re.I)}


def _attributes(text: str) -> dict:
    attrs = {}
    for key, value in _ATTR.findall(text):
        if value and value[0] in "'\"" and len(value) > 1 and value[-1] == value[0]:
            value = value[1:-1]
        attrs.setdefault(key.lower(), unescape(value) if "&" in value else value)
    return attrs


def _closes(text: str) -> bool:
    """Whether a slash after the attributes closes the element (one inside an unquoted value doesn't)."""
    if not text or text[-1] not in "/>" and not text[-1].isspace():
        return False
    end = 0
    for m in _ATTR.finditer(text):
        end = m.end()
    return "/" in text[end:]


def parse(html: str) -> Node:
    """The root of the page ``html``; malformed markup never raises.

    Tag and attribute names are lower-cased, entities are decoded in text and attribute values,
    comments and declarations are dropped, script and style content is kept as raw text, void
    elements never open, and an end tag closes the nearest open element of its name (a stray
    one is ignored).
    """
    page = Page()
    tags, ends, texts, text_starts, text_ends = page.tags, page.ends, page.texts, page.text_starts, page.text_ends
    stack = [0]
    unclosed = Counter()    # open elements by name, so that a stray end tag needs no search
    known = {}              # start tags by their markup, names of end tags by theirs
    decode = unescape if "&" in html else str
    pos, n = 0, len(html)
    # No tag ends after the last ">", so none is looked for there.
    last = html.rfind(">") + 1
    while True:
        for m in _TOKEN.finditer(html, pos, max(pos, last)):
            start, end = m.span()
            if start > pos:
                texts.append(decode(html[pos:start]))
            pos = end
            token = m[0]
            tag = known.get(token)
            if tag is None:
                end_name, start_name, source = m.groups()
                if end_name is not None:
                    tag = end_name.lower()
                elif start_name is not None:
                    tag = Tag(start_name.lower(), source)
                elif token.startswith("<!--") and not token.endswith(("-->", "--!>")):
                    pos = n
                    break
                else:
                    continue
                known[token] = tag
            if tag.__class__ is str:
                while unclosed[tag]:
                    i = stack.pop()
                    ends[i], text_ends[i] = len(tags), len(texts)
                    closing = tags[i].name
                    unclosed[closing] -= 1
                    if closing == tag:
                        break
                continue
            i, text = len(tags), len(texts)
            tags.append(tag)
            ends.append(i + 1)
            text_starts.append(text)
            text_ends.append(text)
            if tag.name in HIDDEN:
                page.hidden.append(i)
            if tag.opens:
                stack.append(i)
                unclosed[tag.name] += 1
            elif tag.name in _RAW_TEXT:
                close = _RAW_TEXT[tag.name].search(html, pos)
                body_end = close.start() if close else n
                if body_end > pos:
                    texts.append(html[pos:body_end])
                    text_ends[i] += 1
                pos = close.end() if close else n
                break
        else:
            break
    if pos < n:
        texts.append(decode(html[pos:]))
    for i in stack:
        ends[i], text_ends[i] = len(tags), len(texts)
    return Node(page, 0)


_SIMPLE = re.compile(r"^(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)?(?P<rest>(?:\.[\w-]+|\[[^\]]+\])*)$")
_PART = re.compile(r"\.([\w-]+)|\[([^\]=*~^$|]+)(?:(\*?=)[\"']?([^\"'\]]*)[\"']?)?\]")


class _Simple:
    __slots__ = ("tag", "classes", "has_attrs", "attr_equals", "attr_contains")

    def __init__(self, text: str):
        m = _SIMPLE.match(text.strip())
        if not m:
            raise ValueError(f"unsupported selector: {text!r}")
        self.tag = (m.group("tag") or "").lower() or None
        self.classes, self.has_attrs, self.attr_equals, self.attr_contains = [], [], [], []
        for cls, attr, op, value in _PART.findall(m.group("rest")):
            if cls:
                self.classes.append(cls)
            elif op == "*=":
                self.attr_contains.append((attr.strip(), value))
            elif op == "=":
                self.attr_equals.append((attr.strip(), value))
            else:
                self.has_attrs.append(attr.strip())

    def matches(self, tag: Tag) -> bool:
        if self.tag and tag.name != self.tag:
            return False
        for c in self.classes:
            if c not in tag.classes:
                return False
        for a in self.has_attrs:
            if a not in tag.attrs:
                return False
        for a, v in self.attr_equals:
            if tag.attrs.get(a) != v:
                return False
        for a, v in self.attr_contains:
            if v not in (tag.attrs.get(a) or "") or not v:
                return False
        return True


class Selector:
    """A comma-separated list of simple selectors; a node matches if any part does."""

    def __init__(self, text: str):
        self.text = text
        self.parts = [_Simple(p) for p in text.split(",") if p.strip()]
        # The element names it can match (None: any), and whether it takes only elements with attributes.
        self.names = {p.tag for p in self.parts} if all(p.tag for p in self.parts) else None
        self.attributed = all(p.classes or p.has_attrs or p.attr_equals or p.attr_contains for p in self.parts)
        if len(self.parts) == 1:
            self.matches = self.parts[0].matches

    def matches(self, tag: Tag) -> bool:
        for p in self.parts:
            if p.matches(tag):
                return True
        return False
