"""A small, lenient HTML tree and CSS-selector matcher for saved pages.

Only what the page extractors need: a tree built with the standard library's
``html.parser`` (entities decoded, unclosed and stray tags tolerated, truncated
pages keep what they hold) and selectors made of tag names, ``.class``,
``[attr]``, ``[attr=v]`` and ``[attr*=v]`` parts joined by descendant (space) or
child (``>``) combinators. It runs inside Arrow-batched Python tasks, one page at
a time.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "order", "classes")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None", order: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.order = order
        self.classes = set((attrs.get("class") or "").split())

    def text(self) -> str:
        """All descendant text, concatenated in document order."""
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
                continue
            stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self):
        """Descendant elements in document order (not including self)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def get(self, name: str):
        return self.attrs.get(name)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None, 0)
        self.cur = self.root
        self.count = 0

    def handle_starttag(self, tag, attrs):
        self.count += 1
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur, self.count)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.count += 1
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur, self.count)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    """Parse a page leniently; broken markup gives the elements it holds."""
    b = _Builder()
    try:
        b.feed(html)
        b.close()
    except Exception:
        pass
    return b.root


_PART = re.compile(
    r"""\.(?P<cls>[\w-]+)|\[(?P<attr>[\w-]+)\s*(?:(?P<op>\*=|=)\s*(?P<q>['"]?)(?P<val>.*?)(?P=q))?\s*\]"""
)


class _Compound:
    __slots__ = ("tag", "classes", "attrs")

    def __init__(self, text: str):
        m = re.match(r"[a-zA-Z][a-zA-Z0-9-]*|\*", text)
        self.tag = None
        pos = 0
        if m:
            self.tag = None if m.group(0) == "*" else m.group(0).lower()
            pos = m.end()
        self.classes: list[str] = []
        self.attrs: list[tuple] = []
        while pos < len(text):
            p = _PART.match(text, pos)
            if not p:
                raise ValueError(f"unsupported selector part: {text[pos:]!r}")
            if p.group("cls"):
                self.classes.append(p.group("cls"))
            else:
                self.attrs.append((p.group("attr"), p.group("op"), p.group("val")))
            pos = p.end()

    def matches(self, node: Node) -> bool:
        if self.tag and node.tag != self.tag:
            return False
        for c in self.classes:
            if c not in node.classes:
                return False
        for name, op, val in self.attrs:
            v = node.attrs.get(name)
            if v is None:
                return False
            if op == "=" and v != val:
                return False
            if op == "*=" and (val == "" or val not in v):
                return False
        return True


class Selector:
    """A compiled selector; ``select(scope)`` returns matching descendants of ``scope``."""

    def __init__(self, text: str):
        tokens = re.findall(r"""\[[^\]]*\]|>|\s+|[^\s>\[]+""", text.strip())
        parts: list = []
        buf = ""
        for t in tokens:
            if t == ">" or t.isspace():
                if buf:
                    parts.append(_Compound(buf))
                    buf = ""
                if t == ">":
                    parts.append(">")
                elif parts and parts[-1] != ">":
                    parts.append(" ")
            else:
                buf += t
        if buf:
            parts.append(_Compound(buf))
        cleaned: list = []
        for p in parts:
            if p == " " and cleaned and cleaned[-1] == ">":
                continue
            if p == ">" and cleaned and cleaned[-1] == " ":
                cleaned[-1] = ">"
                continue
            cleaned.append(p)
        self.compounds = cleaned[::2]
        self.combinators = cleaned[1::2]

    def _match_at(self, node: Node, idx: int) -> bool:
        if not self.compounds[idx].matches(node):
            return False
        if idx == 0:
            return True
        comb = self.combinators[idx - 1]
        parent = node.parent
        if comb == ">":
            return parent is not None and parent.tag != "#root" and self._match_at(parent, idx - 1)
        while parent is not None and parent.tag != "#root":
            if self._match_at(parent, idx - 1):
                return True
            parent = parent.parent
        return False

    def matches(self, node: Node) -> bool:
        return self._match_at(node, len(self.compounds) - 1)

    def select(self, scope: Node) -> list[Node]:
        return [n for n in scope.iter() if self.matches(n)]

    def first(self, scope: Node) -> Node | None:
        for n in scope.iter():
            if self.matches(n):
                return n
        return None


_CACHE: dict[str, Selector] = {}


def selector(text: str) -> Selector:
    s = _CACHE.get(text)
    if s is None:
        s = _CACHE[text] = Selector(text)
    return s


def select(scope: Node, text: str) -> list[Node]:
    return selector(text).select(scope)


def first(scope: Node, text: str) -> Node | None:
    return selector(text).first(scope)
