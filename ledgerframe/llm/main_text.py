"""Extracts the main text of web pages.

A page becomes a tree of block elements.  Boosted trees judge each element by
its kind, attribute words, depth, text density, links and siblings: is it
main text, boilerplate, or only a frame around both?  The choices are then
made together: inside boilerplate everything is boilerplate, inside main text
nothing is a frame, and the most probable consistent labelling wins.

The trees learn from generated pages whose layout and labels are known.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.boosted_trees import BoostedTrees
from ledgerframe.llm.text_arrays import slices

FRAME, MAIN, BOILERPLATE = 0, 1, 2

#: Elements whose content is never text of the page: those that hold plain
#: characters up to their end tag, and those that hold elements.
_RAW = {"script", "style", "title", "iframe", "textarea"}
_HIDDEN = {"noscript", "template", "select", "svg", "object", "button"}
#: On the stack: text counts; it is hidden; it is hidden up to the next block.
_SHOWN, _CLOSED, _UNCLOSED = 0, 1, 2
_KINDS = [
    {"nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"}, {"article", "main"},
    {"p", "pre", "blockquote", "figure", "figcaption", "address", "details", "summary"},
    {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl"}, {"li", "dt", "dd"},
    {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"div", "section", "body", "html", "center", "hr"},
]
_KIND = {tag: k for k, tags in enumerate(_KINDS) for tag in tags}
_VOID = {"hr"}
#: A start tag of the key ends an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_POOR = set("ad ads advert advertisement banner promo sponsor sponsored nav navbar navigation menu breadcrumb breadcrumbs sidebar "
            "aside widget footer header masthead cookie consent notice popup modal newsletter subscribe share sharing social "
            "related recommended comment comments reply replies discussion login signup search toolbar pagination tags".split())
_RICH = set("article content main post entry story text body prose".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_LABEL = re.compile(r'data-label="(\d)"')


def _closed(source: str, tag: str) -> set[int]:
    """Where the elements named ``tag`` begin that have an end tag of their own."""
    begun, closed = [], set()
    for m in re.compile(f"<(/?){tag}(?![a-z0-9:-])", re.IGNORECASE).finditer(source):
        if not m[1]:
            begun.append(m.start())
        elif begun:
            closed.add(begun.pop())
    return closed


class Page:
    """Block elements in page order, and the text blocks with their element."""

    def __init__(self, source: str, labelled: bool = False):
        self.kind, self.parent, self.depth, self.poor, self.rich = [7], [-1], [0], [0], [0]
        self.chars, self.linked, self.tags, self.begin = [0], [0], [1], [0]
        self.label = [FRAME]
        self.blocks: list[tuple[int, str]] = []
        stack: list[tuple[str, int, int]] = [("", 0, _SHOWN)]
        closed: dict[str, set[int]] = {}
        line: list[str] = []
        links, at = 0, 0

        def flush() -> None:
            text = " ".join(html.unescape("".join(line)).split())
            line.clear()
            if text:
                self.blocks.append((stack[-1][1], text))

        def add(text: str) -> None:
            if stack[-1][2]:
                return
            line.append(text)
            size = len(text)
            self.chars[stack[-1][1]] += size
            if links:
                self.linked[stack[-1][1]] += size

        while m := _TOKEN.search(source, at):
            if m.start() > at:
                add(source[at : m.start()])
            at = m.end()
            if not m[2]:
                continue
            tag = m[2].lower()
            if tag in _RAW:
                if not m[1] and not m[3].endswith("/"):
                    end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(source, at)
                    at = end.end() if end else len(source)
            elif tag in _HIDDEN and not m[1]:
                if not m[3].endswith("/"):
                    if tag not in closed:
                        closed[tag] = _closed(source, tag)
                    stack.append((tag, stack[-1][1], _CLOSED if m.start() in closed[tag] else _UNCLOSED))
            elif tag not in _KIND and tag not in _HIDDEN:
                if stack[-1][2]:
                    continue
                self.tags[stack[-1][1]] += 1
                if tag == "a":
                    links = 0 if m[1] else 1
                elif tag == "br":
                    line.append(" ")
            elif m[1]:
                state = next((s for t, _, s in reversed(stack) if t == tag), None)
                if state is not None:
                    if state == _SHOWN:
                        flush()
                        links = 0
                    while stack.pop()[0] != tag:
                        pass
            else:
                while stack[-1][2] == _UNCLOSED:
                    stack.pop()
                if stack[-1][2]:
                    if tag not in _VOID:
                        stack.append((tag, stack[-1][1], _CLOSED))
                    continue
                flush()
                links = 0
                if stack[-1][0] == "p" or stack[-1][0] in _ENDS.get(tag, ()):
                    stack.pop()
                    if tag == "tr" and stack[-1][0] == "tr":
                        stack.pop()
                if tag in _VOID:
                    continue
                found = [w for a in _ATTRIBUTE.findall(m[3]) for w in _WORD.findall("".join(a).lower())] if m[3] else []
                up = stack[-1][1]
                stack.append((tag, len(self.kind), _SHOWN))
                self.kind.append(_KIND[tag])
                self.parent.append(up)
                self.depth.append(self.depth[up] + 1)
                self.poor.append(sum(w in _POOR for w in found))
                self.rich.append(sum(w in _RICH for w in found))
                self.begin.append(at)
                for counts, first in ((self.chars, 0), (self.linked, 0), (self.tags, 1)):
                    counts.append(first)
                own = _LABEL.search(m[3]) if labelled else None
                self.label.append(int(own[1]) if own else self.label[up])
        if at < len(source):
            add(source[at:])
        flush()
        self.size = max(1, len(source))

    def features(self) -> np.ndarray:
        n = len(self.kind)
        parent = self.parent
        chars, linked, tags = self.chars.copy(), self.linked.copy(), self.tags.copy()
        children, nth, under_poor, under_rich = [0] * n, [0] * n, [0] * n, [0] * n
        for k in range(n - 1, 0, -1):
            up = parent[k]
            chars[up] += chars[k]
            linked[up] += linked[k]
            tags[up] += tags[k]
        for k in range(1, n):
            up = parent[k]
            nth[k] = children[up]
            children[up] += 1
            under_poor[k] = under_poor[up] + (self.poor[up] > 0 or self.kind[up] == 0)
            under_rich[k] = under_rich[up] + (self.rich[up] > 0 or self.kind[up] == 1)
        up = np.maximum(np.array(parent), 0)
        kind, chars, linked, tags = map(np.array, (self.kind, chars, linked, tags))
        siblings = np.array(children)[up]
        return np.column_stack([
            *(kind == k for k in range(len(_KINDS))), self.poor, self.rich, under_poor, under_rich, self.depth,
            np.log1p(chars), linked / np.maximum(chars, 1), chars / tags, children, siblings,
            np.array(nth) / np.maximum(siblings, 1), chars / max(1, chars[0]),
            np.log1p((chars[up] - chars) / np.maximum(siblings - 1, 1)), np.array(self.begin) / self.size, kind[up],
        ]).astype(np.float64)

    def decode(self, score: np.ndarray) -> list[int]:
        """The most probable labels in which children agree with parents."""
        total = score.tolist()
        for k in range(len(total) - 1, 0, -1):
            frame, main, poor = total[k]
            up = total[self.parent[k]]
            up[FRAME] += max(frame, main, poor)
            up[MAIN] += max(main, poor)
            up[BOILERPLATE] += poor
        label = [max(range(3), key=total[0].__getitem__)]
        for k in range(1, len(total)):
            allowed = range(label[self.parent[k]], 3)
            label.append(max(allowed, key=total[k].__getitem__))
        return label

    def text(self, label: list[int]) -> str:
        return "\n\n".join(t for k, t in self.blocks if label[k] == MAIN)


def generated_page(rng: random.Random) -> str:
    """A made-up page; ``data-label`` marks where main text, boilerplate and
    frames begin."""
    words = ["abcdefghiklmnoprstuvwz"[k % 11 : k % 11 + k % 13 % 11 + 1] for k in rng.choices(range(143), k=400)]
    word = lambda: words[int(rng.random() * 400)]

    def line(a: int, b: int) -> str:
        first = int(rng.random() * 200)
        return " ".join(words[first : first + rng.randint(a, b)]) + "..!"[int(rng.random() * 3)]

    link = lambda: f'<a href="/{word()}">{line(1, 4)}</a>'
    mark = lambda k: f'data-label="{k}"'

    def poor(names: str, tags: str) -> str:
        tag = rng.choice(tags.split())
        name = rng.choice(names.split())
        by = "" if tag != "div" and rng.random() < 0.6 else f'{rng.choice(["class", "id"])}="{rng.choice(["", "site-", "block "])}{name}" '
        inner = rng.choice([
            "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(rng.randint(2, 9))) + "</ul>",
            line(3, 25), f"<p>{line(4, 40)}</p>", f"<h3>{line(1, 4)}</h3><p>{line(3, 30)}</p>{link()}",
            f"&copy; {line(2, 12)}", "".join(f"<div><b>{word()}</b><p>{line(3, 60)}</p></div>" for _ in range(rng.randint(1, 5)))])
        return f"<{tag} {by}{mark(BOILERPLATE)}>{inner}</{tag}>"

    top = lambda: rng.choice([poor("nav menu navbar breadcrumbs", "nav nav div ul".replace(" ul", "")), poor("header masthead", "header div"),
                              poor("ad ads banner promo sponsored", "div"), poor("cookie-notice consent notice popup", "div"),
                              poor("search login newsletter", "form div")])
    low = lambda: rng.choice([poor("footer", "footer footer div"), poor("sidebar related widget", "aside div"),
                              poor("comments discussion replies", "section div"), poor("ad share social", "div"),
                              poor("newsletter subscribe", "form div")])
    body = [f"<h{rng.randint(1, 2)}>{line(1, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 9, 20])):
        body.append(rng.choice([
            *[f"<p>{line(1, 120)}</p>"] * 6, f"<p><b>{line(1, 60)}<br>", f"<p>{line(3, 40)} {link()} {line(1, 30)}</p>",
            f"<h2>{line(1, 6)}</h2>", "<ul>" + "".join(f"<li>{line(2, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>",
            f"<blockquote><p>{line(3, 40)}</p></blockquote>", f"<div>{line(4, 80)}</div>",
            f"<table><tr><td>{word()}</td><td>{line(1, 5)}</td></tr></table>"]))
        if rng.random() < 0.06:
            body.append(low())
    if not body:
        body.append(f"<p>{line(1, 60)}</p>")
    tag, name = rng.choice([("article", ""), ("article", ""), ("main", ""), ("div", "content"), ("div", "post-body"), ("div", "article-text"),
                            ("section", "entry-content"), ("div", "story")])
    main = f'<{tag} class="{name}" {mark(MAIN)}>{"".join(body)}</{tag}>' if name else f"<{tag} {mark(MAIN)}>{''.join(body)}</{tag}>"
    for _ in range(rng.choice([0, 0, 1, 2])):
        side = low() if rng.random() < 0.3 else ""
        main = f'<div class="{rng.choice(["wrap", "container", "row", "page"])}" {mark(FRAME)}>{main}{side}</div>'
    parts = [top() for _ in range(rng.randint(0, 3))] + [main] + [low() for _ in range(rng.randint(0, 3))]
    return f"<html><head><title>{line(1, 9)}</title></head><body>{''.join(parts)}</body></html>"


def train(pages: int = 400, seed: int = 3) -> BoostedTrees:
    """Trees learned from ``pages`` generated pages."""
    rng = random.Random(seed)
    made = [Page(generated_page(rng), labelled=True) for _ in range(pages)]
    return BoostedTrees(np.concatenate([p.features() for p in made]), np.concatenate([p.label for p in made]), 3)


def main_texts(sources: list[str | None], model: BoostedTrees) -> list[str]:
    pages = [Page(s or "") for s in sources]
    score = model.log_probabilities(np.concatenate([p.features() for p in pages]))
    at = np.cumsum([len(p.kind) for p in pages])[:-1]
    return [p.text(p.decode(s)) for p, s in zip(pages, np.split(score, at))]


def main_text(source: Column, df: DataFrame, model: BoostedTrees | None = None) -> Column:
    """A column with the main text of every page of ``df``: character
    references decoded, white space within a block one space, blocks in page
    order joined by an empty line.  Null and empty pages, and pages without
    main text, give an empty string."""
    shared = df.sparkSession.sparkContext.broadcast(model or train())

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sources in batches:
            yield pa.array([t for part in slices(sources) for t in main_texts(part.to_pylist(), shared.value)], type=pa.string())

    return extract(source)
