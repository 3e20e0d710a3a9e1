"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text, and those that stand in navigation, forms,
comments and the like go. The first pass decides the others by how much of them
is links, and by length and share of stop words. What is too short to tell stays
open, and the second pass gives it the label of the nearest decided block. Links
around a text tell nothing about it where no text was decided, so a page in any
language and of any length keeps its text. Words in class, id and role tell of a place only as long as the
element that bears them does not hold most of the page's running text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.packing import slices

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he in is it its of on or that the this to was were which will with you "
    "als auch auf aus bei das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "au aux avec dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "al como con del el es esta la las lo los más no para por se su una y".split()
)
MANY_LINKS = 0.5  # share of a block's characters
LONG_BLOCK = 70  # characters
STOP_SHARE = 0.2  # of a block's words
SENTENCE = 5  # words from which the share of stop words tells something
MAX_DEPTH = 512  # of nested elements, as in browsers; deeper ones stand beside each other

SKIPPED = {"script", "style", "noscript", "template", "head", "title", "svg", "annotation", "annotation-xml", "iframe", "object", "canvas", "audio", "video", "map"}
ASIDE = {"nav", "aside", "footer", "form", "button", "select", "textarea", "dialog", "menu", "fieldset"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "ruby",
    "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    "math", "menclose", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup",
    "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics",
}
# Words in class, id or role that mark what is not the article, wherever it stands.
NEVER_TEXT = {
    "ad", "ads", "adbox", "advert", "adverts", "advertisement", "advertising", "banner", "comment", "comments", "commentlist", "consent", "cookie", "cookies", "disqus", "gdpr",
    "login", "modal", "newsletter", "outbrain", "popup", "promo", "promotion", "reply", "replies", "respond", "share", "sharing", "signup", "social", "sponsor", "sponsored", "subscribe", "taboola",
}
# Words that mark the surroundings of an article, unless the article stands inside.
AROUND_TEXT = {
    "breadcrumb", "breadcrumbs", "complementary", "contentinfo", "footer", "header", "masthead", "menu", "nav", "navbar", "navigation", "notice", "pager", "pagination", "related",
    "search", "sidebar", "toolbar", "widget", "alert",
}
# Words of NEVER_TEXT that mark what readers write, which can be longer than the article above it.
DISCUSSION = {"comment", "comments", "commentlist", "disqus", "reply", "replies", "respond"}
# "has-banner", "category-cookies" or "comments-open" tell of a page's layout, subject or state, not what the element is.
TOLD_BEFORE = {"has", "with", "without", "no", "category", "tag"}
TOLD_AFTER = {"open", "closed", "enabled", "disabled", "on", "off"}
_WORD = re.compile(r"[a-z]+")


def naming_words(names: str) -> set[str]:
    """The words of class names, ids and roles that say what an element is."""
    parts = [_WORD.findall(name) for name in names.lower().split()]
    return {word for p in parts if p and not (len(p) > 1 and (p[0] in TOLD_BEFORE or p[-1] in TOLD_AFTER)) for word in p}


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    gone: bool = False
    never: bool = False
    around: bool = False
    discussion: bool = False
    holds_article: bool = False
    holds_text: bool = False

    @property
    def marked(self) -> bool:
        return not self.holds_text and (self.never or self.around and not self.holds_article)


@dataclass(slots=True)
class Block:
    text: str
    links: int
    within: tuple[Element, ...] = field(default=())
    in_article: bool = False
    linked: bool = field(init=False)
    long: bool = field(init=False)
    sentence: bool = field(init=False)
    prose: bool = field(init=False)

    def __post_init__(self) -> None:
        self.linked = self.links / len(self.text) > MANY_LINKS
        self.long = not self.linked and len(self.text) >= LONG_BLOCK
        words = [] if self.linked else [w.strip(".,;:!?$%&*#\"'()") for w in self.text.lower().split()]
        self.sentence = len(words) >= SENTENCE and sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words)
        self.prose = self.long and self.sentence

    @property
    def beside(self) -> bool:
        return any(e.gone or e.marked for e in self.within)


class BlockParser(HTMLParser):
    """Cuts a page into blocks; unclosed and stray tags are taken as browsers take them, roughly."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.links = self.skipping = self.linking = self.articles = 0

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.links, tuple(self.open), self.articles > 0))
            self.parts, self.links = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.parts.append(" ")
            if tag == "hr":
                self.flush()
            return
        if tag not in INLINE:
            self.flush()
            if tag == "body":
                self._close(lambda e: e.tag == "head")
            while self.open and (self.open[-1].tag in INLINE or self.open[-1].tag == "p" or self.open[-1].tag == tag and tag in ("li", "td", "th", "tr", "option", "dt", "dd")):
                self._pop()
        if len(self.open) >= MAX_DEPTH:
            self._pop()
        element = Element(tag)
        if tag not in ("html", "body"):
            hints = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "style", "hidden", "aria-hidden")}
            words = naming_words(" ".join(hints.get(k, "") for k in ("class", "id", "role"))) if hints else set()
            hidden = "hidden" in hints or hints.get("aria-hidden") == "true" or "display:none" in hints.get("style", "").replace(" ", "").lower()
            article = tag in ("article", "main")
            in_article = self.articles > 0
            element.gone = hidden or tag in ASIDE
            element.never = not words.isdisjoint(NEVER_TEXT)
            element.discussion = not words.isdisjoint(DISCUSSION)
            element.around = not article and (not words.isdisjoint(AROUND_TEXT - {"header"} if in_article else AROUND_TEXT) or tag == "header" and not in_article)
            if article and not element.gone and not element.never:
                for outer in self.open:
                    outer.holds_article = True
        self.open.append(element)
        self._count(tag, 1)

    def _count(self, tag: str, change: int) -> None:
        self.skipping += change * (tag in SKIPPED)
        self.linking += change * (tag == "a")
        self.articles += change * (tag in ("article", "main"))

    def _pop(self, at: int = -1) -> None:
        self._count(self.open.pop(at).tag, -1)

    def _close(self, wanted) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if wanted(self.open[i])), None)
        while at is not None and len(self.open) > at:
            self._pop()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
            self._close(lambda e: e.tag == tag)
        elif at := next((i for i in range(len(self.open), 0, -1) if self.open[i - 1].tag == tag), 0):
            self._pop(at - 1)  # what was opened in it goes on

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)
            if self.linking:
                self.links += len(data.strip())


def keep_wrappers(blocks: list[Block]) -> None:
    """Lets words no longer count against elements that hold most of the page's running text.

    Only the outermost marked element around a block is judged, and those in it
    after it has been let off. A notice may hold the only long text of a page of
    short blocks, so an element other than an article needs as many blocks as
    stand free. A discussion is the text of a page only if none stands before it.
    """
    # Each block with its marked elements, the outermost last, and the innermost discussion among them.
    shown = []
    for b in blocks:
        if not any(e.gone for e in b.within):
            marks = [e for e in reversed(b.within) if e.marked]
            shown.append((b, marks, next((e for e in marks if e.discussion), None)))
    while any(marks for _, marks, _ in shown):
        prose: Counter[Element | None] = Counter()
        texts: Counter[Element | None] = Counter()
        leading: set[Element] = set()
        for b, marks, discussion in shown:
            outer = marks[-1] if marks else None
            if outer and outer.discussion:
                if not prose[None]:
                    leading.add(outer)
            elif discussion and not discussion.holds_text:
                continue
            prose[outer] += b.prose * len(b.text)
            texts[outer] += not b.linked
        total = prose.total()
        written = total - sum(n for e, n in prose.items() if e and e.discussion)
        most = {
            e for e, n in prose.items()
            if e and not e.discussion and 2 * n > (written if e.around else total) and (e.tag in ("article", "main") or texts[e] >= texts[None])
        }
        if not most and 2 * sum(prose[e] for e in leading) > total:
            most = leading
        if not most:
            return
        for e in most:
            e.holds_text = True
        for _, marks, _ in shown:
            if marks and marks[-1].holds_text:
                marks.pop()


def first_pass(block: Block) -> bool | None:
    """True for text of the article, False for anything else, None where that is open, as for links within an article."""
    if block.linked:
        return None if block.in_article else False
    return True if block.long or block.sentence else None


def second_pass(labels: list[bool | None]) -> list[bool]:
    """Open blocks take the label of the nearest decided one, of two equally near ones True; with none decided all are kept."""
    far = len(labels) + 1
    best = [(0, not label) if label is not None else (far, False) for label in labels]
    for order in (range(1, len(labels)), range(len(labels) - 2, -1, -1)):
        for i in order:
            distance, bad = best[i - order.step]
            best[i] = min(best[i], (distance + 1, bad))
    return [not bad for _, bad in best]


def extract(html: str) -> str:
    """The blocks of the main text in page order, one on a line; empty if there are none.

    Where a page marks its article, nothing outside it is taken and open blocks
    look for neighbours inside it alone.
    """
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.flush()
    blocks = parser.blocks
    if not any(b.prose for b in blocks):  # in none of the languages whose stop words are known
        for b in blocks:
            b.prose = b.long
    keep_wrappers(blocks)
    # What stands beside the text tells nothing about the short blocks next to it.
    blocks = [b for b in blocks if not b.beside]
    if any(b.in_article for b in blocks):
        blocks = [b for b in blocks if b.in_article]
    labels = [first_pass(b) for b in blocks]
    if not any(labels):
        labels = [None if b.linked and b.in_article else not b.linked for b in blocks]
    return "\n".join(b.text for b, keep in zip(blocks, second_pass(labels)) if keep)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """page_id, url and text of every row; null and empty pages have the empty text. Other columns are not read."""
    plain = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2, 8 << 20):
                texts = [extract(h) if h else "" for h in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in plain.schema}
    return plain.mapInArrow(read, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
