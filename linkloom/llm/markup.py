"""Parse an HTML page into lines of visible text annotated with markup metadata."""

import html
import re
from collections import Counter
from typing import NamedTuple

# HTML tag groups: void elements, elements whose content is not page text, and line-breaking elements.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
PROSE_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th".split())
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body caption center details dialog div dl fieldset figcaption figure footer form header "
    "hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | {
    tag: pair for pair in ({"dd", "dt"}, {"td", "th"}) for tag in pair
}

# Tags, ARIA roles, class/id keywords and captions that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
BOILERPLATE_CAPTION = re.compile(
    r"(\d+ |reader )?(comments?|replies|responses)( \(\d+\))?:?|leave a (comment|reply)|advertisement|sponsored"
    r"|related (articles|posts|stories)",
    re.IGNORECASE,
)

TOKEN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Element:
    """An HTML element spanning lines ``first`` to ``end`` (exclusive)."""

    __slots__ = (
        "tag",
        "parent",
        "block",
        "first",
        "end",
        "is_chrome",
        "is_article",
        "is_hidden",
        "in_link",
    )

    def __init__(
        self, tag: str, raw_attrs: str, parent: "Element | None", first_line: int
    ):
        attrs = (
            {
                name.lower(): "".join(value)
                for name, *value in ATTRIBUTE.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        keywords = (
            map(
                str.lower,
                NAME_WORD.findall(f"{attrs.get('class', '')} {attrs.get('id', '')}"),
            )
            if attrs
            else ()
        )
        self.tag = tag
        self.parent = parent
        self.first = first_line
        self.end = first_line
        self.block = tag if tag in BLOCK_TAGS or parent is None else parent.block
        self.is_chrome = (
            tag in BOILERPLATE_TAGS
            or attrs.get("role") in BOILERPLATE_ROLES
            or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        )
        self.is_article = (
            tag == "article"
            or attrs.get("role") == "article"
            or attrs.get("itemprop") == "articleBody"
        )
        self.is_hidden = (
            "hidden" in attrs
            or "style" in attrs
            and bool(HIDDEN_STYLE.search(attrs["style"]))
        )
        self.is_hidden |= (
            self.is_chrome
            and tag not in BLOCK_TAGS
            or bool(parent and parent.is_hidden)
        )
        self.in_link = tag == "a" and "href" in attrs or bool(parent and parent.in_link)


class Line(NamedTuple):
    """The text between two block boundaries. ``is_link`` is true if link density exceeds two thirds."""

    text: str
    element: Element
    is_link: bool


class Page:
    """A parsed page with its ``title``, ``lines`` in document order, and block ``elements`` in start-tag order.

    Parsing is lenient and runs in linear time. An end tag also closes any open descendants, unmatched
    end tags are ignored, and elements still open at the end of the input are closed.
    """

    def __init__(self, source: str):
        self.title, self.lines, self.elements = "", [], []
        self._open = Element("html", "", None, 0)
        self._n_open = Counter()
        self._texts = []
        self._n_linked = 0
        self._line_element = None
        pos = 0
        while token := TOKEN.search(source, pos):
            if token.start() > pos:
                self._add_text(source[pos : token.start()])
            (is_end_tag, tag, raw_attrs), pos = token.groups(), token.end()
            if not tag:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start(tag, raw_attrs)
            elif not raw_attrs.endswith("/"):
                content_end = (
                    re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
                    .search(source, pos)
                    .start()
                )
                if tag == "title" and not self.title:
                    self.title = source[pos:content_end]
                pos = content_end
        self._add_text(source[pos:])
        self._end_line()
        while self._open.parent:
            self._close()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while self._open.block == "p" or self._open.block in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end(self._open.block)
        elif tag == "br":
            self._texts.append(" ")
        if tag not in VOID and (
            tag in BLOCK_TAGS or tag == "a" or not raw_attrs.endswith("/")
        ):
            self._open = Element(tag, raw_attrs, self._open, len(self.lines))
            self._n_open[tag] += 1
            if tag in BLOCK_TAGS:
                self.elements.append(self._open)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        while self._n_open[tag] and self._close() != tag:
            pass

    def _close(self) -> str:
        element = self._open
        if element.tag in BLOCK_TAGS:
            self._end_line()
        element.end, self._open = len(self.lines), element.parent
        self._n_open[element.tag] -= 1
        return element.tag

    def _add_text(self, text: str) -> None:
        if self._open.is_hidden:
            return
        if "&" in text:
            text = html.unescape(OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._texts.append(text)
        self._line_element = self._line_element or self._open
        self._n_linked += len(text.strip()) if self._open.in_link else 0

    def _end_line(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.lines.append(
                    Line(text, self._line_element, 3 * self._n_linked > 2 * len(text))
                )
            self._texts, self._n_linked, self._line_element = [], 0, None
