"""Split an HTML page into text blocks, dropping boilerplate identified by the markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

IN_MAIN, IN_ARTICLE, NAMED_MAIN = 1, 2, 4

_MAIN_CONTENT_FLAGS = {"main": IN_MAIN, "article": IN_ARTICLE}
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")
_PAGE_LEVEL_TAGS = ("html", "body", "main")
_WRAPPER_DEPTH = 4

# Elements that begin and end a block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that never contain main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog fieldset footer label menu nav object select svg "
    "template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, ("p",)),
    "li": ("p", "li"),
    **dict.fromkeys(["dd", "dt"], ("p", "dd", "dt")),
    **dict.fromkeys(["td", "th"], ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
}
# Keywords in a class, id or role that indicate boilerplate. Main content names must match in full.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_MAIN_CONTENT_NAMES = re.compile(
    "content|(article|entry|main|post|story)([-_]*(body|content|text))?"
)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |leave a )?(comments?|repl(y|ies)|kommentare|commentaires|comentarios)[ (\d):]*",
    re.IGNORECASE,
)
# Avoid false positives: names such as "has-sidebar" or "tag-social" describe a page's layout or
# topic, and "post-header" is part of the article.
_BOILERPLATE_EXCEPTIONS = re.compile(
    "(^|[-_])(has|with|no|tag|category)[-_]|(article|entry|post)[-_]*header"
)

# Matches a comment, a raw text element, a tag or a declaration.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_SELF_CLOSING = re.compile(r"""(?:^|["'\s])/$""")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A text block. ``marks`` is a bitmask of the main content flags derived from the markup."""

    text: str
    marks: int
    is_link: bool
    is_title: bool


class _Scope(NamedTuple):
    """An open element. Its text is always dropped if ``muted``, and provisionally if ``suspect``.

    ``suspect`` is the 1-based document-order index of the outermost enclosing element suspected of
    being boilerplate (a form or an element with a boilerplate name), or 0 if there is none.
    """

    tag: str = ""
    block: str = ""
    marks: int = 0
    muted: bool = False
    suspect: int = 0


def split_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parts = _MARKUP.split(html)
    parser = _PageParser(parts, set())
    # Some sites wrap the whole page in one or more forms or elements with boilerplate names.
    for _ in range(_WRAPPER_DEPTH):
        if not (wrappers := parser.wrappers()):
            break
        parser = _PageParser(parts, parser.cleared | wrappers)
    return parser.blocks


class _PageParser:
    """Tracks open elements, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self, parts: list[str], allowed_elements: set[int]) -> None:
        self.cleared = allowed_elements
        self.blocks: list[Block] = []
        self.scopes = [_Scope()]
        self.open, self.text_sizes = Counter(), Counter()
        self.titled: set[int] = set()
        self.texts: list[str] = []
        self.elements = self.marks = self.linked = 0

        self.add_text(parts[0])
        for closing, tag, attributes, text in zip(
            *(parts[group::5] for group in (2, 3, 4, 5))
        ):
            if closing:
                self.end(tag.lower())
            elif tag:
                self.start(tag.lower(), attributes)
            if text:
                self.add_text(text)
        self.end_block()

    def wrappers(self) -> set[int]:
        """Return boilerplate false positives: elements containing the title and most page text."""
        total = self.text_sizes.total()
        return {
            index
            for index in self.titled
            if index and 2 * self.text_sizes[index] > total
        }

    def add_text(self, text: str) -> None:
        scope = self.scopes[-1]
        if scope.muted:
            return
        size = len(text.strip())
        self.text_sizes[scope.suspect] += size
        if not scope.suspect:
            self.texts.append(unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)))
            self.marks |= scope.marks
            self.linked += size if self.open["a"] and not self.open["h1"] else 0

    def end_block(self) -> None:
        if self.texts:
            if text := " ".join("".join(self.texts).split()):
                is_link = 3 * self.linked > 2 * len(text)
                self.blocks.append(
                    Block(text, self.marks, is_link, self.open["h1"] > 0)
                )
            self.texts, self.marks, self.linked = [], 0, 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.scopes[-1].block in _IMPLIED_END_TAGS[tag]:
                self.end(self.scopes[-1].block)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and _SELF_CLOSING.search(attributes[-2:])
        ):
            return

        parent = self.scopes[-1]
        is_hidden, boilerplate_hints, is_main = _classify_element(tag, attributes)
        if tag in ("form", "header"):
            boilerplate_hints |= {tag}
        # A header inside the main content is an article header, not a site header.
        if parent.marks:
            boilerplate_hints -= {"header"}
        self.elements += 1
        is_suspect = (
            boilerplate_hints
            and tag not in _PAGE_LEVEL_TAGS
            and self.elements not in self.cleared
        )
        scope = _Scope(
            tag,
            tag if tag in _BLOCK_TAGS else parent.block,
            parent.marks | _MAIN_CONTENT_FLAGS.get(tag, 0) | NAMED_MAIN * is_main,
            parent.muted or is_hidden or tag in _BOILERPLATE_TAGS,
            parent.suspect or (self.elements if is_suspect else 0),
        )
        if tag == "main" or (tag == "h1" and (scope.marks or not self.open["header"])):
            self.titled.add(scope.suspect)
        self.scopes.append(scope)
        self.open[tag] += 1

    def end(self, tag: str) -> None:
        is_heading = tag in _SUBHEADINGS and not self.open["article"]
        is_comments_heading = is_heading and _COMMENTS_HEADING.fullmatch(
            "".join(self.texts).strip()
        )
        if is_comments_heading:
            self.texts, self.marks, self.linked = [], 0, 0
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self.open[tag]:
            closed_tag = self.scopes.pop().tag
            self.open[closed_tag] -= 1
            if closed_tag == tag:
                break
        if is_comments_heading:
            self.scopes[-1] = self.scopes[-1]._replace(muted=True)


def _classify_element(tag: str, attributes: str) -> tuple[bool, frozenset[str], bool]:
    """Return ``(is_hidden, boilerplate_hints, is_main)`` based on an element's attributes."""
    if not attributes:
        return False, frozenset(), False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", "").lower())
    )
    # Ignore heading ids, which are usually slugs of the heading text.
    name_attrs = ("class", "role") if tag[1:].isdigit() else ("class", "role", "id")
    names = [name for attr in name_attrs for name in values.get(attr, "").split()]
    names = [_CAMEL_CASE_BOUNDARY.sub("-", name).lower() for name in names]
    names = [name for name in names if not _BOILERPLATE_EXCEPTIONS.search(name)]
    words = re.findall("[a-z]+", " ".join(names))
    boilerplate_hints = frozenset(
        word for word in words if word in _BOILERPLATE_KEYWORDS or word == "header"
    )
    return is_hidden, boilerplate_hints, any(map(_MAIN_CONTENT_NAMES.fullmatch, names))
