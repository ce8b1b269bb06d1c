"""Tokenize HTML into a flat, balanced token sequence for template detection.

A token is the start or end of a block element, or one block of text. Its key hashes in the ancestor
path, so the same tag or text under a different path gets a different key. Inline markup is dropped.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

# Token kinds. FLOW and above open an element: running text (FLOW), h2 (HEADING), h1 (HEADLINE), a generic
# container that may hold the article (BOX), explicit content (MAIN, ARTICLE), or boilerplate (FURNITURE).
TEXT, CLOSE, FLOW, HEADING, HEADLINE, BOX, MAIN, ARTICLE, FURNITURE = range(9)

_TAG_KINDS = {
    **dict.fromkeys(
        "address blockquote caption dd details dl dt figcaption figure h3 h4 h5 h6".split(),
        FLOW,
    ),
    **dict.fromkeys(
        "hgroup li ol p pre summary table tbody tfoot th thead tr ul".split(), FLOW
    ),
    **dict.fromkeys(
        "body center div fieldset form header html section td".split(), BOX
    ),
    **dict.fromkeys("aside dialog footer menu nav".split(), FURNITURE),
    "h2": HEADING,
    "h1": HEADLINE,
    "main": MAIN,
    "article": ARTICLE,
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())
# The open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)"
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|share"
    r"|sidebar|social|sponsor|sponsored|subscribe)(?![a-z])"
)
_MARKUP_PATTERN = re.compile(r"""(?isx) <!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(script|style|title|textarea|noscript|template|iframe)(?![^\s/>]).*?(?:</\1\s*+>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MIN_MENU_LINKS = 3
_MIN_ARTICLE_CHARS = 250


@dataclass
class TokenizedPage:
    """Parallel lists with one item per token. ``prose`` is the text length excluding link text."""

    keys: list[int]
    kinds: list[int]
    prose: list[int]
    texts: list[str] | None = None


def tokenize(html: str) -> TokenizedPage:
    """Tokenize any string as HTML. Unmatched end tags are ignored, and unclosed elements end with their parent."""
    tokenizer, pos = _HtmlTokenizer(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > pos:
            tokenizer.text(html[pos : match.start()])
        pos = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            tokenizer.end(tag.lower())
        elif tag:
            tokenizer.start(tag.lower(), attributes)
    tokenizer.text(html[pos:])
    tokenizer.end("")
    return tokenizer.page


@dataclass
class _Element:
    """An open element, with the tokenizer's running counts at its start tag.

    ``place`` is the index of its opening token, or None for a suppressed inline element.
    """

    tag: str
    key: int
    place: int | None
    suspect: bool = False
    prose: int = 0
    links: int = 0


class _HtmlTokenizer:
    def __init__(self):
        self.page = TokenizedPage([0], [BOX], [0], [""])
        self._open = [_Element("", 0, 0)]
        self._open_tags = Counter([""])
        self._pieces = []
        self._block_prose = 0
        self._in_link = False
        self._prose = self._links = self._main = self._headline = (
            self._prose_at_headline
        ) = 0

    def text(self, raw: str) -> None:
        if self._open[-1].place is not None:
            self._pieces.append(unescape(raw))
            self._block_prose += 0 if self._in_link else len(raw.strip(" \t\r\n|·»/"))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        kind = _TAG_KINDS.get(tag)
        should_classify = attributes and tag not in ("html", "body")
        name, maybe_boilerplate, is_hidden = (
            _classify_element(attributes) if should_classify else ("", False, False)
        )
        if kind is None:
            if tag == "a":
                self._in_link, self._links = True, self._links + 1
            is_suppressed = (
                is_hidden
                or tag in _CONTROL_TAGS
                or (maybe_boilerplate and not self._open_tags["pre"])
            )
            if (
                is_suppressed or self._open[-1].place is None
            ) and not attributes.endswith("/"):
                self._push(_Element(tag, self._open[-1].key, None))
            return
        self._end_block()
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        in_main_content = self._open_tags["article"] or self._open_tags["main"]
        maybe_boilerplate = (
            maybe_boilerplate
            or tag == "form"
            or (not in_main_content and "header" in (tag, *name.split()))
        )
        key = xxh3_64_intdigest(f"<{tag} {name}", self._open[-1].key) >> 1
        kind = FURNITURE if is_hidden or self._open[-1].place is None else kind
        token_index = len(self.page.keys)
        if tag == "main":
            self._main = token_index
        elif tag == "h1":
            self._headline, self._prose_at_headline = token_index, self._prose
        self._push(
            _Element(tag, key, token_index, maybe_boilerplate, self._prose, self._links)
        )
        self._add(key, kind)

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in _TAG_KINDS or not tag:
            self._end_block()
            self._in_link = False
        if self._open_tags[tag] and tag not in ("html", "body"):
            while self._pop() != tag:
                pass

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        """Close the innermost element. Menus and main-content wrappers can only be detected at this point."""
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.place is not None:
            is_menu = (
                self._links - element.links >= _MIN_MENU_LINKS
                and self._prose == element.prose
                and element.tag != "p"
            )
            if is_menu or (element.suspect and not self._story_since(element.place)):
                self.page.kinds[element.place] = FURNITURE
            self._add(~element.key, CLOSE)
        return element.tag

    def _story_since(self, token_index: int) -> bool:
        """Check whether a ``<main>``, or an ``<h1>`` followed by enough text, appeared after the given token."""
        return self._main > token_index or (
            self._headline > token_index
            and self._prose - self._prose_at_headline >= _MIN_ARTICLE_CHARS
        )

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add(
                    xxh3_64_intdigest(text, self._open[-1].key) >> 1,
                    TEXT,
                    self._block_prose,
                    text,
                )
                self._prose += self._block_prose
            self._pieces, self._block_prose = [], 0

    def _add(self, key: int, kind: int, prose_length: int = 0, text: str = "") -> None:
        page = self.page
        page.keys.append(key)
        page.kinds.append(kind)
        page.prose.append(prose_length)
        page.texts.append(text)


def _classify_element(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's name without digits, whether any of its names suggests boilerplate, and whether it is hidden."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    is_hidden = "hidden" in attrs or (
        "style" in attrs and bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"]))
    )
    names = " ".join(
        attrs[name] for name in ("class", "id", "role") if name in attrs
    ).split()
    if not names:
        return "", False, is_hidden
    return (
        re.sub(r"[\W\d_]+", " ", names[0]),
        bool(_BOILERPLATE_NAME_PATTERN.search(" ".join(names))),
        is_hidden,
    )
