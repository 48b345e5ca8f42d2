"""Parse HTML into text blocks, each associated with its element and tag path. Tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Elements that do not break a line of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark math nobr picture q rp rt "
    "ruby s samp select small span strike strong sub sup svg time tt u var".split()
)
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not parsed as markup.
RAW_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
# Elements whose text is not rendered as prose.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist dialog object select svg template video".split()
)
# Tags, ARIA roles and class or id tokens that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer foot footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# A class that starts with one of these describes the page or its topic, like "has-sidebar" or "tag-cookies".
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{"|".join(RAW_TAGS)})(?=[\s>/]) (?:[^>]*+(?<=/)> | .*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    | (?P<text>[^<]++|<)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CLASS_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``path`` is the ID of its tag path: the tags and class tokens from the root to it."""

    tag: str
    path: int
    parent: Element | None
    has_class: bool = False
    is_furniture: bool = False
    is_landmark: bool = False
    in_landmark: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between two block-level tags. ``link_chars`` counts the characters inside links."""

    element: Element
    text: str
    link_chars: int


class Page:
    """A parsed page with its ``elements`` and ``blocks`` in document order. Parsing takes linear time and memory."""

    def __init__(self, html: str):
        self.elements = [Element("", 0, None)]
        self.blocks: list[Block] = []
        self._paths: dict[tuple, int] = {}
        # Stack of open tags: (tag, block-level element that owns its text, is_link, is_ignored).
        self._open = [("", self.elements[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

        for _, end_marker, tag, raw_attributes, text in map(
            re.Match.groups, _TOKEN.finditer(html)
        ):
            if text:
                self._add_text(text)
            elif end_marker:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
        self._end_block()

    def _add_text(self, text: str) -> None:
        _, _, is_link, is_ignored = self._open[-1]
        if not is_ignored:
            self._pieces.append(_unescape_html(text))
            self._link_chars += is_link and len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in VOID_TAGS or (raw_attributes.endswith("/") and tag != "a"):
            if tag in ("br", "hr", "p"):
                self._end_block()
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        classes = _tokenize_class_names(attributes.get("class", ""))
        role = attributes.get("role")
        boilerplate_tokens = BOILERPLATE_WORDS.intersection(
            classes + _tokenize_class_names(attributes.get("id", ""))
        )
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        is_hidden = is_hidden or _HIDDEN_STYLE.search(attributes.get("style", ""))

        is_inline = (
            tag in INLINE_TAGS
            or self._open_tags["svg"]
            or self._open_tags["math"]
            or self._open_tags["select"]
        )
        if not is_inline:
            self._end_block()
            self._close("p")
            while self._open[-1][1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1][1].tag)
        elif tag == "a":
            self._close("a")

        _, element, is_link, is_ignored = self._open[-1]
        if is_inline:
            is_hidden = is_hidden or (
                boilerplate_tokens
                and not self._open_tags["pre"]
                and not self._open_tags["code"]
            )
        else:
            # An article's header contains its headline, so it is not boilerplate.
            boilerplate_markers = (boilerplate_tokens | ({tag} & BOILERPLATE_TAGS)) - (
                {"header"} if element.in_landmark else set()
            )
            is_landmark = tag in ("article", "main") or role in ("article", "main")
            path_id = self._paths.setdefault(
                (element.path, tag, classes), len(self._paths) + 1
            )
            is_boilerplate = bool(boilerplate_markers) or role in BOILERPLATE_ROLES
            element = Element(
                tag, path_id, element, bool(classes), is_boilerplate, is_landmark
            )
            element.in_landmark = is_landmark or element.parent.in_landmark
            self.elements.append(element)
        is_ignored = bool(is_ignored or is_hidden or tag in IGNORED_TAGS)
        self._open.append(
            (tag, element, is_link or (tag == "a" and "href" in attributes), is_ignored)
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            if self._open[-1][1] is not self._open[-2][1]:
                if (
                    tag in INLINE_TAGS
                    and not self._open[-1][2]
                    and not self._open[-1][3]
                ):
                    return
                self._end_block()
            self._open_tags[self._open.pop()[0]] -= 1


def _tokenize_class_names(class_names: str) -> tuple[str, ...]:
    """Split class names into lowercase tokens, dropping digits and names that start with a modifier word."""
    if not class_names:
        return ()
    tokenized = (
        [token.lower() for token in _CLASS_NAME_WORD.findall(name)]
        for name in class_names.split()
    )
    return tuple(
        token
        for tokens in tokenized
        if tokens and tokens[0] not in MODIFIER_WORDS
        for token in tokens
    )


def _unescape_html(text: str) -> str:
    """Decode HTML character references. Numeric references too large to be a code point become U+FFFD."""
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )
