"""A lenient, single-pass HTML tokenizer that yields a flat sequence of tag and text tokens."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Token kinds: PROSE and LINK are text; INLINE, BLOCK and LAYOUT are tags.
PROSE = "prose"
LINK = "link"
INLINE = "inline"
BLOCK = "block"
LAYOUT = "layout"

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)\s*+>|\Z)
      | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# HTML elements grouped by category.
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_BLOCK = set(
    "blockquote br dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre ul".split()
)
_CLOSED_BY_SIBLING = set("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header iframe label menu nav noscript select svg "
    "template".split()
)
# Words in a class, id or role that commonly indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright disclaimer footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply share sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar".split()
)
_SITE_HEADER = ("banner", "header", "masthead")
# Words that identify the article, alone or combined with a body word (e.g. "post-content").
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_BODY_WORDS = {"body", "content", "text"}
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate an element's role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)-\S*+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Token(NamedTuple):
    """A tag or text token at code point offset ``start`` in its page.

    ``name`` is the tag with its classes; text uses its nearest non-inline ancestor with classes.
    ``section`` is the start offset of the enclosing article, falling back to the main element or
    None. ``in_article`` indicates whether the token is inside an article.
    """

    kind: str
    name: str
    text: str
    start: int
    section: int | None
    in_article: bool


class _Element(NamedTuple):
    tag: str
    container: str = ""
    section: int | None = None
    in_article: bool = False
    is_link: bool = False
    furniture: str = ""

    def holding(self, kind: str, name: str, text: str, start: int) -> Token:
        return Token(kind, name, text, start, self.section, self.in_article)


def _parse_start_tag(
    tag: str, attributes: str, start: int, parent: _Element
) -> tuple[str, _Element]:
    """Parse a start tag into its name (with classes) and the state its descendants inherit."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = _MODIFIER_CLASS.sub(
        "", " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    )
    words = [
        word.lower()
        for word in _NAME_WORD.findall(identifiers)
        if tag not in ("html", "body")
    ]
    name = ".".join([tag, *words])

    boilerplate_markers = _BOILERPLATE_TAGS.intersection(
        [tag]
    ) | _BOILERPLATE_WORDS.intersection(words)
    has_article_word = not _ARTICLE_WORDS.isdisjoint(words)
    if parent.section is not None or has_article_word:
        boilerplate_markers.discard("header")
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        boilerplate_markers.add("hidden")
    is_main = "main" in (tag, attrs.get("role"))
    is_article = not parent.in_article and (
        tag == "article"
        or attrs.get("itemprop") == "articleBody"
        or (has_article_word and {*words} <= _ARTICLE_WORDS | _BODY_WORDS)
    )
    # Some frameworks wrap the whole page, article included, in one form.
    inherited_marker = (
        "" if is_article and parent.furniture == "form" else parent.furniture
    )
    return name, _Element(
        tag,
        container=name if words and tag not in _INLINE else parent.container,
        section=start if is_main or is_article else parent.section,
        in_article=parent.in_article or is_article,
        is_link=parent.is_link or (tag == "a" and "href" in attrs),
        furniture="" if is_main else min(boilerplate_markers, default=inherited_marker),
    )


class _OpenElements:
    """A stack of open elements that handles unclosed tags leniently, as a browser does."""

    def __init__(self):
        self._stack = [("", _Element(""))]
        self._counts = Counter()

    @property
    def innermost(self) -> _Element:
        return self._stack[-1][1]

    def open(self, tag: str, attributes: str, start: int) -> tuple[str, _Element]:
        """Open an element and return its name and parent."""
        if tag not in _INLINE and tag not in _VOID:
            self.close("p")
        if tag in _CLOSED_BY_SIBLING and self.innermost.tag == tag:
            self.close(tag)
        parent = self.innermost
        name, element = _parse_start_tag(tag, attributes, start, parent)
        if tag not in _VOID and not (tag == "svg" and attributes.endswith("/")):
            self._stack.append((name, element))
            self._counts[tag] += 1
        return name, parent

    def acquit(self) -> bool:
        """Clear the boilerplate markers of all open elements, unless inside the site header."""
        if self.innermost.furniture in _SITE_HEADER:
            return False
        self._stack = [
            (name, element._replace(furniture="")) for name, element in self._stack
        ]
        return True

    def close(self, tag: str) -> tuple[str, _Element]:
        """Close an element and its descendants if it is open, and return its name and parent."""
        name, target_count = tag, self._counts[tag] - 1
        while self._counts[tag] > max(target_count, 0):
            name, element = self._stack.pop()
            self._counts[element.tag] -= 1
        return name, self.innermost


def read_tokens(html: str, trust_headline: bool = False) -> Iterator[Token]:
    """Yield a page's tokens in document order, in linear time even for malformed HTML.

    Scripts, styles and comments are skipped. Boilerplate, such as a menu, form or advert, yields
    only its outermost tags and no words. Entities are decoded, and non-inline tags have a space
    as their text. With ``trust_headline``, ancestors of the first article or headline are not
    treated as boilerplate, regardless of their names.
    """
    elements = _OpenElements()

    def emit_text(start: int, end: int) -> Iterator[Token]:
        element = elements.innermost
        if start < end and not element.furniture:
            kind = LINK if element.is_link else PROSE
            yield element.holding(
                kind, element.container, _decode(html[start:end]), start
            )

    position = 0
    for match in _MARKUP.finditer(html):
        yield from emit_text(position, match.start())
        position = match.end()
        if not (tag := (match["name"] or "").lower()):
            continue
        if match["slash"]:
            name, parent = elements.close(tag)
        else:
            if trust_headline and tag in ("article", "h1"):
                trust_headline = not elements.acquit()
            name, parent = elements.open(tag, match["attributes"], match.start())
        if not parent.furniture:
            kind = INLINE if tag in _INLINE else BLOCK if tag in _BLOCK else LAYOUT
            yield parent.holding(
                kind, name, "" if kind == INLINE else " ", match.start()
            )
    yield from emit_text(position, len(html))


def _decode(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Numeric entities with thousands of digits exceed Python's integer conversion limit.
        return unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))
