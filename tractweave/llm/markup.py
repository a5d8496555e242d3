"""Tokenize HTML into tags and text spans, each annotated with the page zone inferred from the markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

WORDS = "words"
LINK_WORDS = "link words"
FURNITURE = "furniture"
ARTICLE = "article"
OUTSIDE = "outside"
UNMARKED = "unmarked"

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Within these tags, ids and classes describe a topic or syntax element (e.g. "related-work", "comment"), not layout.
_LABELLED_BY_CONTENT = frozenset("code h1 h2 h3 h4 h5 h6 pre".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Classes such as "has-sidebar" describe the page rather than the element.
_STATE_CLASS = re.compile(
    r"(?:has|with|no|tag|category)[-_]|.*[-_](?:open|closed|enabled)$"
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Token(NamedTuple):
    """A page token.

    ``kind`` is a tag such as ``<p>``, ``WORDS``, ``LINK_WORDS``, or ``FURNITURE`` for an entire boilerplate element.
    """

    zone: str
    kind: str
    count: int
    block: int
    text: str = ""


class _Element:
    def __init__(self, name: str, attributes: str, parent: "_Element | None"):
        attrs = {
            key: "".join(values)
            for key, *values in _ATTRIBUTE.findall(attributes.lower())
        }
        self.ignores_labels = name in _LABELLED_BY_CONTENT or bool(
            parent and parent.ignores_labels
        )
        labels = " ".join(
            attrs.get(key, "")
            for key in ("class", "id", "role")
            if not self.ignores_labels
        ).split()
        terms = {
            part
            for label in labels
            if not _STATE_CLASS.match(label)
            for part in re.split(r"[^a-z]+", label)
        }
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        self.name, self.parent = name, parent
        self.marks = (
            terms & _BOILERPLATE_NAMES
            | {name} & _BOILERPLATE_TAGS
            | ({"hidden"} if is_hidden else set())
        )
        self.is_article = name == "article" or attrs.get("itemprop") == "articlebody"
        self.is_main = self.has_main = name == "main" or attrs.get("role") == "main"
        self.in_link = (
            name == "a" and "href" in attrs or bool(parent and parent.in_link)
        )
        self.has_title, self.n_words = name == "h1", 0
        self.furniture: _Element | None = None
        self.zone = UNMARKED


def tokenize(page: str, use_hints: bool = True) -> list[Token]:
    """Tokenize a page, tolerating malformed HTML. Scripts, styles and comments are skipped.

    With ``use_hints``, an element whose tag, role or class identifies it as boilerplate (such as a menu or ad)
    collapses to a single token without text. If the page marks an article, tokens get the ``ARTICLE`` or
    ``OUTSIDE`` zone. Otherwise they are ``UNMARKED``, as are the tokens of any additional article.
    """
    elements, events = _parse(page)
    if use_hints:
        _mark_boilerplate(elements)
        _mark_article(elements)
    tokens, block, last_boilerplate = [], 0, None
    for element, text in events:
        if text is None and (element.furniture or element).name in _BLOCK_TAGS:
            block += 1
        if element.furniture:
            if element.furniture is not last_boilerplate:
                tokens.append(Token(element.zone, FURNITURE, 1, block))
            last_boilerplate = element.furniture
        elif text is None:
            tokens.append(
                Token(
                    element.zone,
                    f"<{element.name}>",
                    1,
                    block,
                    " " * (element.name == "br"),
                )
            )
        else:
            tokens.append(
                Token(
                    element.zone,
                    LINK_WORDS if element.in_link else WORDS,
                    len(text.split()),
                    block,
                    text,
                )
            )
    return tokens


def extract_text_blocks(tokens: list[Token]) -> dict[int, str]:
    """Return the text of each non-empty block, with whitespace collapsed to single spaces."""
    parts_by_block: dict[int, list[str]] = {}
    for token in tokens:
        if token.text:
            parts_by_block.setdefault(token.block, []).append(token.text)
    return {
        block: text
        for block, parts in parts_by_block.items()
        if (text := " ".join("".join(parts).split()))
    }


def _parse(page: str) -> tuple[list[_Element], list[tuple[_Element, str | None]]]:
    """Return all elements, parents first, and the ``(element, text)`` events in page order. Tags have no text."""
    root = _Element("", "", None)
    elements = [root]
    events = []
    stack = [root]
    open_counts = Counter()
    pos = 0

    def close_tag(name: str) -> None:
        while open_counts[name]:
            element = stack.pop()
            open_counts[element.name] -= 1
            if element.name == name:
                events.append((element, None))
                return

    def add_text(raw: str) -> None:
        text = (
            html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        stack[-1].n_words += 0 if stack[-1].in_link else len(text.split())
        events.append((stack[-1], text))

    for tag in _MARKUP.finditer(page):
        if tag.start() > pos:
            add_text(page[pos : tag.start()])
        pos, (_, is_end_tag, name, attributes) = tag.end(), tag.groups()
        if not name:
            continue
        name = name.lower()
        if is_end_tag and (open_counts[name] or name not in ("p", "br")):
            close_tag(name)
            continue
        if name in _BLOCK_TAGS:
            close_tag("p")
        if name in _IMPLICITLY_CLOSED_TAGS and stack[-1].name == name:
            close_tag(name)
        elements.append(element := _Element(name, attributes, stack[-1]))
        events.append((element, None))
        if not (
            is_end_tag
            or name in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            stack.append(element)
            open_counts[name] += 1
    if pos < len(page):
        add_text(page[pos:])
    return elements, events


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Mark boilerplate elements and their descendants.

    Regardless of its markup, an element is exempt if it wraps the main content, or the title and most of the words.
    """
    n_words = sum(element.n_words for element in elements)
    for element in reversed(elements[1:]):
        element.has_main |= element.is_article and element.has_title
        is_title_block = (
            element.has_title
            and element.parent.is_article
            and element.marks == {"header"}
        )
        has_title_and_most_words = element.has_title and 2 * element.n_words > n_words
        if (
            element.has_main
            or has_title_and_most_words
            or is_title_block
            or element.name in ("html", "body")
        ):
            element.marks = set()
        if not element.marks:
            element.parent.n_words += element.n_words
            element.parent.has_main |= element.has_main
            element.parent.has_title |= element.has_title
    for element in elements[1:]:
        element.furniture = element.parent.furniture or (
            element if element.marks else None
        )


def _mark_article(elements: list[_Element]) -> None:
    """Assign zones based on the article element with the most words, falling back to the main element.

    Teasers are not eligible. The content may continue in another article, so other articles stay unmarked
    and are scored by their words and tags.
    """
    candidates = [
        element
        for element in elements
        if (element.is_article or element.is_main) and not element.furniture
    ]
    eligible = [
        element
        for element in candidates
        if element.has_main or 3 * element.n_words >= elements[0].n_words
    ]
    article = max(
        eligible,
        key=lambda element: (element.is_article, element.n_words),
        default=None,
    )
    if article:
        for element in elements:
            zone = (
                ARTICLE
                if element is article
                else element.parent.zone if element.parent else OUTSIDE
            )
            element.zone = (
                UNMARKED
                if zone == OUTSIDE and element.is_article and not element.furniture
                else zone
            )
