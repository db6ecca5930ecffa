"""Parse a web page into leaf text blocks and extract features for classifying them.

A class or ID such as 'discussion' or 'paywall' may appear on boilerplate or on the article itself, so a name alone
never decides the label. It is combined with the element's *role*, which is inferred from position, size and structure.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML tags that delimit text blocks, tags whose content is skipped, and tags treated as whitespace.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary table
    td th tr ul""".split()
)
NON_CONTENT_TAGS = "iframe noembed noframes noscript script select style svg template textarea title".split()
BREAK_TAGS = frozenset({"br", "hr"})
# Void or implied elements, and semantic elements that indicate boilerplate.
NEUTRAL_TAGS = frozenset(
    "area base body col embed head html img input link meta source tbody track wbr".split()
)
BOILERPLATE_TAGS = frozenset("aside button dialog footer form label nav".split())
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Text elements, as opposed to containers that group blocks.
TEXT_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dd",
    "dt",
    "ul",
    "ol",
    "dl",
    "blockquote",
}
# The open elements that each start tag implicitly closes, innermost first.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
# Keywords in tag names, classes, IDs and roles, grouped by the page section they usually indicate.
CUE_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar",
    "header": "header masthead",
    "footer": "footer foot contentinfo copyright colophon",
    "sidebar": "aside sidebar side widget complementary related recommended trending share sharing social",
    "notice": "notice cookie cookies consent gdpr alert modal popup dialog paywall disclaimer hidden",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle banner sponsor sponsored promo",
    "form": "form button label newsletter subscribe signup login search",
    "comments": "comment comments reply replies respond responses discussion disqus",
    "article": "article articlebody",
    "main": "main",
    "content": "content post entry story prose",
}
CUE_BY_WORD = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}
BOILERPLATE_CUES = frozenset(CUE_WORDS) - {"article", "main", "content"}
# Roles for an element with a boilerplate cue, from most to least likely to be content ("furniture" is boilerplate).
ROLES = (
    "none",
    "frame",
    "body",
    "chapter",
    "header",
    "paragraph",
    "inline",
    "furniture",
)
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar or tag-social describe a property of an element, not its type.
MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(?P<silent>{"|".join(NON_CONTENT_TAGS)})(?=[\s>]){_TAG_REST}(?<!/).*?(?:</(?P=silent)\s*+>|\Z)
      | <(?P<ends>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_TAG_REST})>?
      | <[!?/][^>]*+>?
      | (?P<text>.[^<]*+)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
SENTENCE_END = re.compile(r"[.!?](?: |$)")
# Python refuses to parse integers with thousands of digits, and no number that long is a valid code point.
OVERLONG_REFERENCE = re.compile(r"&#\d{100,}+")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element, or an inline element with a boilerplate cue, spanning blocks ``first`` to ``stop``.

    Attributes:
        words: Tokens from its tag name and naming attributes, such as class and ID.
        cues: The page sections that its own tokens usually indicate.
        settings: The non-boilerplate cues of this element and its ancestors.
        marker: The innermost element, among itself and its ancestors, whose ``role`` is least likely to be content.
        nested: The number of open inline descendants with the same tag and no boilerplate cue.
    """

    tag: str
    parent: "Element | None"
    words: frozenset[str]
    first: int
    stop: int = 0
    prose: int = 0
    own_words: int = 0
    nested: int = 0
    holds_title: bool = False
    holds_names: bool = False
    holds_groups: bool = False
    role: str = "none"
    marker: "Element | None" = None
    settings: frozenset[str] = frozenset()
    ancestry: frozenset[str] = frozenset()
    cues: frozenset[str] = field(init=False)
    block: "Element" = field(init=False)

    def __post_init__(self) -> None:
        self.cues = frozenset(
            CUE_BY_WORD[word] for word in self.words if word in CUE_BY_WORD
        )
        self.block = (
            self.parent.block if self.parent and self.tag not in BLOCK_TAGS else self
        )


class Block(NamedTuple):
    """A text block. ``glued`` is true if only an inline tag separates it from the previous block."""

    text: str
    element: Element
    linked: int
    glued: bool


class PageParser:
    """Parse HTML, including malformed markup, into ``blocks`` of unescaped text with normalized whitespace."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("body", None, frozenset(), 0)]
        self._open, self._open_by_tag = self.elements[:], defaultdict(
            list, body=self.elements[:]
        )
        self._parts = []
        self._linked = 0
        self._in_link = False
        self._glued = False
        for token in MARKUP.finditer(OVERLONG_REFERENCE.sub("&#xFFFD", html)):
            _, closing_slash, tag, attributes, text = token.groups()
            if text:
                self._parts.append(unescape(text))
                self._linked += len(self._parts[-1].strip()) * self._in_link
            elif not tag or tag.lower() in NEUTRAL_TAGS:
                continue
            elif closing_slash:
                self._end(tag.lower())
            else:
                self._start(tag.lower(), attributes)
        self._close_until("body")
        self._inherit()

    def text(self, keep_mask: Iterable[bool]) -> str:
        """Join the blocks selected by ``keep_mask`` with a space, unless only inline tags separated them."""
        pieces, omit_space = [], True
        for block, keep in zip(self.blocks, keep_mask):
            omit_space &= block.glued or not pieces
            if keep:
                pieces.append(block.text if omit_space else f" {block.text}")
                omit_space = True
        return "".join(pieces)

    def features(self) -> Iterator[list[str]]:
        """Yield the feature names of each block, describing its ancestors, page position and text."""
        core = self._core()
        candidates = [
            block.element
            for block in self.blocks
            if block.element.marker.role != "furniture"
        ]
        landmark = next(
            (
                tag
                for tag in ("article", "main")
                if any(tag in e.ancestry for e in candidates)
            ),
            None,
        )
        title_index = max(
            (e.first for e in candidates if e.tag == "h1" and e.first < core.stop),
            default=None,
        )
        marker_features = {
            marker: self._mark_features(marker)
            for marker in {block.element.marker for block in self.blocks}
        }
        for index, (text, element, link_chars, _) in enumerate(self.blocks):
            block, role = element.block, element.marker.role
            coarse_role = role if role in ("header", "furniture") else "none"
            region = (
                "unknown"
                if landmark is None
                else f"{landmark}/{landmark in element.ancestry}"
            )
            position = (
                "before"
                if index < core.first
                else "after" if index >= core.stop else "within"
            )
            block_type = "heading" if block.tag in HEADING_TAGS else block.tag
            link_bucket = round(3 * link_chars / len(text))
            length_bucket = min((element.own_words - 1).bit_length(), 7)
            yield [
                *(f"under {tag}" for tag in element.ancestry),
                *(f"cue {cue}" for cue in element.settings),
                *marker_features[element.marker],
                f"tag {block.tag} in {block.parent and block.parent.block.tag}",
                f"tag {block.tag} {position} core, mark {coarse_role}",
                f"{block_type} in region {region}, mark {coarse_role}",
                f"region {region}, mark {coarse_role}",
                f"region {region}, {position} core",
                f"past title {title_index is not None and index >= title_index}, titled {title_index is not None}",
                f"links {link_bucket}",
                f"links {link_bucket} in {block_type}",
                f"words {length_bucket}",
                f"sentences {min(len(SENTENCE_END.findall(text)), 2)}",
                f"copyright {'©' in text}",
            ]

    def kinships(self) -> list[int]:
        """Return each block's structural distance from the previous block, used as the chain model's edge type."""
        elements = [block.element for block in self.blocks]
        return list(map(_structural_distance, elements, [*elements[:1], *elements]))

    def _start(self, tag: str, attributes: str) -> None:
        name_words = _extract_name_words(attributes) if attributes else frozenset()
        self._open[-1].holds_names |= bool(name_words)
        words = name_words.union(tag.split("-"))
        if tag in BREAK_TAGS:
            self._parts.append(" ")
        elif tag in BLOCK_TAGS:
            self._end_block()
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if (
                    self._open[-1].tag == implied_tag
                    or self._open[-1].block.tag == implied_tag == tag
                ):
                    self._close_until(implied_tag)
            self._push(tag, words)
        elif any(
            CUE_BY_WORD.get(word) in BOILERPLATE_CUES for word in words
        ) and not attributes.endswith((" /", '"/', "'/")):
            self._end_block(inline=True)
            self._push(tag, words)
        elif self._open_by_tag[tag]:
            self._open_by_tag[tag][-1].nested += 1
        if tag == "a":
            self._in_link = "href" in attributes.lower()

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_by_tag[tag] and self._open_by_tag[tag][-1].nested:
            self._open_by_tag[tag][-1].nested -= 1
        elif self._open_by_tag[tag]:
            self._close_until(tag)
        elif tag in BLOCK_TAGS or tag in BREAK_TAGS:
            self._end_block()

    def _push(self, tag: str, words: frozenset[str]) -> None:
        element = Element(tag, self._open[-1], words, len(self.blocks))
        for elements in (self.elements, self._open, self._open_by_tag[tag]):
            elements.append(element)

    def _end_block(self, inline: bool = False) -> None:
        raw_text = "".join(self._parts)
        element = self._open[-1]
        if words := raw_text.split():
            text = " ".join(words)
            link_chars = min(self._linked, len(text))
            self.blocks.append(
                Block(
                    text, element, link_chars, self._glued and not raw_text[0].isspace()
                )
            )
            element.prose, element.own_words = element.prose + len(
                text
            ) - link_chars, element.own_words + len(words)
        self._glued = inline and (
            not raw_text[-1].isspace() if raw_text else self._glued
        )
        self._parts, self._linked = [], 0

    def _close_until(self, tag: str) -> None:
        self._end_block(
            inline=tag not in BLOCK_TAGS
            and self._open[-1].block is self._open_by_tag[tag][-1].block
        )
        while True:
            element = self._open.pop()
            self._open_by_tag[element.tag].pop()
            element.stop = len(self.blocks)
            if parent := element.parent:
                parent.prose += element.prose
                parent.holds_title |= element.holds_title or element.tag in (
                    "h1",
                    "main",
                )
                parent.holds_names |= element.holds_names
                parent.holds_groups |= element.holds_groups or element.tag in (
                    "article",
                    "form",
                )
            if element.tag == tag:
                return

    def _inherit(self) -> None:
        root, *descendants = self.elements
        root.marker, has_article = root, any(
            element.tag == "article" for element in descendants
        )
        for element in descendants:
            parent = element.parent
            element.settings = parent.settings | (element.cues - BOILERPLATE_CUES)
            element.ancestry = parent.ancestry | ({element.tag} & BLOCK_TAGS)
            if element.cues & BOILERPLATE_CUES:
                in_article = (
                    "article" in parent.ancestry
                    or not has_article
                    and parent.parent is not None
                )
                in_article &= parent.holds_title or bool(parent.settings - {"main"})
                element.role = self._role(element, in_article)
            element.marker = max(
                element, parent.marker, key=lambda e: ROLES.index(e.role)
            )

    def _role(self, element: Element, in_article: bool) -> str:
        tag = element.tag
        root = self.elements[0]
        num_blocks = element.stop - element.first
        if tag == "form" and (
            10 * num_blocks > 9 * len(self.blocks) or element.holds_title
        ):
            return "frame" if 3 * element.prose > 2 * root.prose else "furniture"
        if tag in BOILERPLATE_TAGS or not num_blocks:
            return "furniture"
        has_content_cue = bool(element.cues - BOILERPLATE_CUES)
        has_most_text = 2 * element.prose > root.prose
        if element.cues & BOILERPLATE_CUES == {"header"} and (
            tag == "header" or not has_most_text
        ):
            return "header"
        if (
            element.holds_title
            and (has_content_cue or has_most_text)
            or tag in ("article", "main")
            and has_most_text
        ):
            return "frame"
        if "hidden" in element.words or not (
            in_article or has_content_cue and has_most_text
        ):
            return "furniture"
        if tag not in BLOCK_TAGS or tag in TEXT_TAGS and num_blocks == 1:
            return "paragraph" if tag in BLOCK_TAGS else "inline"
        first_block = self.blocks[element.first]
        if (
            first_block.element.tag in HEADING_TAGS
            and element.prose > 2 * len(first_block.text)
            and not element.holds_groups
        ):
            return "chapter"
        return "body" if 2 * element.prose > element.parent.prose else "furniture"

    def _mark_features(self, marker: Element) -> list[str]:
        role = marker.role
        name_words = marker.words - {marker.tag}
        if role == "chapter" or role == "paragraph" and marker.tag in HEADING_TAGS:
            heading = self.blocks[marker.first].text.lower()
            heading_feature = f"named after its heading {all(word in heading for word in name_words)}, at length {len(name_words) > 1}"
            return [
                f"role {role}",
                f"{role} {heading_feature}",
                *(f"word {word} as chapter" for word in name_words),
            ]
        cue_words = [
            word
            for word in marker.words
            if CUE_BY_WORD.get(word) in BOILERPLATE_CUES and role != "furniture"
        ]
        features = [f"role {role}", *(f"word {word} as {role}" for word in cue_words)]
        if role == "body":
            is_first = marker.first - marker.parent.first < 2
            features += (
                f"body named content {bool(marker.cues - BOILERPLATE_CUES)}",
                f"body comes first {is_first}",
            )
        return [
            *features,
            *(f"cue {cue} as {role}" for cue in marker.cues & BOILERPLATE_CUES),
        ]

    def _core(self) -> Element:
        """Return the element that directly contains the most text, excluding links and obvious boilerplate."""
        weights = Counter({self.elements[0]: 0})
        for text, element, link_chars, _ in self.blocks:
            if element.marker.role not in ("header", "furniture"):
                container = (
                    element.block.parent
                    if element.block.tag in TEXT_TAGS
                    else element.block
                )
                # Credit an ambiguous section to its parent so that it cannot outrank the surrounding content.
                container = (
                    element.marker.parent
                    if element.marker.role in ("body", "chapter")
                    else container
                )
                weights[container] += len(text) - link_chars
                weights[container.parent or container] += 0.6 * (len(text) - link_chars)
        return max(
            weights,
            key=lambda element: weights[element]
            * (1 + (element.holds_title and bool(element.parent))),
        )


def _structural_distance(own: Element, other: Element) -> int:
    """Return 0 for siblings, 1 if one is a sibling of the other's parent, 2 otherwise, or 3 if their markers differ."""
    if own.marker is not other.marker:
        return 3
    own = own.parent or own
    other = other.parent or other
    return 0 if own is other else 1 if own.parent is other or other.parent is own else 2


def _extract_name_words(attributes: str) -> frozenset[str]:
    words = []
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role", "itemprop"):
            words += NAME_PART.findall(MODIFIER_CLASS.sub("", value))
        elif name == "hidden" or name == "style" and HIDDEN_STYLE.search(value):
            words.append("hidden")
    return frozenset(map(str.lower, words))
