"""Parse an HTML page into a tree of its visible block elements and text blocks."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that start a new text block, grouped by their typical content.
_BLOCK_TAGS = {
    "article_tag": "article",
    "main_tag": "main",
    "furniture_tag": "nav aside footer dialog menu search",
    "form_tag": "form fieldset",
    "header_tag": "header hgroup",
    "headline_tag": "h1",
    "heading_tag": "h2 h3 h4 h5 h6",
    "paragraph_tag": "p pre dt dd figcaption caption summary legend address",
    "quote_tag": "blockquote figure",
    "list_tag": "ul ol dl",
    "item_tag": "li",
    "table_tag": "table thead tbody tfoot tr",
    "cell_tag": "td th",
    "section_tag": "section",
    "box_tag": "div center details",
}

# The HTML element equivalent to each ARIA landmark role.
_ROLE_TAGS = {
    "article": "article",
    "banner": "header",
    "complementary": "aside",
    "contentinfo": "footer",
    "dialog": "dialog",
    "form": "form",
    "main": "main",
    "navigation": "nav",
    "search": "search",
}

# Whole-word patterns for keywords in class names, ids, roles and custom tags. The first match takes precedence.
_NAME_PATTERNS = {
    "comment_name": r"comments?|cmts?|repl(y|ies)|discuss\w*|disqus|respon(d|ses?)|feedback|reviews|reactions?",
    "furniture_name": (
        r"\w*nav|nav(bar|igation|box)|\w*menus?|menubar|(bread)?crumbs?|pag(er|ination)|toolbar|skip|links"
        r"|foot|footer|ftr|bottom|legal|copyright|colophon|imprint|disclaimer|contentinfo"
        r"|side|sidebar|aside|rail|widgets?|complementary|related|recommend\w*|popular|trending|teasers?"
        r"|ads?|adv|advert\w*|ads(by\w+|ense)|banner|promo\w*|sponsor\w*|cta|shar(e|ing)|social|tags"
        r"|cookies?|consent|gdpr|notices?|alert|alertdialog|announcement|popup|modal|overlay|dialog|paywall"
        r"|newsletter|subscri\w*|signup|login|search|form"
    ),
    "title_name": r"title|headline|heading",
    "header_name": r"head|header|hdr|masthead|top|logo|brand\w*|tagline",
    "content_name": r"article\w*|content|main\w*|post|h?entry|story\w*|body|text|prose|copy|lead|intro|para\w*",
}
# Prefixes and suffixes often concatenated with these keywords, as in "sitefooter" or "adcontainer".
_NAME_PREFIX = "site|page|main|article|post|global|left|right|top|bottom|user|reader"
_NAME_SUFFIX = "area|banner|bar|block|box|container|list|notice|panel|section|slot|thread|unit|wrap|wrapper"

NODE_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate(["text", "any_name", *_BLOCK_TAGS, *_NAME_PATTERNS])
}
NODE_FIELDS = (
    "parent",
    "depth",
    "marks",
    "signature",
    "chars",
    "link_chars",
    "stops",
    "controls",
    "end",
)

_TAG_FLAGS = {
    tag: NODE_FLAGS[group]
    for group, tags in _BLOCK_TAGS.items()
    for tag in tags.split()
}
_ANY_NAME_PATTERN = "|".join(
    f"(?P<{group}>{pattern})" for group, pattern in _NAME_PATTERNS.items()
)
_NAME_RE = re.compile(f"(?:{_NAME_PREFIX})?(?:{_ANY_NAME_PATTERN})(?:{_NAME_SUFFIX})?")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's integer string conversion limit rejects numbers with thousands of digits.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{100,};?")

_INVISIBLE_TAGS = set(
    "script style title template noscript iframe object svg canvas select textarea audio video".split()
)
_CONTROL_TAGS = set("input button select textarea label".split())
_TAGS_WITHOUT_END = set(
    "html head body area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}


class Dom(NamedTuple):
    """Nodes in document order from the root, each a list of ``NODE_FIELDS``; ``texts`` maps text node indices to text.

    A node's subtree runs from its own index to its ``end`` (exclusive). Equal signatures mean the same tag and class.
    """

    nodes: list[list[int]]
    texts: dict[int, str]


class _OpenElement(NamedTuple):
    tag: str
    block: int
    block_tag: str
    is_link: bool
    is_hidden: bool


def parse_html(html: str) -> Dom:
    """Parse HTML without raising: unclosed elements end with their parent or the page; stray end tags are ignored."""
    builder = _DomBuilder()
    builder.feed(_OVERLONG_CHAR_REF_RE.sub("�", html))
    builder.close()
    return Dom(builder.nodes, builder.texts)


def _is_custom_element(tag: str) -> bool:
    return "-" in tag


def _get_name_flags(tag: str, attributes: dict[str, str | None]) -> int:
    attribute_values = map(
        attributes.get, ("class", "id", "role", "itemprop", "aria-label")
    )
    names = " ".join(filter(None, [_is_custom_element(tag) and tag, *attribute_values]))
    flags = NODE_FLAGS["any_name"] if names else 0
    for word in _NAME_WORD_RE.findall(names):
        if match := _NAME_RE.fullmatch(word.lower()):
            flags |= NODE_FLAGS[match.lastgroup]
    return flags


class _DomBuilder(HTMLParser):
    """Build a :class:`Dom` from parser events.

    Inline elements do not become nodes. They matter only if they hide their text or make it a link or a control.
    A custom element is inline within a paragraph, a heading or running text; otherwise it is a container named by its
    tag.
    """

    def __init__(self):
        super().__init__()
        self.nodes = [[0] * len(NODE_FIELDS)]
        self.texts = {}
        self._open = [_OpenElement("", 0, "", False, False)]
        self._open_tags = Counter()
        self._signatures: dict[tuple, int] = {}
        self._parts, self._link_chars = [], 0

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            self._parts.append(data)
            if element.is_link:
                self._link_chars += len(data.strip())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _CONTROL_TAGS:
            self.nodes[self._open[-1].block][NODE_FIELDS.index("controls")] += 1
        if tag in _TAGS_WITHOUT_END:
            return self.handle_endtag(tag)
        attributes = dict(attrs)
        name_flags = (
            _get_name_flags(tag, attributes)
            if attributes or _is_custom_element(tag)
            else 0
        )
        hides_text = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_RE.search(attributes.get("style") or "")
        )
        if tag in _TAG_FLAGS:
            self._end_implied(tag)
        elif tag == "a" == self._open[-1].tag:
            self._end_through(tag)

        _, block, block_tag, is_link, is_hidden = self._open[-1]
        is_block = tag in _TAG_FLAGS or (
            _is_custom_element(tag) and not self._is_in_running_text()
        )
        if is_block and not (is_hidden or hides_text):
            self._end_text()
            effective_tag = _ROLE_TAGS.get(attributes.get("role"), tag)
            signature = self._signatures.setdefault(
                (effective_tag, attributes.get("class")), len(self._signatures) + 1
            )
            block = self._add_node(
                _TAG_FLAGS.get(effective_tag, NODE_FLAGS["box_tag"]) | name_flags,
                signature,
            )
        starts_link = not is_block and (
            "href" in attributes
            or tag in _CONTROL_TAGS
            or name_flags & NODE_FLAGS["furniture_name"]
        )
        if is_block or hides_text or starts_link or self._open_tags[tag]:
            block_tag = tag if is_block or tag in _INVISIBLE_TAGS else block_tag
            self._open.append(
                _OpenElement(
                    tag,
                    block,
                    block_tag,
                    bool(is_link or starts_link),
                    bool(is_hidden or hides_text),
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end_through(tag)
        elif tag in ("br", "hr", "p") and not self._open[-1].is_hidden:
            self._end_text()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do; the standard parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_through("")

    def _is_in_running_text(self) -> bool:
        return self._open[-1].block_tag in ("p", *_HEADING_TAGS) or any(
            map(str.strip, reversed(self._parts))
        )

    def _end_implied(self, tag: str) -> None:
        while (
            current_tag := self._open[-1].block_tag
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_through(current_tag)

    def _end_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block = self._open[-1][:2]
            if len(self._open) == 1 or block != self._open[-2].block:
                self._end_text()
                self.nodes[block][-1] = len(self.nodes)
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _end_text(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            punct_count = text.count(".") + text.count(",")
            self.texts[
                self._add_node(
                    NODE_FLAGS["text"],
                    0,
                    len(text),
                    min(self._link_chars, len(text)),
                    punct_count,
                )
            ] = text
        self._parts, self._link_chars = [], 0

    def _add_node(
        self,
        flags: int,
        signature: int,
        chars: int = 0,
        link_chars: int = 0,
        punct_count: int = 0,
    ) -> int:
        parent = self._open[-1].block
        index = len(self.nodes)
        depth = self.nodes[parent][NODE_FIELDS.index("depth")] + 1
        self.nodes.append(
            [
                parent,
                depth,
                flags,
                signature,
                chars,
                link_chars,
                punct_count,
                0,
                index + 1,
            ]
        )
        return index
