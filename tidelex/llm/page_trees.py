"""Parse web pages into trees of block elements with text blocks as leaves."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"
# As in browsers, elements that are nested deeper than this become siblings. No text is lost.
MAX_DEPTH = 128
# A container above this link density is a menu. A text block also needs at least MENU_LINKS links.
MENU_SHARE, MENU_LINKS = 0.6, 3

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {
    TEXT,
    *"p ul ol li dl dt dd pre blockquote figure figcaption".split(),
}
_LANDMARK_TAGS = frozenset("nav header footer aside menu dialog".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _LANDMARK_TAGS
    | {
        *"div section article main form fieldset center address details summary hgroup".split(),
        *"table caption thead tbody tfoot tr td th".split(),
    }
)
_IGNORED_TAGS = frozenset(
    "script style title template noscript svg canvas iframe object video audio".split()
    + "select textarea button label".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"tr", "td", "th"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}
# Keywords in a class, id or role that mark an element as boilerplate rather than article content.
_BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search masthead
    footer contentinfo copyright sidebar complementary widget related recommended byline
    notice cookie cookies consent alert popup modal dialog banner newsletter subscribe signup login
    ad ads advert adverts advertisement advertising sponsor sponsored promo share sharing social
    comment comments reply replies discussion
    """.split())
_BOILERPLATE_TITLE = re.compile(
    r"(?i)\d* ?((reader |user )?comments?|replies|advertisement)[\W\d]*"
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Node:
    """An HTML element or text block. ``names`` holds an element's class, id and role values.

    ``label`` combines the tag with the words in ``names``, omitting numbers because they vary
    between pages. ``furniture`` flags boilerplate that can be identified from the markup alone,
    such as menus, ads and comments.
    """

    tag: str
    label: str
    furniture: bool = False
    text: str = ""
    n_chars: int = 0
    n_link_chars: int = 0
    names: str = ""
    children: list["Node"] = field(default_factory=list)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order, skipping boilerplate subtrees."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(
                child for child in reversed(node.children) if not child.furniture
            )


def parse_page(html: str) -> Node:
    """Parse HTML into a tree and return its root, tolerating malformed markup."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body", "body")
        # Stack of open elements, each with the (text, is_link) fragments of its current text block.
        self._open: list[tuple[Node, list[tuple[str, bool]]]] = [(self.root, [])]
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        words = [word.lower() for word in _NAME_PARTS.findall(names)]
        has_boilerplate_hint = not _BOILERPLATE_WORDS.isdisjoint(words)
        is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style", "")
        )
        is_ignored = is_hidden or tag in _IGNORED_TAGS
        if tag == "a":
            self._in_link = "href" in attributes
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open[-1][0].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_element()
        elif not (has_boilerplate_hint or is_ignored):
            return
        if len(self._open) > MAX_DEPTH:
            self._end_element()
        node = Node(tag, " ".join([tag, *words]), names=names.strip())
        node.furniture = has_boilerplate_hint or tag in _LANDMARK_TAGS or tag == "form"
        if not has_boilerplate_hint and (tag == "header" or "header" in words):
            node.furniture = all(element.tag != "article" for element, _ in self._open)
        if tag in _BLOCK_TAGS and not is_ignored:
            self._end_block()
            self._open[-1][0].children.append(node)
        self._open.append((node, []))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0].tag == tag:
                while len(self._open) > depth:
                    self._end_element()
                return
        if tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        self._open[-1][1].append((data, self._in_link))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._end_element()

    def _end_block(self) -> None:
        parent, fragments = self._open[-1]
        if fragments and (
            text := _normalize_whitespace(
                "".join(fragment for fragment, _ in fragments)
            )
        ):
            link_lengths = [len(fragment) for fragment, is_link in fragments if is_link]
            n_link_chars = min(sum(link_lengths), len(text))
            is_menu = len(
                link_lengths
            ) >= MENU_LINKS and n_link_chars > MENU_SHARE * len(text)
            parent.children.append(
                Node(TEXT, TEXT, is_menu, text, len(text), n_link_chars)
            )
        fragments.clear()

    def _end_element(self) -> None:
        self._end_block()
        self._in_link = False
        node, _ = self._open.pop()
        for child in node.children:
            if not child.furniture:
                node.n_chars += child.n_chars
                node.n_link_chars += child.n_link_chars
        if node.furniture and node.tag not in _LANDMARK_TAGS:
            # A form or a "page-with-sidebar" may wrap the article itself.
            tags = {descendant.tag for descendant in node.walk()}
            node.furniture = not ("main" in tags or tags >= {"h1", "p"})
        elif node.tag in ("ul", "ol", "div", "section", "td"):
            title = next(
                (descendant.text for descendant in node.walk() if descendant.text), ""
            )
            has_boilerplate_title = _BOILERPLATE_TITLE.fullmatch(title) and all(
                n.tag != "h1" for n in node.walk()
            )
            node.furniture = (
                bool(has_boilerplate_title)
                or node.n_link_chars > MENU_SHARE * node.n_chars
            )


def _normalize_whitespace(text: str) -> str:
    """Trim the text and collapse each run of ASCII whitespace into a single space."""
    return b" ".join(text.encode().split()).decode()
