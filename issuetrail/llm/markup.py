"""Parse real-world HTML into a tree of blocks and flag the boilerplate."""

import re
from html.parser import HTMLParser

# HTML tags grouped by role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "p pre blockquote li dt dd caption figcaption".split()
)
CONTAINER_TAGS = frozenset("ul ol dl table thead tbody tfoot tr figure hgroup".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog search".split())
_SECTION_TAGS = frozenset(
    "article main section div center address details summary td th".split()
)
_BLOCK_TAGS = (
    TEXT_BLOCKS
    | CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | _SECTION_TAGS
    | {"fieldset", "legend"}
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas video audio"
    " button select textarea label".split()
)
# A start tag implicitly closes an open element in the first set, unless an element in the second
# set is still open inside it.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search"
    " dialog alertdialog alert menu menubar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead"
    " header footer sidebar aside widget ad ads advert adverts advertisement advertising sponsor"
    " sponsored promo banner notice cookie cookies consent gdpr popup modal newsletter subscribe"
    " signup share sharing social related recommended comment comments reply replies disqus".split()
)
# A class such as "has-sidebar" or "category-social" describes its element's content or state.
_QUALIFIERS = frozenset("has with without no is category tag".split())
# These words distinguish an article header from the site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block:
    """A block element. `content` holds text, child blocks, and None for an `<hr>` or blank line.

    The counts initially cover only the element's own text and inline elements.
    """

    def __init__(
        self,
        tag: str,
        parent: "Block | None",
        kind: str = "",
        is_boilerplate: bool = False,
    ):
        self.tag = tag
        self.parent = parent
        self.kind = kind
        self.is_furniture = is_boilerplate
        self.content: list[str | Block | None] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.density_sum = 0.0
        self.has_title = self.has_prose = False

    def children(self) -> list["Block"]:
        """Return the direct child blocks."""
        return [item for item in self.content if isinstance(item, Block)]


def parse_blocks(html: str) -> list[Block]:
    """Return all blocks of a page in document order, body first. Tolerates malformed input."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("body", None)]
        # Stack of open elements: (tag, block that receives its text, whether the text is visible).
        self._open: list[tuple[str, Block, bool]] = [("body", self.blocks[0], True)]
        self._depths: dict[str, list[int]] = {}
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self._close(
                {"p", *HEADINGS} if tag in TEXT_BLOCKS else {"p"}, _IGNORED_TAGS
            )
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        _, block, is_visible = self._open[-1]
        if tag in ("br", "hr") and is_visible:
            block.content.append(None if tag == "hr" or self._after_break else " ")
            self._after_break = True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        attributes = {name: value or "" for name, value in attrs}
        is_boilerplate = self._is_furniture(tag, attributes)
        is_visible = (
            is_visible and tag not in _IGNORED_TAGS and not _is_hidden(attributes)
        )
        if is_visible and tag in _BLOCK_TAGS:
            block = Block(tag, block, attributes.get("class", ""), is_boilerplate)
            block.parent.content.append(block)
            self.blocks.append(block)
        elif is_boilerplate:
            is_visible = False
        elif is_visible and tag == "a":
            block.tags += 1
            block.link_tags += 1
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, block, is_visible))

    def handle_endtag(self, tag: str) -> None:
        self._close(
            HEADINGS if tag in HEADINGS else {tag}, inline=tag not in _BLOCK_TAGS
        )

    def handle_data(self, data: str) -> None:
        _, block, is_visible = self._open[-1]
        if is_visible:
            n_chars = len(data.strip())
            block.content.append(data)
            block.chars += n_chars
            block.link_chars += n_chars if "a" in self._depths else 0
            self._after_break &= not n_chars

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class fails on most of them."""
        return self.parse_bogus_comment(i, report)

    def _close(self, tags, scope_tags=frozenset(), inline: bool = False) -> None:
        """Close the innermost open element matching `tags`, along with its unclosed descendants."""
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(scope_tags):
            return
        tag, block, is_visible = self._open[depth]
        if inline and is_visible and tag != "a" and block is not self._open[-1][1]:
            return
        while len(self._open) > depth:
            tag = self._open.pop()[0]
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        signals = {tag} & _BOILERPLATE_TAGS | {
            attributes.get("role")
        } & _BOILERPLATE_ROLES
        # Skip headings, whose ids derive from their text, and code, which is highlighted by class.
        if (
            attributes
            and tag not in HEADINGS
            and self._depths.keys().isdisjoint(("pre", "code"))
        ):
            for (
                name
            ) in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
                words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
                if words & _ARTICLE_WORDS:
                    words.discard("header")
                if words.isdisjoint(_QUALIFIERS):
                    signals |= words & _BOILERPLATE_WORDS
        if "article" in self._depths:
            signals.discard("header")
        return bool(signals)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
