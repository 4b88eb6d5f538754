"""Split an HTML page into text blocks, each annotated with the context of its enclosing elements."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_BLOCK_TAGS = frozenset(_HEADING_LEVELS).union(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Elements whose content is not rendered as page text.
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Tags, roles, ids and class names that identify a page's main region or an article.
_MAIN_NAME = re.compile("main|(main|page)?[-_]?content", re.IGNORECASE)
_ARTICLE_NAME = re.compile(
    "(article|entry|post|story)[-_]*(body|content|text)?", re.IGNORECASE
)
_REGION_TAGS = ("div", "section", "td")

# Tags, roles and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)

# Open elements that a start tag implicitly closes, and the containers that bound the search.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "tr": ("tr",),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th"), "a": ("a",)}
_CONTAINER_TAGS = ("dl", "ol", "table", "ul")

# Python rejects integers with thousands of digits. Eight digits already exceed any code point.
_LONG_CHAR_REFERENCE = re.compile("&#([0-9]{10,})")


class ElementContext(NamedTuple):
    """Properties that text inherits from its enclosing elements.

    `unread` marks hidden or ignored content. `heading` is the heading level, or 0. `article` is 1
    in the page's main region and 2 in an article. `furniture` marks explicit boilerplate.
    `suspicion` counts enclosing forms and elements whose names suggest boilerplate, either of which
    may just wrap the whole page.
    """

    unread: bool = False
    link: bool = False
    heading: int = 0
    article: int = 0
    furniture: bool = False
    suspicion: int = 0


class Block(NamedTuple):
    """A paragraph, heading, list item or cell, with the fraction of its characters in links."""

    text: str
    link_density: float
    place: ElementContext


def split_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in page order. Parsing of malformed markup is best-effort."""
    parser = _BlockParser()
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
    )
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [("", ElementContext())]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._characters: Counter[ElementContext] = Counter()
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS and not self._open[-1][1].unread:
            self._end_block()
            self._leave(self._depth_of("p"))
        if tag in _IMPLIED_END_TAGS:
            depth = self._depth_of(*_IMPLIED_END_TAGS[tag])
            self._leave(depth if depth > self._depth_of(*_CONTAINER_TAGS) else 0)
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(
                (tag, _derive_context(self._open[-1][1], tag, dict(attrs)))
            )

    def handle_endtag(self, tag):
        self._leave(self._depth_of(tag))
        if tag in _BLOCK_TAGS and not self._open[-1][1].unread:
            self._end_block()

    def handle_data(self, data):
        ctx = self._open[-1][1]
        if not ctx.unread:
            self._parts.append(data)
            if visible_chars := len(data.strip()):
                self._characters[ctx] += visible_chars
                self._after_break = False

    def parse_marked_section(self, i, report=1):
        """Parse `<![...]>` as a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Discard the rest of the page after an unterminated tag or comment, as browsers do.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _depth_of(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max((self._depths.get(tag) or [0])[-1] for tag in tags)

    def _leave(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop()[0]].pop()

    def _line_break(self) -> None:
        """Treat one `<br>` as whitespace and two in a row as a block boundary."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if self._characters:
            link_chars = sum(
                count for ctx, count in self._characters.items() if ctx.link
            )
            ctx = max(self._characters, key=self._characters.get)
            text = " ".join("".join(self._parts).split())
            self.blocks.append(Block(text, link_chars / self._characters.total(), ctx))
        self._parts.clear()
        self._characters.clear()


def _derive_context(
    parent: ElementContext, tag: str, attrs: dict[str, str | None]
) -> ElementContext:
    role = attrs.get("role")
    keywords = set()
    article_level = {"main": 1, "article": 2}.get(tag, 0)
    if attrs and tag not in ("html", "body", "main"):
        attr_text = " ".join(
            attrs.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        for level, pattern in enumerate((_MAIN_NAME, _ARTICLE_NAME), start=1):
            if tag in _REGION_TAGS and any(map(pattern.fullmatch, attr_text.split())):
                article_level = level
        # An article's classes often name its topics, so match only whole class names there.
        words = (
            attr_text.split()
            if tag == "article"
            else re.findall("[A-Z]?[a-z]+|[A-Z]+", attr_text)
        )
        keywords = set(map(str.lower, words))
    is_hidden = "hidden" in attrs or bool(
        _INVISIBLE_STYLE.search(attrs.get("style") or "")
    )
    # A header inside an article holds its title; any other header is a site header.
    is_site_header = not parent.article and (tag == "header" or "header" in keywords)
    maybe_boilerplate = (
        tag == "form"
        or is_site_header
        or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or is_site_header
        and tag == "header"
    )
    return ElementContext(
        unread=parent.unread or tag in _IGNORED_TAGS or is_hidden,
        link=parent.link or (tag == "a" and "href" in attrs),
        heading=_HEADING_LEVELS.get(tag, 0) if tag in _BLOCK_TAGS else parent.heading,
        article=max(parent.article, article_level),
        furniture=parent.furniture or is_boilerplate,
        suspicion=parent.suspicion + maybe_boilerplate,
    )
