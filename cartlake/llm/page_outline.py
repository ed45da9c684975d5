"""Parse an HTML page into containers and text blocks, and score each container as main content."""

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# In order: elements that can contain the article, that end a text block, that have no end tag,
# whose content is not markup, and that are boilerplate.
CONTAINER_TAGS = frozenset(
    "article center div header main ol section table td ul".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote body br caption dd details dialog dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 hgroup hr legend li menu nav p pre summary th tr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
# Words in a class, id or role that indicate boilerplate, and prefixes that mark a name as a state
# modifier to ignore (e.g. "has-sidebar").
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert announcement aside banner"
    " breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie"
    " cookies copyright dialog disclaimer disqus foot footer gdpr masthead menu menubar modal nav"
    " navbar navigation newsletter notice pager pagination popup promo rail recommended related"
    " replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar"
    " topbar topnav trending widget".split()
)
STATE_WORDS = frozenset("category has is no tag with without".split())

# A container inherits this fraction of its children's scores, favoring the innermost one that
# encloses the text.
SCORE_DECAY = 0.7
# Keyed by (is marked up as the article, contains the headline).
SCORE_MULTIPLIERS = {
    (False, False): 1.0,
    (False, True): 3.0,
    (True, False): 3.0,
    (True, True): 100.0,
}
BURIED_WEIGHT, MIN_BURIED_CHARACTERS = 0.01, 200
MAX_LINK_SHARE = 0.7
# A headline container with less text than this is treated as just the article's header.
MAX_HEAD_CHARACTERS = 300

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CLOSED_BY = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "a": ("a",)}
_CLOSED_BY |= {"td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}
_SERIAL_NUMBER = re.compile(r"\d{3,}")
_MAX_PATH_CHARACTERS = 400


@dataclass(slots=True, eq=False)
class Container:
    """An element that groups text blocks.

    `path` holds the tags and classes of the element and its ancestors. `furniture` flags boilerplate.
    """

    parent: "Container | None"
    label: str
    furniture: bool = False
    is_article: bool = False
    in_article: bool = False
    has_headline: bool = False
    has_title: bool = False
    wraps_story: bool = False
    path: str = "body"
    characters: int = 0
    link_characters: int = 0
    score: float = 0.0

    @property
    def is_unnamed(self) -> bool:
        """Whether this is a generic div or td with no class or id to indicate its role."""
        return self.label in ("div", "td")


class Outline(NamedTuple):
    """A page's containers, parents first, and its (container, text) blocks in document order."""

    containers: list[Container]
    blocks: list[tuple[Container, str]]


class _Element(NamedTuple):
    label: str
    furniture: bool
    is_header: bool
    is_article: bool


def parse_outline(html: str) -> Outline:
    """Parse a page, tolerating malformed HTML, and score its containers."""
    parser, position = _OutlineParser(), 0
    while markup := _MARKUP.search(html, position):
        parser.text(html[position : markup.start()])
        closing, tag, attributes = markup.groups()
        position = markup.end()
        if not tag:
            continue
        if closing:
            parser.close(tag.lower())
        elif end_pattern := _RAW_TEXT_END_PATTERNS.get(tag.lower()):
            if not attributes.endswith("/"):
                position = end_pattern.search(html, position).start()
            if tag.lower() == "title" and not parser.title:
                parser.title = " ".join(unescape(html[markup.end() : position]).split())
        else:
            parser.open(tag.lower(), attributes)
    parser.text(html[position:])
    parser.end_block()
    _score_containers(parser.containers)
    _assign_paths(parser.containers)
    return Outline(parser.containers, parser.blocks)


class _OutlineParser:
    """Tracks the stack of open elements, handling missing or unmatched end tags like a browser."""

    def __init__(self) -> None:
        self.title = ""
        self.containers = [Container(None, "body")]
        self.blocks: list[tuple[Container, str]] = []
        self._open = [("", self.containers[0], False)]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._link_characters = 0

    def text(self, text: str) -> None:
        if text and not self._open[-1][2]:
            self._pieces.append(unescape(text))
            if self._depths.get("a"):
                self._link_characters += len(self._pieces[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.close("p")
        for sibling in _CLOSED_BY.get(tag, ()):
            depths = self._depths.get(sibling)
            if depths and self._open[depths[-1]][1] is self._open[-1][1]:
                self.close(sibling)
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a":
            return
        element, (_, container, skip_text) = (
            _classify_element(tag, attributes),
            self._open[-1],
        )
        # Inside code blocks, class names such as "comment" are used for syntax highlighting.
        in_code = self._depths.get("pre") or self._depths.get("code")
        is_boilerplate = element.furniture and not (in_code and tag == "span")
        is_boilerplate |= element.is_header and not container.in_article
        if tag in CONTAINER_TAGS or (is_boilerplate and tag in BLOCK_TAGS):
            in_article = container.in_article or element.is_article
            container = Container(
                container, element.label, is_boilerplate, element.is_article, in_article
            )
            self.containers.append(container)
        elif is_boilerplate:
            skip_text = True
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, container, skip_text))

    def close(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if tag in BLOCK_TAGS or (
            depths and self._open[depths[-1]][1] is not self._open[-1][1]
        ):
            self.end_block()
        for _ in range(len(self._open) - depths[-1] if depths else 0):
            self._depths[self._open.pop()[0]].pop()

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            container = self._open[-1][1]
            self.blocks.append((container, text))
            container.characters += len(text)
            container.link_characters += self._link_characters
            container.score += max(len(text) - self._link_characters, 0)
            if self._depths.get("h1") or self._depths.get("h2"):
                # Exclude site-name headings, which make up at most half of the page title.
                is_title = text[:40] in self.title and 2 * len(text) > len(self.title)
                container.has_title |= is_title
                container.has_headline |= is_title or bool(self._depths.get("h1"))
        self._pieces, self._link_characters = [], 0


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> _Element:
    attributes = re.sub("(?<=[a-z])(?=[A-Z])", "-", attributes).lower()
    attrs = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)}
    classes = sorted(attrs.get("class", "").split())
    role = attrs.get("role", "")
    label = (
        ".".join([tag, *classes])
        if classes or "id" not in attrs
        else f"{tag}#{attrs['id']}"
    )
    # Ignore heading ids: they repeat the heading text, so "Related work" would match as boilerplate.
    element_id = "" if re.fullmatch("h[1-6]", tag) else attrs.get("id")
    tokenized_names = (
        re.findall("[a-z]+", name) for name in (*classes, element_id, role) if name
    )
    words = {
        word
        for name in tokenized_names
        if STATE_WORDS.isdisjoint(name[:1])
        for word in name
    }
    words |= {name.replace("-", "") for name in classes}
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    is_main = "main" in (tag, role) or attrs.get("itemprop") == "article-body"
    has_boilerplate_marker = (
        tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)
    )
    return _Element(
        label=label,
        furniture=is_hidden or (has_boilerplate_marker and not is_main),
        is_header=tag == "header" or (tag == "div" and "header" in words),
        is_article=is_main or (tag == "article" and not has_boilerplate_marker),
    )


def _score_containers(containers: list[Container]) -> None:
    """Aggregate text statistics bottom-up, then weight each score by container type and position."""
    for container in reversed(containers[1:]):
        is_link_dense = (
            container.link_characters > MAX_LINK_SHARE * container.characters
        )
        container.furniture |= is_link_dense and not (
            container.has_headline or container.is_article
        )
        if not container.furniture:
            parent = container.parent
            parent.characters += container.characters
            parent.link_characters += container.link_characters
            parent.score += SCORE_DECAY * container.score
            if container.characters < MAX_HEAD_CHARACTERS and not container.is_article:
                parent.has_title |= container.has_title
                belongs_to_article = container.has_title or container.in_article
                parent.has_headline |= container.has_headline and belongs_to_article
            else:
                parent.wraps_story |= container.has_headline or container.wraps_story

    in_boilerplate = set()
    for container in containers:
        is_titled_article = container.is_article and container.has_headline
        if container.furniture or (
            container.parent in in_boilerplate and not is_titled_article
        ):
            in_boilerplate.add(container)
        # A main element wrapping a full article, including its headline, adds only peripheral text.
        is_wrapper = container.wraps_story and not container.label.startswith("article")
        container.score *= SCORE_MULTIPLIERS[
            container.is_article and not is_wrapper, container.has_headline
        ]

    # Some sites wrap everything in a form, or give their content a misleading class.
    has_article = any(c.is_article and c not in in_boilerplate for c in containers)
    for container in in_boilerplate:
        is_fallback = not has_article and container.characters >= MIN_BURIED_CHARACTERS
        container.score *= BURIED_WEIGHT if is_fallback else 0


def _assign_paths(containers: list[Container]) -> None:
    """Set each container's path, masking numeric ids and marking unnamed ones with a headline."""
    for container in containers[1:]:
        suffix = "[h1]" if container.is_unnamed and container.has_headline else ""
        segment = _SERIAL_NUMBER.sub("*", container.label) + suffix
        container.path = f"{container.parent.path.removesuffix('[h1]')}>{segment}"[
            -_MAX_PATH_CHARACTERS:
        ]
