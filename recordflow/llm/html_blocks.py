"""Parse an HTML page into text blocks, each with its root-to-leaf tag path."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Block-level, void (no end tag) and raw text (no nested markup) elements, per the HTML standard.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements used for page layout rather than text structure.
CONTAINER_TAGS = frozenset("article div main td".split())
# Elements whose text is not rendered as page content.
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<({'|'.join(RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}"
    r"(?:(?<=/)>|>?(?P<raw>.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?"
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*")


@dataclass(eq=False)
class TagPath:
    """A path from the root, shared by elements whose tag, classes and id tokens match at every level.

    `elements` counts those elements. For the last path segment, `names` holds the tokens of each
    class, role and itemprop value, and `anchor` holds the tokens of the id.
    """

    parent: "TagPath | None"
    tag: str
    names: tuple[tuple[str, ...], ...] = ()
    anchor: tuple[str, ...] = ()
    elements: int = 0
    children: dict = field(default_factory=dict, repr=False)


@dataclass(eq=False)
class Box:
    """A layout container. Siblings on one path share a box only if they have a class or are in an article."""

    parent: "Box | None"
    path: TagPath
    elements: int = 1


@dataclass(frozen=True, eq=False)
class TextBlock:
    path: TagPath
    box: Box
    text: str
    links: int
    link_length: int
    has_own_words: bool


@dataclass(frozen=True)
class _Element:
    tag: str
    path: TagPath
    box: Box
    in_link: bool = False
    unread: bool = False


class ParsedPage:
    """A page's `title`, its `blocks` in document order, and its `paths` and `boxes`, parents first.

    Malformed HTML is tolerated: missing end tags are inferred and unmatched ones are ignored.
    """

    def __init__(self, html: str):
        self.title = ""
        self.paths = [TagPath(None, "body")]
        self.boxes = [Box(None, self.paths[0])]
        self.blocks: list[TextBlock] = []
        self._open = [_Element("", self.paths[0], self.boxes[0])]
        # Index the depths of open elements by tag to avoid scanning the stack.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._last_box: dict[tuple[Box, TagPath], Box] = {}
        self._pieces: list[str] = []
        self._links = 0
        self._link_length = 0
        self._has_own_words = False
        self._after_break = False

        offset = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._text(html[offset : markup.start()])
            offset = markup.end()
            if markup["end"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
            elif markup["raw"] and markup[1].lower() == "title" and not self.title:
                self.title = " ".join(_decode_entities(markup["raw"]).split())
        self._text(html[offset:])
        self._end_block()

    def _text(self, raw_text: str) -> None:
        if not raw_text or self._open[-1].unread:
            return
        text = _decode_entities(raw_text)
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._open[-1].in_link:
            self._link_length += len(" ".join(text.split()))
        elif not self._has_own_words:
            self._has_own_words = any(map(str.isalnum, text))

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._end("p")
        if tag in IMPLIED_END_TAGS:
            self._end_implied(*IMPLIED_END_TAGS[tag])
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        is_empty = (
            tag in VOID_TAGS
            or raw_attrs.endswith("/")
            and tag not in BLOCK_TAGS
            and tag != "a"
        )
        if is_empty or tag in ("html", "head", "body"):
            return

        parent = self._open[-1]
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        path = (
            self._step(parent.path, tag, attributes)
            if tag in BLOCK_TAGS
            else parent.path
        )
        is_skipped = parent.unread or tag in SKIPPED_TAGS or _is_hidden(attributes)
        is_link = tag == "a" and "href" in attributes
        self._links += is_link
        box = (
            self._box(parent.box, path, attributes)
            if tag in CONTAINER_TAGS
            else parent.box
        )
        self._depths[tag].append(len(self._open))
        self._open.append(
            _Element(tag, path, box, parent.in_link or is_link, is_skipped)
        )

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag in HEADING_TAGS and self._open[-1].path.tag in HEADING_TAGS:
            tag = self._open[-1].path.tag
        while self._depths[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._depths[closed_tag].pop()
            if closed_tag == tag:
                return

    def _end_implied(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        depths = (
            self._depths[tag][-1]
            for tag in tags_to_close | scope_tags
            if self._depths[tag]
        )
        if (innermost_tag := self._open[max(depths, default=0)].tag) in tags_to_close:
            self._end(innermost_tag)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            link_count = max(self._links, int(self._link_length > 0))
            link_stats = link_count, self._link_length, self._has_own_words
            self.blocks.append(TextBlock(element.path, element.box, text, *link_stats))
        self._pieces, self._links, self._link_length, self._has_own_words = (
            [],
            0,
            0,
            False,
        )

    def _step(self, parent: TagPath, tag: str, attributes: dict[str, str]) -> TagPath:
        # Ignore heading ids: they are usually slugs of the text ("side-effects"), not boilerplate hints.
        id_tokens = (
            () if tag in HEADING_TAGS else _split_identifier(attributes.get("id", ""))
        )
        labels = " ".join(
            attributes.get(name, "") for name in ("class", "role", "itemprop")
        )
        key = (tag, labels, id_tokens)
        if key not in parent.children:
            parent.children[key] = TagPath(
                parent, tag, tuple(map(_split_identifier, labels.split())), id_tokens
            )
            self.paths.append(parent.children[key])
        parent.children[key].elements += 1
        return parent.children[key]

    def _box(self, parent: Box, path: TagPath, attributes: dict[str, str]) -> Box:
        can_reuse_box = attributes.get("class") or self._depths["article"]
        if can_reuse_box and (parent, path) in self._last_box:
            self._last_box[parent, path].elements += 1
        else:
            self._last_box[parent, path] = Box(parent, path)
            self.boxes.append(self._last_box[parent, path])
        return self._last_box[parent, path]


def _split_identifier(name: str) -> tuple[str, ...]:
    return tuple(word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name))


def _decode_entities(raw_text: str) -> str:
    # Truncate long numeric character references, as int() rejects thousands of digits.
    # Eight significant digits are already outside the Unicode range, so the result is unaffected.
    return unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#0\1", raw_text))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "").lower()))
    )
