"""Boilerplate and content signals from a tag path's tags and names, used only to weight its ratios."""

from dataclasses import dataclass

from recordflow.llm.html_blocks import HEADING_TAGS, TextBlock, ParsedPage, TagPath

# Tags, and keywords in ids, classes and roles, that indicate boilerplate or main content.
FURNITURE_TAGS = frozenset("aside dialog footer form header menu nav".split())
FURNITURE_NAMES = frozenset(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs byline comment comments
    complementary contentinfo cookie cookies copyright disclaimer footer gdpr login masthead modal
    nav navbar newsletter pager pagination popup promo sidebar signup sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_NAMES = frozenset("article content entry main post story".split())
# Ambiguous keywords: boilerplate in "side-panel" and "related-posts", but a topic in "side-effects".
VAGUE_NAMES = frozenset(
    """alert banner consent dialog foot header menu navigation notice recommended related replies
    reply share sharing side social tags""".split()
)
# Generic layout words that can apply to any part of a page and do not indicate a topic.
LAYOUT_WORDS = tuple(
    """area articles bar block bottom box button buttons container icons inner item left link links
    list media page panel posts right section site slot stories top wrap wrapper""".split()
)
# Prefixes of names that describe a state rather than the element itself, such as "has-sidebar".
MODIFIER_WORDS = frozenset("category has is layout no tag with".split())
MAX_CONTENT_SIGNALS = 2


@dataclass(frozen=True)
class PathRole:
    """A path's boilerplate (`signs`) and content (`marks`) signal counts.

    `doubtful` is the nearest ambiguous element on the path, if any.
    """

    signs: int = 0
    marks: int = 0
    doubtful: TagPath | None = None


def classify_paths(
    page: ParsedPage, headline: TextBlock | None
) -> dict[TagPath, PathRole]:
    # Some sites wrap the whole page in a form, or in an element named after one of its sections.
    wrappers = {headline.path} if headline else set()
    for path in reversed(page.paths):
        if path.tag in ("main", "h1") or path in wrappers:
            wrappers.add(path.parent)

    roles = {page.paths[0]: PathRole()}
    article_headers = set()
    for path in page.paths[1:]:
        parent_role, (signals, is_ambiguous) = roles[
            path.parent
        ], _find_boilerplate_signals(path)
        if path in wrappers:
            signals &= {"aside", "banner", "footer", "header", "masthead", "nav"}
        # An article's own header contains its headings, and may contain its lead as well as a byline.
        if signals == {"header"} and parent_role.marks:
            signals, is_ambiguous = set(), True
            article_headers.add(path)
        is_title = path.tag in HEADING_TAGS and parent_role.doubtful in article_headers
        has_content_name = any(
            CONTENT_NAMES.intersection(name) for name in (*path.names, path.anchor)
        )
        roles[path] = PathRole(
            signs=parent_role.signs + bool(signals),
            marks=min(
                parent_role.marks + (path.tag in CONTENT_TAGS or has_content_name),
                MAX_CONTENT_SIGNALS,
            ),
            doubtful=(
                None if is_title else path if is_ambiguous else parent_role.doubtful
            ),
        )
    return roles


def _find_boilerplate_signals(path: TagPath) -> tuple[set[str], bool]:
    """Return this element's boilerplate keywords, and whether its other words make it ambiguous."""
    signals = set(FURNITURE_TAGS & {path.tag})
    is_ambiguous = False
    for name in (*path.names, path.anchor) if path.tag != "main" else ():
        words = set() if name and name[0] in MODIFIER_WORDS else set(map(_stem, name))
        if not (keywords := words & FURNITURE_NAMES | words & VAGUE_NAMES):
            continue
        if (words - keywords - CONTENT_NAMES).issubset(LAYOUT_WORDS):
            signals |= keywords
        # Skip section ids, which usually just repeat the heading.
        elif name is not path.anchor or path.tag != "section":
            signals |= keywords & FURNITURE_NAMES
            is_ambiguous = path.tag not in HEADING_TAGS
    return signals - {"header"} if path.tag in HEADING_TAGS else signals, is_ambiguous


def _stem(word: str) -> str:
    """Return the keyword prefix of a compound such as "commentlist", or the word unchanged."""
    stems = map(word.removesuffix, LAYOUT_WORDS) if word.endswith(LAYOUT_WORDS) else ()
    keywords = (
        stem
        for stem in (word, *stems)
        if stem in FURNITURE_NAMES or stem in VAGUE_NAMES
    )
    return next(keywords, word)
