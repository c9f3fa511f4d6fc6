"""DOM node features for the content extraction model: tags, name attributes and subtree text."""

import re
from collections.abc import Sequence

import numpy as np

from waymark.llm.dom import ID_PREFIX, TEXT_TAG, Node, Page
from waymark.llm.tree_model import Forest

# HTML tags grouped by their role in a page.
TAG_KINDS = {
    "container": "div section center details tbody thead tfoot tr",
    "root": "body",
    "text": TEXT_TAG,
    "paragraph": "p pre blockquote figure figcaption caption summary",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl table",
    "item": "li dt dd td th",
    "article": "article main",
    "header": "header",
    "furniture": "nav menu aside footer dialog search",
    "form": "form fieldset legend",
}
# Keywords in class, id and role attributes, grouped by the kind of element they usually indicate.
NAME_HINTS = {
    "furniture": r"""ad ads adv advert\w* adsense adsbygoogle adslot adbox sponsor\w* promo\w*
        comments? commentlist disqus discussion reply replies respond responses cookies? consent
        gdpr notice alert popup modal overlay paywall newsletter subscri\w+ signup login share
        sharing social related recommend\w* popular trending breadcrumbs? crumbs pagination pager
        tags toolbar copyright legal contentinfo complementary widgets? skip""",
    "frame": """nav navbar navigation menu menubar topnav topbar sidebar side aside rail footer foot
        banner masthead""",
    "insert": "comments? commentlist disqus reply replies respond ads? newsletter signup",
    "heading": "header head top",
    "content": r"article\w* content post entry story main body text prose blog",
    "layout": "layout wrap wrapper container page site",
}
# Phrases typical of short boilerplate notices around and inside articles.
NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|newsletter|says:|wrote:"
    r"|^(?:copyright|advertisement|sponsored|subscribe|sign up|share (?:this|on)|read more"
    r"|related|(?:\d+ |reader )?comments?|leave a (?:reply|comment))\b"
)
MAX_NOTICE_CHARS = 300
MIN_PROSE_CHARS = 80
# A short phrase without sentence punctuation, either alone or followed by a colon.
BYLINE_PATTERN = re.compile(r"[^.!?:]{1,40}(?::|$)")

_TAG_TO_KIND = {tag: kind for kind, tags in TAG_KINDS.items() for tag in tags.split()}
_HINT_PATTERNS = [
    re.compile(rf"\b(?:{'|'.join(words.split())})\b") for words in NAME_HINTS.values()
]
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifiers like "has-sidebar" describe an element's contents, not its role.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no) \w+")


def build_page_forest(pages: Sequence[Page]) -> Forest:
    """Concatenate the DOM trees of one or more pages into a forest with a feature row per node."""
    trees = _NodeArrays(pages)
    is_headline = _find_headlines(trees)
    post_flags = _posts(trees)
    is_aside_candidate = _find_asides(trees, is_headline)
    is_thread = trees.share_in_children(post_flags["signed"]) >= 0.5
    is_section, id_matches_heading = _find_article_sections(
        trees, is_aside_candidate & ~is_thread
    )
    is_aside = is_aside_candidate & ~is_section
    # Exclude asides and their descendants from the totals of enclosing containers.
    in_main_flow = ~(is_aside | trees.inside(is_aside))
    features = [
        np.ones(len(is_aside)),
        *trees.is_kind.values(),
        *(has_hint & ~is_section for has_hint in trees.named.values()),
        is_aside,
        is_section,
        id_matches_heading,
        is_section & trees.named["insert"],
        is_section
        * _safe_ratio(trees.below(trees.link_chars), trees.below(trees.chars)),
        *(is_post & in_main_flow for is_post in post_flags.values()),
        *(
            trees.share_in_children(is_post & in_main_flow)
            for is_post in post_flags.values()
        ),
        *_text_features(trees, in_main_flow, is_headline),
        *_position_features(trees, in_main_flow, is_headline),
    ]
    flow_chars = trees.chars * in_main_flow
    weights = _safe_ratio(flow_chars, trees.below(flow_chars)[trees.root])
    return Forest(
        trees.parent, trees.depth, np.stack(features, axis=1, dtype=float), weights
    )


class _NodeArrays:
    """Per-node arrays for a batch of pages, in document order so each subtree is an index range."""

    def __init__(self, pages: Sequence[Page]):
        self.nodes = nodes = [node for page in pages for node in page.nodes]
        self._sizes = [len(page.nodes) for page in pages]
        self._starts = np.cumsum(self._sizes) - self._sizes
        self.root = np.repeat(self._starts, self._sizes)
        parent, end, self.depth, self.chars, self.link_chars, self.n_controls = (
            np.array(
                [
                    (n.parent, n.end, n.depth, len(n.text), n.link_chars, n.n_controls)
                    for n in nodes
                ]
            ).T
        )
        self.parent, self._end = np.maximum(parent, 0) + self.root, end + self.root
        kinds = np.array([_TAG_TO_KIND.get(node.tag, "container") for node in nodes])
        self.is_kind = {kind: kinds == kind for kind in TAG_KINDS}
        hints_by_names = {
            names: _match_name_hints(names) for names in {node.names for node in nodes}
        }
        self.named = dict(
            zip(NAME_HINTS, np.array([hints_by_names[node.names] for node in nodes]).T)
        )
        self.is_title = np.array(
            [
                _is_title(n.text, title)
                for title, page_nodes in pages
                for n in page_nodes
            ]
        )
        self.is_notice = np.array([_is_notice(node.text) for node in nodes])
        self.is_imprint = self.is_notice & np.array(
            ["©" in node.text for node in nodes]
        )
        self.is_article = self.is_kind["article"] | self.named["content"]
        self.n_blocks = self.below(self.is_kind["text"])
        is_single_block = self.is_kind["container"] & (self.n_blocks == 1)
        self.is_paragraph = (
            self.is_kind["paragraph"] | self.is_kind["text"] | is_single_block
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self._end] - prefix_sums[:-1]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the preceding nodes of the same page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def over_children(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's direct children."""
        return np.bincount(self.parent, values * (self.depth > 0), len(values))

    def share_in_children(self, flags: np.ndarray) -> np.ndarray:
        """Return the fraction of each node's text blocks that are in its flagged children."""
        return _safe_ratio(self.over_children(self.n_blocks * flags), self.n_blocks)

    def inside(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node has a flagged ancestor."""
        end_counts = np.bincount(self._end[flags], minlength=len(flags) + 1)[:-1]
        return np.cumsum(flags - end_counts) > flags

    def first_block(self) -> np.ndarray:
        """Return the index of each subtree's first text block, or of its root if it has none."""
        block_indices = np.append(np.flatnonzero(self.chars), 0)
        node_indices = np.arange(len(self.chars))
        return np.where(
            self.n_blocks > 0,
            block_indices[np.searchsorted(block_indices[:-1], node_indices)],
            node_indices,
        )

    def page_max(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of `values` over each node's page."""
        return np.repeat(np.maximum.reduceat(values, self._starts), self._sizes)


def _find_headlines(trees: _NodeArrays) -> np.ndarray:
    """Flag heading text that matches the title, falling back to an h1 that is not just a link."""
    in_h1 = trees.is_kind["text"] & trees.is_kind["headline"][trees.parent]
    in_heading = in_h1 | trees.is_kind["heading"][trees.parent]
    score = in_h1 * (1 + (trees.link_chars < trees.chars)) + 3 * (
        trees.is_title & in_heading
    )
    in_article_h1 = in_h1 & trees.inside(trees.is_article)
    return in_article_h1 | ((score > 1) & (score == trees.page_max(score)))


def _find_asides(trees: _NodeArrays, is_headline: np.ndarray) -> np.ndarray:
    """Flag nodes marked up as boilerplate, unless they wrap the article (e.g. a page-wide form)."""
    is_kind = trees.is_kind
    has_hint = trees.named
    is_article = trees.is_article
    subtree_chars = trees.below(trees.chars)
    contains_headline = trees.below(is_headline) > 0
    is_boilerplate = has_hint["furniture"] | is_kind["furniture"]
    is_wrapper_candidate = contains_headline | (
        ~is_boilerplate & (trees.below(is_article) > is_article)
    )
    wraps_article = (
        (trees.below(is_article & contains_headline) > 0)
        | (is_wrapper_candidate & (subtree_chars > 0.4 * subtree_chars[trees.root]))
        | (is_kind["form"] & (subtree_chars == subtree_chars[trees.root]))
    )
    is_banner = (
        (is_kind["header"] | has_hint["heading"])
        & ~trees.inside(is_article)
        & ~contains_headline
    )
    return (
        is_boilerplate | is_banner | has_hint["frame"] | is_kind["form"]
    ) & ~wraps_article


def _find_article_sections(
    trees: _NodeArrays, is_aside_candidate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find aside candidates that are article sections named for their topic, not their role.

    Authors give sections and headings anchor ids such as "legal" or "social-impact". Such a section
    starts with a heading, which often matches the id.

    Returns two masks: whether each node is such a section, and whether its id matches its heading.
    """
    is_kind = trees.is_kind
    first_block = trees.first_block()
    starts_with_heading = is_kind["heading"][trees.parent[first_block]] & (
        trees.n_blocks > 0
    )
    in_article = trees.inside(trees.is_article) | ~trees.page_max(trees.is_article)
    is_section, id_matches_heading = np.zeros((2, len(first_block)), bool)
    is_section_candidate = (
        is_aside_candidate
        & starts_with_heading
        & in_article
        & (is_kind["container"] | is_kind["heading"])
    )
    for i in np.flatnonzero(is_section_candidate):
        node = trees.nodes[i]
        id_matches_heading[i] = _name_matches_heading(
            node, trees.nodes[first_block[i]].text
        )
        is_section[i] = id_matches_heading[i] or (
            node.tag != "div" and node.names[:1] == ID_PREFIX
        )
    return is_section, id_matches_heading


def _name_matches_heading(node: Node, heading: str) -> bool:
    id_words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(node.names.partition(ID_PREFIX)[2])
    }
    return bool(id_words) and id_words <= set(
        _NAME_WORD_PATTERN.findall(heading.lower())
    )


def _posts(trees: _NodeArrays) -> dict[str, np.ndarray]:
    """Flag likely thread posts: nodes with no heading and similar siblings, a byline, or both."""
    is_kind = trees.is_kind
    subtree_size = trees.below(np.ones_like(trees.depth))
    has_no_heading = trees.below(is_kind["heading"] | is_kind["headline"]) == 0
    candidates = np.flatnonzero(
        (is_kind["container"] | is_kind["article"])
        & has_no_heading
        & (subtree_size > 2)
    )
    group_keys = np.stack([trees.parent, trees.n_blocks], axis=1)[candidates]
    _, group_ids, group_sizes = np.unique(
        group_keys, axis=0, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(subtree_size), bool)
    is_repeated[candidates] = group_sizes[group_ids] > 1
    has_byline = (
        is_kind["container"] & has_no_heading & np.isin(trees.n_blocks, (1, 2, 3, 4))
    )
    first_texts = (trees.nodes[i].text for i in trees.first_block()[has_byline])
    has_byline[np.flatnonzero(has_byline)] = [
        bool(BYLINE_PATTERN.match(text)) for text in first_texts
    ]
    return {
        "repeated": is_repeated,
        "signed": has_byline,
        "both": is_repeated & has_byline,
    }


def _text_features(
    trees: _NodeArrays, in_main_flow: np.ndarray, is_headline: np.ndarray
) -> list[np.ndarray]:
    """Compute features for how much each subtree resembles prose, links, notices, forms or threads."""

    def subtree_sum(values: np.ndarray) -> np.ndarray:
        return trees.below(values * in_main_flow)

    flow_chars = subtree_sum(trees.chars)
    prose_chars = subtree_sum(trees.chars - trees.link_chars)
    n_blocks = subtree_sum(trees.chars > 0)
    n_link_blocks = subtree_sum(trees.link_chars > 0.8 * trees.chars)
    is_non_headline_container = ~trees.is_paragraph & (trees.below(is_headline) == 0)
    is_post = (trees.is_kind["container"] | trees.is_kind["item"]) & np.isin(
        n_blocks, (2, 3, 4)
    )
    return [
        _safe_ratio(flow_chars - prose_chars, flow_chars),
        prose_chars < 0.4 * flow_chars,
        _safe_ratio(n_link_blocks, n_blocks) * is_non_headline_container,
        np.minimum(np.log1p(prose_chars) / 6, 1),
        _safe_ratio(prose_chars, prose_chars[trees.root]),
        _safe_ratio(
            subtree_sum(trees.chars * (trees.chars >= MIN_PROSE_CHARS)), flow_chars
        ),
        _safe_ratio(subtree_sum(trees.is_notice), n_blocks),
        _safe_ratio(subtree_sum(trees.is_imprint), n_blocks),
        subtree_sum(trees.is_imprint) > 0,
        is_non_headline_container & (subtree_sum(trees.is_notice) > 0),
        is_non_headline_container & (subtree_sum(trees.n_controls) > 0),
        is_non_headline_container
        * _safe_ratio(trees.over_children(n_blocks * is_post), n_blocks),
        n_blocks == 0,
        n_blocks == 1,
    ]


def _position_features(
    trees: _NodeArrays, in_main_flow: np.ndarray, is_headline: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position relative to the headline, lead paragraph and densest container."""
    prose_chars = (trees.chars - trees.link_chars) * in_main_flow
    contains_headline = trees.below(is_headline) > 0
    follows_headline = trees.before(is_headline) > 0
    is_prose = (
        follows_headline
        & (prose_chars >= MIN_PROSE_CHARS)
        & ~trees.is_notice
        & ~is_headline
    )
    contains_lead = trees.below(is_prose & (trees.before(is_prose) == 0)) > 0
    is_common_ancestor = contains_headline & contains_lead
    is_lowest_common_ancestor = is_common_ancestor & (
        trees.over_children(is_common_ancestor) == 0
    )
    child_prose_chars = (
        trees.over_children(trees.below(prose_chars) * trees.is_paragraph)
        * ~trees.is_paragraph
    )
    is_densest = (child_prose_chars > 0) & (
        child_prose_chars == trees.page_max(child_prose_chars)
    )
    has_headline_child = (
        trees.over_children(contains_headline & (trees.n_blocks <= 3)) > 0
    )
    is_article = trees.is_article & in_main_flow

    def follows(flags: np.ndarray) -> np.ndarray:
        return (trees.before(flags) > 0) & ~trees.inside(flags)

    return [
        follows(is_lowest_common_ancestor),
        follows(is_lowest_common_ancestor & is_article),
        follows(is_lowest_common_ancestor & is_densest),
        contains_headline,
        contains_headline[trees.root] & ~contains_headline & ~follows_headline,
        contains_lead,
        is_lowest_common_ancestor,
        trees.inside(is_lowest_common_ancestor),
        has_headline_child,
        has_headline_child & (child_prose_chars > 0),
        (child_prose_chars > 0)[trees.parent],
        trees.over_children(trees.is_kind["heading"] | trees.is_kind["headline"]) > 0,
        is_densest,
        trees.below(is_densest) > is_densest,
        trees.inside(is_densest),
        is_article,
        trees.below(is_article) > is_article,
        trees.inside(is_article),
    ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _match_name_hints(names: str) -> list[bool]:
    words = _MODIFIER_PATTERN.sub(
        "", " ".join(_NAME_WORD_PATTERN.findall(names)).lower()
    )
    return [bool(pattern.search(words)) for pattern in _HINT_PATTERNS]


def _is_title(text: str, title: str) -> bool:
    """Return whether the text is the page title, or the part before or after the site name."""
    return bool(text) and (
        title.startswith(text) or (2 * len(text) > len(title) and text in title)
    )


def _is_notice(text: str) -> bool:
    return 0 < len(text) <= MAX_NOTICE_CHARS and bool(
        NOTICE_PATTERN.search(text.lower())
    )
