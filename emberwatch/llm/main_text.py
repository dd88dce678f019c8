"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

Text length and punctuation counts are aggregated by root-to-leaf tag path. The totals and per-block
ratios are combined into one score per path, then smoothed over neighbours in the tree and in
document order. Blocks whose path meets a threshold form the main text. This keeps a one-word
paragraph that has long siblings, while dropping a long ad.
"""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.corpus import text_or_empty
from emberwatch.llm.furniture import BOILERPLATE_TAGS, furniture_words
from emberwatch.llm.html_blocks import Page, TagPath
from emberwatch.llm.tasks import Columns, derive_columns

THRESHOLD = 0.5
PUNCTUATION = ".,;:!?。，、！？"

_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_PROSE_TAGS = _HEADINGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_TABLE_TAGS = frozenset(
    {"caption", "table", "tbody", "td", "tfoot", "th", "thead", "tr"}
)
_LEAD_NAME = re.compile(
    r"\b(?:abstract|deck|intro|lead|lede|standfirst|subtitle|summary)\b"
)

# Fraction of a score that propagates across a container element during smoothing.
_WITHIN_ARTICLE_WEIGHT = 0.85
_PLAIN_GROUP_WEIGHT = 0.8
_NAMED_SECTION_WEIGHT = 0.65
_CROSS_BOUNDARY_WEIGHT = 0.3
# Bonus for paths with the same tags as the best path, and the max steps to a common ancestor.
_RELATED_PATH_WEIGHT = 0.45
_RELATED_PATH_STEPS = 3
# Bonus for paths positioned as the headline, the lead or content embedded in the body.
_TEXT_FLOW_FACTOR = 0.5
# Minimum average block length for a lead, as a fraction of the best path's average.
_LEAD_LENGTH = 0.4
_MAX_FORM_BLOCKS = 3


def extract_main_text(pages_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text``, the headline and article extracted from ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. The text is empty for null or boilerplate-only pages. Malformed or
    truncated HTML is parsed on a best-effort basis, ties go to the earlier path, and duplicate
    rows are preserved. Each page is processed independently, so no shuffle is needed.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        return [[main_text(markup, threshold) for markup in html_batch.to_pylist()]]

    html_col = F.make_valid_utf8(text_or_empty("html"))
    return derive_columns(
        pages_df, ["page_id", "url"], [html_col], extract_batch, "text string"
    )


def main_text(markup: str, threshold: float = THRESHOLD) -> str:
    """Return the text of the blocks whose path has a smoothed score of at least ``threshold``."""
    page = Page(markup.removeprefix("\N{BYTE ORDER MARK}"), PUNCTUATION)
    scores = _PathTree(page).smoothed_scores()
    return "\n\n".join(
        text for path, text in page.blocks if scores.get(path, 0) >= threshold
    )


class _PathTree:
    def __init__(self, page: Page) -> None:
        paths = self._paths = page.paths
        self._titled = _find_title_heading(page)
        self._blocks_below = {path: path.blocks for path in paths}
        self._links_below = {path: path.blocks * (path.tag == "a") for path in paths}
        self._prose_below = {path: path.length - path.link_length for path in paths}
        self._above_title = {path for path in paths if path.tag in ("h1", "main")}
        self._above_title.add(self._titled)
        for path in reversed(paths[1:]):
            for subtree_totals in (
                self._blocks_below,
                self._links_below,
                self._prose_below,
            ):
                subtree_totals[path.parent] += subtree_totals[path]
            if path in self._above_title:
                self._above_title.add(path.parent)
        self._parts = Counter(path.parent for path in paths if self._blocks_below[path])
        self._in_article: set[TagPath] = set()
        self._marks = {paths[0]: frozenset[str]()}
        # Maps each path to the container of its paragraphs, lists or tables.
        self._box = {paths[0]: paths[0]}
        for path in paths[1:]:
            self._marks[path] = self._marks[path.parent] | self._furniture_marks(path)
            is_text = (
                path.tag in _PROSE_TAGS or path.tag in _TABLE_TAGS or path.tag == "a"
            )
            self._box[path] = self._box[path.parent] if is_text else path
            if path.parent.tag == "article" or path.parent in self._in_article:
                self._in_article.add(path)

    def smoothed_scores(self) -> dict[TagPath, float]:
        """Return each candidate path's own score plus the score propagated from the best path."""
        candidates = [
            path for path in self._paths if path.blocks and self._may_be_content(path)
        ]
        if not candidates:
            return {}
        headlines = [path for path in candidates if path is self._titled]
        headlines = headlines or [
            path for path in candidates if _block_tag(path) == "h1"
        ]
        headline_proximity = self._closeness(headlines[0]) if headlines else Counter()
        fused = {
            path: self._fused(path) * (0.1 + headline_proximity[path])
            for path in candidates
        }
        best = max(fused, key=fused.get)
        best_proximity = self._closeness(best)
        headline = max(headlines, key=best_proximity.get, default=None)
        body = self._twins(best, headline)
        body_range = range(
            min(path.first for path in body), max(path.last for path in body)
        )
        scores = {}
        for path in candidates:
            in_flow = (
                path is headline
                or (
                    path.first < body_range.start
                    and self._is_lead(path, headline, best)
                )
                or (path.first in body_range and self._is_insert(path, best))
            )
            bonus = (
                _TEXT_FLOW_FACTOR if in_flow else _RELATED_PATH_WEIGHT * (path in body)
            )
            scores[path] = (
                best_proximity[path] + bonus + 0.5 * fused[path] / fused[best]
            )
        return self._shared_within_boxes(scores, body, body_range)

    def _shared_within_boxes(
        self, scores: dict[TagPath, float], body: set[TagPath], body_range: range
    ) -> dict[TagPath, float]:
        """Propagate paragraph scores to the headings, lists and links in the same container."""
        container_scores: Counter[TagPath] = Counter()
        for path, score in scores.items():
            if path.tag == "p" and (path.blocks > path.parent.elements or path in body):
                container_scores[path.parent] = max(
                    container_scores[path.parent], score
                )
        result = dict(scores)
        for path, container in self._box.items():
            if path in scores and container is not path:
                result[path] = max(scores[path], container_scores[container])
            elif (
                path.tag == "a"
                and container is not path.parent
                and not self._marks[path]
            ):
                is_paragraph = path.parent.tag == "p" and path.first in body_range
                result[path] = scores.get(
                    path.parent, container_scores[container] * is_paragraph
                )
        return result

    def _fused(self, path: TagPath) -> float:
        """Return text length per container times sqrt(text per block * punctuation per block)."""
        group = path.parent or path
        while group.parent and self._blocks_below[group] <= group.elements:
            group = group.parent
        text_length = 1 + path.length - path.link_length
        text_ratio = text_length / (path.blocks + 1)
        punctuation_ratio = (path.punctuation + 0.5) / (path.blocks + 1)
        return text_length / group.elements * (text_ratio * punctuation_ratio) ** 0.5

    def _twins(self, best: TagPath, headline: TagPath | None) -> set[TagPath]:
        """Return the best path and any paths that differ from it only in class, id or role.

        The search is limited to the smallest subtree that contains the best path, the headline
        and at least two blocks.
        """
        root, tags = best, []
        headline_ancestors = set(
            _iter_path_to_root(headline) if headline else self._paths
        )
        while root.parent and (
            self._blocks_below[root] < 2 or root not in headline_ancestors
        ):
            tags.append(root.tag)
            root = root.parent
        if len(tags) > _RELATED_PATH_STEPS or not root.parent:
            return {best}
        nodes = [root]
        for tag in reversed(tags):
            nodes = [
                path
                for node in nodes
                for path in node.children.values()
                if path.tag == tag
            ]
        return {node for node in nodes if node.blocks and self._may_be_content(node)}

    def _is_lead(self, path: TagPath, headline: TagPath | None, best: TagPath) -> bool:
        """Return whether a path before the body is a lead paragraph following the headline."""
        if headline is None or path.first < headline.first:
            return False
        is_long = path.length / path.blocks >= _LEAD_LENGTH * best.length / best.blocks
        is_nearby = path.parent in (self._box[headline], self._box[headline].parent)
        return (path.tag == "p" and is_nearby and is_long) or bool(
            _LEAD_NAME.search(path.names)
        )

    def _is_insert(self, path: TagPath, best: TagPath) -> bool:
        """Return whether a path in the body is a heading, list, table, etc. in a plain wrapper."""
        wrapper = self._box[path]
        if wrapper is path or (path.tag == "p" and wrapper is path.parent):
            return False
        return (
            self._parts[wrapper] == 1 and not wrapper.blocks
        ) or wrapper is self._box[best].parent

    def _may_be_content(self, path: TagPath) -> bool:
        markers = self._marks[path]
        if _block_tag(path) not in _HEADINGS:
            return not markers and path.tag != "a"
        if markers != {"header"} or path in self._in_article:
            return markers <= {"header"}
        if path not in self._above_title:
            return False
        # Unlike an article header, a site header is a direct child of the root or contains a menu.
        header = next(
            node for node in _iter_path_to_root(path) if not self._marks[node.parent]
        )
        return header.parent is not self._paths[0] and not self._links_below[header]

    def _furniture_marks(self, path: TagPath) -> frozenset[str]:
        markers = furniture_words(path.names) | BOILERPLATE_TAGS & {path.tag}
        contains_title = path in self._above_title
        text_share = self._prose_below[path] / (1 + self._prose_below[self._paths[0]])
        if not markers:
            return (
                markers
                if contains_title or text_share > 0.9
                else self._marks_by_content(path)
            )
        if path.tag == "form" or path.tag not in BOILERPLATE_TAGS:
            # Some sites wrap the whole page in a form, or in an element named after its layout.
            if (contains_title and text_share > 0.4) or (
                path.tag == "form" and text_share > 0.9
            ):
                return frozenset()
        return markers

    def _marks_by_content(self, path: TagPath) -> frozenset[str]:
        """Detect menus (links under a heading) and forms (a few blocks around an input)."""
        if path.tag not in ("div", "section"):
            return frozenset()
        blocks = self._blocks_below[path]
        links = self._links_below[path]
        headings = sum(
            child.blocks for child in path.children.values() if child.tag in _HEADINGS
        )
        if links > headings and links + headings == blocks:
            return frozenset({"menu"})
        is_form = (
            path.inputs >= path.elements and blocks <= _MAX_FORM_BLOCKS * path.elements
        )
        return frozenset({"form"} if is_form else ())

    def _closeness(self, origin: TagPath) -> dict[TagPath, float]:
        """Compute the smoothing kernel: 1 at ``origin``, decaying across each element traversed."""
        proximity, path = {origin: 1.0}, origin
        while path.parent:
            proximity[path.parent] = proximity[path] * self._passed_share(
                path, leaving=True
            )
            path = path.parent
        for path in self._paths:
            if path not in proximity:
                proximity[path] = proximity[path.parent] * self._passed_share(
                    path, leaving=False
                )
        return proximity

    def _passed_share(self, path: TagPath, leaving: bool) -> float:
        if path.tag in _PROSE_TAGS or (path.tag in _TABLE_TAGS and not leaving):
            return 1.0
        if path.tag in ("article", "main"):
            return _CROSS_BOUNDARY_WEIGHT**2
        is_single_block = self._blocks_below[path] <= path.elements
        is_repeated = path.elements > path.parent.elements
        if is_single_block and (is_repeated or not path.names) and leaving:
            return 1.0
        # Comments and teasers appear as repeated elements with several blocks each.
        if is_repeated and not (is_single_block or leaving or path.tag == "section"):
            return _CROSS_BOUNDARY_WEIGHT
        if path in self._in_article:
            return (
                _NAMED_SECTION_WEIGHT
                if path.names and not leaving
                else _WITHIN_ARTICLE_WEIGHT
            )
        if not path.names and (path.tag == "section" or not leaving):
            return _PLAIN_GROUP_WEIGHT
        return _CROSS_BOUNDARY_WEIGHT


def _find_title_heading(page: Page) -> TagPath | None:
    """Return the path of the first heading that makes up at least half of the page title."""
    headings = (
        (path, text) for path, text in page.blocks if _block_tag(path) in _HEADINGS
    )
    half = len(page.title) / 2
    return next(
        (path for path, text in headings if len(text) >= half and text in page.title),
        None,
    )


def _iter_path_to_root(path: TagPath | None) -> Iterator[TagPath]:
    while path:
        yield path
        path = path.parent


def _block_tag(path: TagPath) -> str:
    return path.parent.tag if path.tag == "a" else path.tag
