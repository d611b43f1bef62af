"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

Each line is scored by its ratio of text characters to tags, excluding link text and anything marked up as
boilerplate (menus, ads, comments and so on). The ratios are smoothed with a Gaussian kernel and thresholded into
two clusters. The text-dense lines of the upper cluster, together with the page title, select the content region.
That region is then expanded within its element so that the article keeps its headings and short paragraphs.
"""

from collections import Counter
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyline.llm.arrays import counts_to_offsets, apply_text_udf
from tallyline.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE,
    Element,
    Line,
    parse_html_lines,
)

# Score multipliers for a text-dense line, and for each signal that a group of lines is the article.
_DENSE_FACTOR = 4
_SIGN_FACTOR = 4
_LINES_AFTER_TITLE = 2
_HEADER_FOOTER_NAMES = ("banner", "contentinfo", "footer", "header", "masthead")


def extract_main_text(html: Column, smoothing: float = 1.0) -> Column:
    """Extract a page's article text, joining its blocks in document order with single spaces.

    Character references are decoded, and whitespace within a block is collapsed. ``smoothing`` is the
    standard deviation of the Gaussian kernel, in lines. Pages are not truncated, and malformed markup is
    parsed on a best-effort basis. A page that is null, empty or has no content yields an empty string.
    Ties between regions go to the first one.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        texts = [
            " ".join(extract_content_blocks(page.decode(errors="replace"), smoothing))
            for page in pages.to_pylist()
        ]
        return pa.array(texts, pa.string())

    if smoothing <= 0:
        raise ValueError("the smoothing must be positive")
    return apply_text_udf(extract_batch, "string", html)


def extract_content_blocks(html: str, smoothing: float = 1.0) -> list[str]:
    """Return the text of each block in a page's article."""
    page = _Page(html)
    if not page.ratios.any():
        return []
    smoothed = gaussian_smooth(page.ratios, smoothing)
    return [line.text for line in page.article(smoothed >= cluster_threshold(smoothed))]


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Find the two-cluster split that minimizes within-cluster variance and return the upper cluster's minimum."""
    ordered = np.sort(values)
    if len(ordered) == 1:
        return ordered[0]
    lower_sizes = np.arange(1, len(ordered))
    cumulative_deviation = lower_sizes * ordered.mean() - np.cumsum(ordered)[:-1]
    return ordered[
        1 + np.argmax(cumulative_deviation**2 / (lower_sizes * lower_sizes[::-1]))
    ]


class _Page:
    """A parsed page: its lines, their text-to-tag ratios and their enclosing elements.

    A block's *container* is the nearest element that groups paragraphs. Blocks have the same *path* if they
    and all their ancestors have matching tags and classes.
    """

    def __init__(self, html: str):
        self._lines, blocks, page_title = parse_html_lines(html)
        self._plain = np.array(
            [len(line.text) - line.linked for line in self._lines], np.int64
        )
        self._plain_before = counts_to_offsets(self._plain)
        self._h1_before = counts_to_offsets(
            np.array([line.block.tag == "h1" for line in self._lines], np.int64)
        )
        self._furniture = {None: None}
        self._articles = {None: None}
        self._containers = {}
        self._paths = {None: -1}
        path_ids = {}
        for block in blocks:
            is_article = block.tag in ("article", "main")
            self._articles[block] = (
                block if is_article else self._articles[block.parent]
            )
            self._furniture[block] = self._furniture_of(block)
            is_container = is_article or self._is_container(block)
            self._containers[block] = (
                block if is_container else self._containers[block.parent]
            )
            self._paths[block] = path_ids.setdefault(
                (self._paths[block.parent], block.kind), len(path_ids)
            )

        is_excluded = [
            bool(self._furniture[line.block]) or _is_menu(line) for line in self._lines
        ]
        self._is_candidate = ~np.array(is_excluded, bool)
        self._candidates_before = counts_to_offsets(self._is_candidate)
        is_title = np.array([_is_title(line, page_title) for line in self._lines], bool)
        self._titles = np.flatnonzero(is_title & self._is_candidate)
        tag_counts = np.array([max(line.tags, 1) for line in self._lines], np.int64)
        # Use a log scale so that one very long paragraph does not form the upper cluster on its own.
        self.ratios = np.log1p(self._plain * self._is_candidate / tag_counts)

    def article(self, is_dense: np.ndarray) -> list[Line]:
        """Return the title, the span of dense lines in the top-scoring group, and related surrounding lines."""
        first_line = self._main_run(is_dense)
        body = self._lines[first_line].block
        region = self._region(body, is_dense)
        candidates = [
            i
            for i in range(region.first_line, region.end_line)
            if self._is_candidate[i]
        ]
        span = [
            first_line,
            *(
                i
                for i in candidates
                if is_dense[i]
                and self._paths[self._lines[i].block] == self._paths[body]
            ),
        ]
        start, end = min(span), max(span)

        selected = {
            i
            for i in candidates
            if self._goes_with(self._lines[i].block, body, region, start <= i <= end)
        }
        if region.tag in ("", "body", "html"):
            # No element bounds the article, so stop at the first non-article line in each direction.
            scans = range(start, -1, -1), range(end, len(self._lines))
            selected &= set(range(start, end)).union(
                *(takewhile(selected.__contains__, scan) for scan in scans)
            )
        if (title := self._title_over(first_line, min(selected))) is not None:
            selected.add(title)
        return [self._lines[i] for i in sorted(selected)]

    def _main_run(self, is_dense: np.ndarray) -> int:
        """Group lines by container and path, and return the first line index of the top-scoring group."""
        group_starts, scores = {}, Counter()
        for i in np.flatnonzero(self.ratios).tolist():
            block = self._lines[i].block
            start = group_starts.setdefault(
                (self._containers[block], self._paths[block]), i
            )
            if block.tag not in HEADING_TAGS:
                scores[start] += self._plain[i] * (_DENSE_FACTOR if is_dense[i] else 1)
        return max(
            group_starts.values(),
            key=lambda start: scores[start] * _SIGN_FACTOR ** self._signs(start),
        )

    def _signs(self, first_line: int) -> int:
        """Count the signals that the article body starts at ``first_line``."""
        block = self._lines[first_line].block
        container = self._containers[block]
        title = self._title_over(first_line, container.first_line)
        is_in_article = self._articles[container] is not None
        has_title = title is not None
        follows_title = self._title_over(first_line, first_line) is not None
        contains_title = has_title and title >= container.first_line
        return (
            is_in_article
            + has_title
            + follows_title
            + contains_title
            + (block.tag == "p")
        )

    def _region(self, body: Element, is_dense: np.ndarray) -> Element:
        """Return the element that contains the whole article, given one of its paragraphs."""
        region = self._containers[body]
        if (article := self._articles[region]) and article.tag == "article":
            return article
        # An article may span sections with the same path. Generic elements without a class match by coincidence.
        if region.tag == "section" or region.has_class:
            dense_lines = np.flatnonzero(is_dense & self._is_candidate)
            for line_idx in (
                i
                for i in dense_lines
                if self._paths[self._lines[i].block] == self._paths[body]
            ):
                while not region.first_line <= line_idx < region.end_line:
                    region = region.parent
        return region

    def _furniture_of(self, block: Element) -> str | None:
        inherited = self._furniture[block.parent]
        if inherited == "article header" and block.tag in HEADING_TAGS:
            return None
        if inherited or not block.furniture:
            return inherited
        if block.furniture == "header" and self._articles[block]:
            return None if block.tag in HEADING_TAGS else "article header"
        # A form or layout element that wraps the title and most of the text is not boilerplate.
        plain_chars = (
            self._plain_before[block.end_line] - self._plain_before[block.first_line]
        )
        has_title = self._h1_before[block.end_line] > self._h1_before[block.first_line]
        is_wrapper = (
            has_title
            and 2 * plain_chars > self._plain_before[-1]
            and block.furniture not in _HEADER_FOOTER_NAMES
        )
        return None if is_wrapper else block.furniture

    def _is_container(self, block: Element) -> bool:
        """Return whether a block groups paragraphs, rather than being a paragraph or part of a list or table."""
        if block.parent is None:
            return True
        line_count = block.end_line - block.first_line
        if block.tag in PROSE_TAGS or block.tag in TABLE:
            return block.tag == "td" and line_count > 1
        return not (line_count == 1 and self._lines[block.first_line].block is block)

    def _goes_with(
        self, block: Element, body: Element, region: Element, is_in_span: bool
    ) -> bool:
        """Return whether a block in ``region`` belongs to the article, using ``body`` as a reference paragraph."""
        if self._paths[block] == self._paths[body]:
            return True
        container = self._containers[block]
        is_body_text = (
            block.tag in PROSE_TAGS or block.tag in TABLE or block is container
        )
        if is_in_span or region.tag == "article":
            is_inset = not is_body_text and block.has_class and body.tag in PROSE_TAGS
            return not is_inset
        container_matches = (
            container is region
            or self._paths[container] == self._paths[self._containers[body]]
        )
        return is_body_text and container_matches

    def _title_over(self, line_idx: int, start: int) -> int | None:
        """Return the index of the last title at or before ``line_idx``.

        Return None if there is no such title, or if more than a byline separates it from line ``start``.
        """
        titles = self._titles[: np.searchsorted(self._titles, line_idx, side="right")]
        if (
            len(titles)
            and self._candidates_before[start] - self._candidates_before[titles[-1]]
            <= _LINES_AFTER_TITLE
        ):
            return int(titles[-1])
        return None


def _is_title(line: Line, page_title: str) -> bool:
    if line.block.tag in HEADING_TAGS:
        return line.block.tag == "h1" or line.text in page_title
    return line.text == page_title


def _is_menu(line: Line) -> bool:
    return (
        2 * line.linked > len(line.text)
        and line.block.tag != "p"
        and line.block.tag not in HEADING_TAGS
    )
