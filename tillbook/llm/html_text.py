"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Article content has a high text-to-tag ratio, while boilerplate has a low one. Per-line ratios are
smoothed and split into two clusters, and the container with the most high-density text is selected
as the article. Extracting the whole container preserves headings and short paragraphs that a
per-line threshold would drop.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.html_lines import HEADINGS, Element, Line, parse_lines
from tillbook.llm.words import map_texts

SMOOTHING_LINES = 1.0
MAX_LINK_DENSITY = 2 / 3

_ARTICLE_TAGS = ("article", "main")
_ROOT_TAGS = ("", "html", "body")
_CONTAINER_TAGS = frozenset(
    (*_ROOT_TAGS, *_ARTICLE_TAGS, "center", "div", "form", "section", "td")
)
_PROSE_TAGS = HEADINGS | {"blockquote", "p", "pre"}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or overwrite the `text` column by applying `html_to_main_text` to `html`.

    Null pages and pages without content yield an empty string. Pages are never truncated, and
    malformed markup is parsed on a best-effort basis. Rows are processed independently, and empty
    input yields empty output.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(html) for html in batch.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_texts(extract_batch, "html", "string"))


def html_to_main_text(html: str) -> str:
    """Return the article text, one block per line, decoding entities and collapsing whitespace."""
    lines, blocks = parse_lines(html)
    containers = _assign_containers(lines, blocks)
    eligible = ~_boilerplate_mask(lines, blocks)
    ratios = np.array(
        [_count_non_link_characters(line) / max(line.tags, 1) for line in lines]
    )
    ratios *= eligible
    if not ratios.any():
        return ""

    # Take the square root so that one very long paragraph doesn't make all others look sparse.
    smoothed = gaussian_smooth(np.sqrt(ratios), SMOOTHING_LINES)
    threshold = min(cluster_threshold(smoothed), smoothed[ratios > 0].max())
    dense_indices = np.flatnonzero((smoothed >= threshold) & (ratios > 0)).tolist()

    start, end = _widen_to_title(
        lines,
        containers,
        dense_indices,
        *_find_content_region(lines, containers, dense_indices),
    )
    content = [
        lines[i]
        for i in range(start, end)
        if eligible[i] and not _is_link_list(lines[i])
    ]
    preceding = [lines[i] for i in np.flatnonzero(eligible[:start])[-1:]]
    if (
        preceding
        and preceding[0].block.tag == "h1"
        and all(line.block.tag != "h1" for line in content)
    ):
        content = preceding * bool(_count_non_link_characters(preceding[0])) + content
    return "\n".join(line.text for line in content)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth `values` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the 2-means boundary for non-negative values, with the lower centroid fixed at zero.

    Fixing that centroid lets a page with no boilerplate stay in a single cluster.
    """
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _count_non_link_characters(line: Line) -> int:
    return max(len(line.text) - line.link_characters, 0)


def _is_link_list(line: Line) -> bool:
    return (
        line.block.tag not in _PROSE_TAGS
        and line.link_characters > MAX_LINK_DENSITY * len(line.text)
    )


def _boilerplate_mask(lines: list[Line], blocks: list[Element]) -> np.ndarray:
    """Flag boilerplate lines (menus, ads, comments, etc.), whose text is treated as markup.

    Some sites wrap the whole page in a form or in an element named after its sidebar. A container
    is therefore exempt if it holds the title and most of the text; an article needs only the title.
    """
    cumulative_chars = np.cumsum([0, *map(_count_non_link_characters, lines)])
    h1_counts = np.cumsum([0, *(line.block.tag == "h1" for line in lines)])
    is_boilerplate = np.zeros(len(lines), bool)
    for block in blocks:
        if block.marked_as_furniture:
            start, end = block.first_line, block.end_line
            has_title = (
                block.tag in _CONTAINER_TAGS
                and h1_counts[end] - h1_counts[start] == h1_counts[-1] > 0
            )
            has_most_text = (
                cumulative_chars[end] - cumulative_chars[start]
                > cumulative_chars[-1] / 2
            )
            is_boilerplate[start:end] |= not (
                has_title and (has_most_text or block.tag == "article")
            )
    return is_boilerplate


def _assign_containers(lines: list[Line], blocks: list[Element]) -> list[Element]:
    """Map each line to its `<article>`, falling back to `<main>` and then the nearest container."""
    container_by_block = {blocks[0]: blocks[0]}
    for block in blocks[1:]:
        outer = container_by_block[block.parent.block]
        inherits_outer = outer.tag == "article" or (
            outer.tag == "main" and block.tag != "article"
        )
        # Treat a single-line div as a paragraph rather than a container.
        can_group_lines = block.tag != "div" or block.end_line - block.first_line > 1
        is_container = block.tag in _CONTAINER_TAGS and can_group_lines
        container_by_block[block] = (
            block if is_container and not inherits_outer else outer
        )
    return [container_by_block[line.block] for line in lines]


def _find_content_region(
    lines: list[Line], containers: list[Element], dense_indices: list[int]
) -> tuple[int, int]:
    """Return the line range covering the container with the most dense text and similar siblings."""
    scores: Counter[Element] = Counter()
    for i in dense_indices:
        scores[containers[i]] += _count_non_link_characters(lines[i])
    best = max(
        scores,
        key=lambda container: (scores[container], container.tag in _ARTICLE_TAGS),
    )

    if best.tag in _ROOT_TAGS:
        root_indices = [i for i in dense_indices if containers[i] is best]
        start, end = root_indices[0], root_indices[-1] + 1
        while start > 0 and _continues_prose(lines[start - 1]):
            start -= 1
        while end < len(lines) and _continues_prose(lines[end]):
            end += 1
        return start, end

    parent = best.parent.block
    if parent.tag not in _ROOT_TAGS and best.tag == "section":
        return parent.first_line, parent.end_line
    siblings = [
        candidate
        for candidate in (
            set(containers) if best.classes or best.tag == "section" else [best]
        )
        if (candidate.parent, candidate.tag, candidate.classes)
        == (best.parent, best.tag, best.classes)
        and (candidate in scores or candidate.tag not in _ARTICLE_TAGS)
    ]
    return min(block.first_line for block in siblings), max(
        block.end_line for block in siblings
    )


def _widen_to_title(
    lines: list[Line],
    containers: list[Element],
    dense_indices: list[int],
    start: int,
    end: int,
) -> tuple[int, int]:
    """If the range has no title, extend it to cover articles with both a title and dense lines."""
    title_indices = [i for i, line in enumerate(lines) if line.block.tag == "h1"]
    if not any(start <= i < end for i in title_indices):
        for container in {containers[i] for i in title_indices} & {
            containers[i] for i in dense_indices
        }:
            if container.tag in _ARTICLE_TAGS:
                start, end = min(start, container.first_line), max(
                    end, container.end_line
                )
    return start, end


def _continues_prose(line: Line) -> bool:
    return (
        line.block.tag in {*_PROSE_TAGS, "li"}
        and line.link_characters < len(line.text) / 2
    )
