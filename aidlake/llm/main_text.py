"""Main text extraction from web pages using the line-block distribution (Chen, 2010).

Stripping the markup turns a page into a sequence of lines, with blank lines at container
boundaries. Text density over a sliding window of lines rises sharply where the article starts and
drops to zero where it ends.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from aidlake.llm.batches import apply_text_udf
from aidlake.llm.html_lines import Line, parse_page_lines


@dataclass(frozen=True)
class LineBlockConfig:
    """Window size and thresholds for line-block extraction.

    A window of ``window_lines`` lines is dense if its non-link character count reaches
    ``surge_chars`` or the page's maximum, whichever is lower. A dense region is a run of non-empty
    windows that includes a dense one, and the largest region is the article. Articles can be
    interrupted, so other regions are included if they are in the same or a similar container, or
    adjacent to the article. Any other region needs at least ``min_share`` of the article's length.
    """

    window_lines: int = 3
    surge_chars: int = 100
    min_share: float = 0.6


def extract_main_text(
    pages: DataFrame, blocks: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Extract the article from ``html``; return ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and boilerplate-only pages produce an empty string. Malformed markup
    is parsed as in a browser, and long pages are not truncated. Rows are processed independently,
    regardless of ID and URL, with no shuffle.
    """
    extracted = apply_text_udf(
        "html", partial(_extract_text_batch, blocks), "text string"
    )
    texts = pages.select("page_id", "url", extracted["text"].alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(page: str, blocks: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the article text from a single HTML page."""
    lines = _select_candidate_lines(
        _drop_suspected_boilerplate(parse_page_lines(page), blocks), blocks
    )
    regions = list(_find_dense_regions(lines, blocks))
    if not regions:
        return ""
    region_sizes = [
        sum(_count_content_chars(lines[i]) for i in region) for region in regions
    ]
    family = lines[regions[region_sizes.index(max(region_sizes))][0]].container.family
    family_indices = [
        i for i, line in enumerate(lines) if line.container.family == family
    ]
    selected, min_size = set(
        range(family_indices[0], family_indices[-1] + 1)
    ), blocks.min_share * max(region_sizes)
    selected.update(
        *[region for region, size in zip(regions, region_sizes) if size >= min_size]
    )
    selected = _extend_with_adjacent_regions(selected, regions, lines)
    first_index = min(selected)
    if (
        first_index
        and lines[first_index - 1].heading
        and not lines[first_index].heading
    ):
        selected.add(first_index - 1)
    return "\n".join(
        lines[i].text for i in sorted(selected) if _count_content_chars(lines[i])
    )


def _extract_text_batch(blocks: LineBlockConfig, pages: pa.Array) -> list:
    return [[extract_page_text(page, blocks) for page in pages.to_pylist()]]


def _extend_with_adjacent_regions(
    selected: set[int], regions: list[list[int]], lines: list[Line]
) -> set[int]:
    """Extend the selected line indices in both directions across adjacent dense regions.

    Stops at another marked article, at repeated sibling containers such as comments, or where a
    layout container with other text above the article resumes below it.
    """
    family_sizes = Counter(
        container.family for container in {line.container for line in lines}
    )
    candidates = [
        region
        for region in regions
        if not lines[region[0]].in_article
        and family_sizes[lines[region[0]].container.family] == 1
    ]
    selected = set(selected)
    for region in reversed(candidates):
        if region[-1] + 1 in selected:
            selected.update(region)
    layout_containers = {
        line.container for line in lines[: min(selected)] if not line.heading
    }
    for region in candidates:
        if (
            region[0] - 1 in selected
            and lines[region[0]].container not in layout_containers
        ):
            selected.update(region)
    return selected


def _drop_suspected_boilerplate(
    lines: list[Line], blocks: LineBlockConfig
) -> list[Line]:
    """Drop suspected boilerplate containers, except one holding the title and most of the text."""
    char_counts = Counter()
    for line in lines:
        char_counts[line.doubtful_in] += _count_content_chars(line)
    title_containers = [line.doubtful_in for line in lines if line.is_title]
    wrapper = max(title_containers, key=char_counts.get, default=None)
    if None in title_containers or char_counts[wrapper] < max(
        char_counts[None], blocks.surge_chars
    ):
        wrapper = None
    return [line for line in lines if line.doubtful_in in (None, wrapper)]


def _article_is_marked(lines: list[Line], blocks: LineBlockConfig) -> bool:
    """Check whether the page's article markup identifies the main content.

    Teasers also use article markup, but in that case the title precedes a longer text elsewhere.
    """
    char_counts = Counter()
    for line in lines:
        char_counts[line.container] += line.own_chars
    article_size = max(
        (char_counts[line.container] for line in lines if line.in_article), default=0
    )
    sizes_after_title = [
        char_counts[next_line.container]
        for line, next_line in pairwise(lines)
        if line.is_title
    ]
    has_title = any(line.is_title and line.in_article for line in lines)
    return article_size > 0 and (
        has_title
        or max(sizes_after_title, default=0) <= max(article_size, blocks.surge_chars)
    )


def _select_candidate_lines(lines: list[Line], blocks: LineBlockConfig) -> list[Line]:
    """Restrict lines to the marked article, if any, and drop forms unless they wrap all prose."""
    if _article_is_marked(lines, blocks):
        lines = [line for line in lines if line.in_article]
    prose_lines = [line for line in lines if line.own_chars >= blocks.surge_chars]
    wrapped_in_form = len(prose_lines) > 1 and all(line.in_form for line in prose_lines)
    return lines if wrapped_in_form else [line for line in lines if not line.in_form]


def _count_content_chars(line: Line) -> int:
    """Count non-link characters; link-heavy lines outside an article, such as menus, count as 0."""
    return (
        max(line.own_chars, 1)
        if line.in_article or 2 * line.own_chars >= len(line.text)
        else 0
    )


def _find_dense_regions(
    lines: list[Line], blocks: LineBlockConfig
) -> Iterator[list[int]]:
    """Yield line indices for each run of non-empty windows that reaches the density threshold."""
    padded_indices = []
    for _, indices in groupby(range(len(lines)), key=lambda i: lines[i].container):
        padded_indices += [*[None] * blocks.window_lines, *indices]
    lengths = [
        0 if i is None else _count_content_chars(lines[i]) for i in padded_indices
    ]
    window_sums = [
        sum(lengths[i : i + blocks.window_lines]) for i in range(len(padded_indices))
    ]
    threshold = max(min(blocks.surge_chars, max(window_sums, default=0)), 1)
    for _, region in groupby(
        zip(window_sums, padded_indices), key=lambda entry: entry[0] > 0
    ):
        densities, indices = zip(*region)
        if max(densities) >= threshold:
            yield [i for i in indices if i is not None]
