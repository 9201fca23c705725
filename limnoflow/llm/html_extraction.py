"""Main-text extraction using the line-block distribution algorithm (Chen 2010).

Stripping the markup turns a page into a sequence of lines. Links, boilerplate and container
boundaries become blank lines, while an article becomes a dense run of long ones. The sliding-window
sum of line lengths rises where such a run starts (a surge) and drops where it ends (a dive). The
main text spans from its first surge to the dive after its last, across neighbouring containers.

Tags, classes and ids are only used to weight lines and group runs. On a page without them,
extraction relies on the window sums alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import accumulate, groupby, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from limnoflow.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    parse_page_lines,
)
from limnoflow.llm.tasks import row_udf, sanitize_text

_MAX_LINK_DENSITY = 0.6
_TITLE_WEIGHT = 8
_SEMANTIC_MARKUP_WEIGHT = 4
# Patterns for a complete comment section heading, and for the start or end of a legal notice.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(?:\d+ (?:comments?|responses?|repl(?:y|ies))|readers?'? comments|comments \(\d+\)"
    r"|leave a (?:comment|reply)|(?P<bare>comments)):?",
    re.IGNORECASE,
)
_LEGAL_NOTICE_PATTERN = re.compile(
    r"\A(?:©|copyright (?:©|\(c\)|\d{4}))|all rights reserved\.?\Z", re.IGNORECASE
)


@dataclass(slots=True)
class _TextRun:
    """Consecutive content lines whose window sums stay above the ``dive`` threshold.

    Attributes:
        adjacent: True if no link list separates this run from the previous one.
    """

    lines: list[Line]
    peak: float
    adjacent: bool

    @property
    def first(self) -> Element:
        return self.lines[0].block

    @property
    def has_title(self) -> bool:
        return any(line.block.tag == "h1" for line in self.lines)


@dataclass(slots=True, eq=False)
class _ArticleCandidate:
    """A group of related runs, stored as indices into the page's list of runs."""

    places: list[int] = field(default_factory=list)
    has_title: bool = False
    n_paragraphs: int = 0


def extract_main_text(
    pages: DataFrame, window: int = 3, surge: int = 80, dive: int = 0
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each row of ``pages``.

    The ``html`` column is parsed in full, even if very long or malformed. The text is empty if the
    HTML is null or has no main text. Null ids, null URLs and duplicate rows are preserved, and
    other columns are ignored regardless of name. Ties between candidates go to the first on the
    page. Empty input gives an empty result. Does not trigger a shuffle.

    Args:
        window: Number of lines in the sliding window.
        surge: Window sum at or above which a run counts as main text. If the page never reaches
            it, the highest sum is used instead.
        dive: Window sum at or below which a run ends.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    text = row_udf(lambda html: extract_page_text(html, window, surge, dive), "string")(
        sanitize_text("html")
    )
    extracted_df = pages.select("page_id", "url", text.alias("text"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(
    html: str, window: int = 3, surge: int = 80, dive: int = 0
) -> str:
    """Return the main text, one block per line, with entities decoded and whitespace collapsed."""
    runs = _find_text_runs(parse_page_lines(html), window, surge, dive)
    if not runs:
        return ""
    start, end = _find_article_bounds(
        _select_best_candidate(_group_runs_into_candidates(runs, surge), runs, surge),
        runs,
        surge,
    )
    return "\n".join(line.text for run in runs[start : end + 1] for line in run.lines)


def _find_text_runs(
    lines: list[Line], window: int, surge: int, dive: int
) -> list[_TextRun]:
    """Split lines into runs wherever the window sum of their lengths drops to ``dive`` or below."""
    padded_lines: list[Line | None] = []
    preceding_links, prev_line, n_links = {}, None, 0
    for line, is_content in zip(lines, _flag_content_lines(lines, surge)):
        if is_content:
            if prev_line and prev_line.block.container is not line.block.container:
                padded_lines += [None] * window
            preceding_links[len(padded_lines)], prev_line, n_links = n_links, line, 0
            padded_lines.append(line)
        elif not line.block.article:
            padded_lines.append(None)
            n_links += line.n_links if line.block.weight else 0

    prefix_sums = [
        0,
        *accumulate(_length(line) if line else 0 for line in padded_lines),
    ]
    window_sums = [
        prefix_sums[min(i + window, len(padded_lines))] - prefix_sums[i]
        for i in range(len(padded_lines))
    ]
    runs = []
    for above_threshold, group in groupby(
        range(len(padded_lines)), lambda i: window_sums[i] > dive
    ):
        indices = list(group)
        if above_threshold and (
            content_indices := [i for i in indices if padded_lines[i]]
        ):
            peak = max(window_sums[i] for i in indices)
            adjacent = preceding_links[content_indices[0]] < window
            runs.append(
                _TextRun([padded_lines[i] for i in content_indices], peak, adjacent)
            )
    return runs


def _flag_content_lines(lines: list[Line], surge: int) -> list[bool]:
    """Flag the lines that could be article content. Unflagged lines are treated as blank."""
    title_indices = [
        i
        for i, line in enumerate(lines)
        if line.block.tag == "h1" and line.block.weight
    ]
    title_idx, title = (
        (title_indices[-1], lines[title_indices[-1]].block)
        if title_indices
        else (len(lines), None)
    )
    eligible = [
        not _is_boilerplate(line, title if i >= title_idx else None, surge)
        for i, line in enumerate(lines)
    ]
    flags = [
        is_eligible and not _is_link_heavy(line)
        for line, is_eligible in zip(lines, eligible)
    ]
    # The title and nearby headings are often permalinks, so keep them if content follows directly.
    for i, (line, next_line) in enumerate(pairwise(lines[title_idx:]), title_idx):
        if (
            eligible[i]
            and flags[i + 1]
            and line.n_links == 1
            and line.block.tag in HEADING_TAGS
        ):
            body = next_line.block.container
            enclosing = (body, (body.shell.parent or body).container)
            flags[i] |= (
                line.block.container is title.container and title.container in enclosing
            )
    for i in _find_comment_section(lines, flags, title_idx if title else 0, surge):
        flags[i] = False
    return flags


def _is_boilerplate(line: Line, preceding_title: Element | None, surge: int) -> bool:
    """Check if a line is boilerplate. In a header, only article headings and the lead are kept."""
    block = line.block
    has_semantic_markup = block.article or block.main
    if not block.weight or line.furniture_chars >= len(line.text.replace(" ", "")):
        return True
    if not block.header:
        return not has_semantic_markup and bool(_LEGAL_NOTICE_PATTERN.search(line.text))
    if block.tag in HEADING_TAGS:
        return not (has_semantic_markup or preceding_title)
    if has_semantic_markup:
        return not block.named_content and len(line.text) < surge
    return not (
        block.named_content
        and preceding_title
        and preceding_title.header is block.header
    )


def _is_link_heavy(line: Line) -> bool:
    """Check if a line is mostly links. Single-link article paragraphs and headings are exempt."""
    block = line.block
    if (
        line.n_links == 1
        and block.article
        and (block.tag in HEADING_TAGS or block.tag == "p")
    ):
        return False
    return line.link_chars > _MAX_LINK_DENSITY * len(line.text)


def _find_comment_section(
    lines: list[Line], flags: list[bool], title_idx: int, surge: int
) -> range:
    """Return the line indices of a comment section that is identifiable only by its heading.

    The section must follow the title and a full paragraph. A bare "Comments" heading is treated as
    part of the article if another heading of the same or higher rank follows it.
    """
    content_indices = [i for i in range(title_idx, len(lines)) if flags[i]]
    first_paragraph_idx = next(
        (i for i in content_indices if len(lines[i].text) >= surge), len(lines)
    )
    start, highest_later_heading = len(lines), "h7"
    for i in reversed(content_indices):
        tag = lines[i].block.tag
        if i > first_paragraph_idx and tag in HEADING_TAGS:
            heading_match = tag != "h1" and _COMMENT_HEADING_PATTERN.fullmatch(
                lines[i].text
            )
            if heading_match and highest_later_heading > (
                tag if heading_match["bare"] else "h1"
            ):
                start = i
            else:
                highest_later_heading = min(highest_later_heading, tag)
    return range(start, _find_container_end(lines, start))


def _find_container_end(lines: list[Line], start: int) -> int:
    """Return the exclusive end index of the container that holds the line at ``start``."""
    subtree = {line.block.container for line in lines[start : start + 1]}
    for i in range(start, len(lines)):
        path = [lines[i].block]
        while path[-1] not in subtree:
            if path[-1].parent is None:
                return i
            path.append(path[-1].parent)
        subtree.update(path)
    return len(lines)


def _length(line: Line) -> float:
    return len(line.text) * line.block.weight


def _group_runs_into_candidates(
    runs: list[_TextRun], surge: int
) -> list[_ArticleCandidate]:
    """Group runs that share a page section or continue one another into article candidates."""
    candidates: list[_ArticleCandidate] = []
    by_section: dict[object, _ArticleCandidate] = {}
    candidate = None
    for i, run in enumerate(runs):
        section_key = _get_section_key(run.first)
        if not (candidate and _is_continuation(candidate, runs[i - 1], run, surge)):
            candidate = by_section.get(section_key)
        if not candidate or (run.first.tag == "h1" and not candidate.has_title):
            candidates.append(candidate := _ArticleCandidate())
        by_section[section_key] = candidate
        candidate.places.append(i)
        candidate.has_title |= run.has_title
        candidate.n_paragraphs += sum(len(line.text) >= surge for line in run.lines)
    return candidates


def _get_section_key(block: Element) -> object:
    """Return the key that groups runs by article, then same-class siblings, then container."""
    container = block.container
    if container.tag == "section":
        return block.article or block.main or (container.parent,)
    return block.article or block.main or _get_sibling_signature(container) or container


def _get_sibling_signature(element: Element) -> tuple | None:
    """Return a key shared by siblings with the same tag and classes, even if each is wrapped."""
    return (
        (element.shell.parent, element.shell.classes, element.tag, element.classes)
        if element.classes
        else None
    )


def _is_continuation(
    candidate: _ArticleCandidate, prev_run: _TextRun, run: _TextRun, surge: int
) -> bool:
    """Check if ``run`` continues ``prev_run`` across a container boundary.

    A candidate with a title and at most a lead paragraph accepts the next run as its body. After
    that, a run must reach ``surge`` or have a class or id that marks it as related content.
    """
    if not run.adjacent or run.first.tag == "h1":
        return False
    prev_block, block = prev_run.first, run.first
    if prev_block.article:
        return (
            candidate.has_title
            and run.peak >= surge
            and _are_sibling_entries(prev_block, block)
        )
    if prev_block.main and not block.main:
        return False
    if candidate.n_paragraphs < 2 and (
        candidate.has_title or prev_block.tag in HEADING_TAGS
    ):
        return candidate.has_title or not (block.article or block.main)
    if block.article or block.main or block.container.tag == "td":
        return False
    prev_container = prev_block.container
    container = block.container
    if prev_container.classes and _get_sibling_signature(
        prev_container
    ) == _get_sibling_signature(block.parent or block):
        return True
    if container.parent is None:
        return run.peak >= surge and block.tag not in CONTAINER_TAGS
    is_nested = container.parent.container is prev_container
    is_plain_sibling = container.parent is prev_container.parent and not (
        container.classes or prev_container.classes
    )
    return container.named_content or (
        run.peak >= surge and (is_nested or is_plain_sibling)
    )


def _are_sibling_entries(prev_block: Element, block: Element) -> bool:
    """Check if two blocks are the headings of matching sibling articles under a shared title."""
    prev_article = prev_block.article
    article = block.article
    are_siblings = article and (prev_article.parent, prev_article.classes) == (
        article.parent,
        article.classes,
    )
    return (
        bool(are_siblings)
        and not prev_article.n_titles
        and prev_block.tag == block.tag in HEADING_TAGS
    )


def _select_best_candidate(
    candidates: list[_ArticleCandidate], runs: list[_TextRun], surge: int
) -> _ArticleCandidate:
    """Pick the candidate with the most weighted text. Beating semantic markup needs a heading."""

    def has_semantic_markup(candidate: _ArticleCandidate) -> bool:
        return any(
            runs[i].first.article or runs[i].first.main for i in candidate.places
        )

    def score_candidate(candidate: _ArticleCandidate) -> tuple[bool, bool, float]:
        lines = [line for i in candidate.places for line in runs[i].lines]
        is_titled = candidate.has_title and len(lines) > 1
        is_semantic = has_semantic_markup(candidate)
        has_surge = any(runs[i].peak >= surge for i in candidate.places)
        is_preferred = (
            is_titled
            or is_semantic
            or (
                has_surge and (no_semantic_markup or lines[0].block.tag in HEADING_TAGS)
            )
        )
        weight = (_TITLE_WEIGHT if is_titled else 1) * (
            _SEMANTIC_MARKUP_WEIGHT if is_semantic else 1
        )
        return (
            candidate.has_title and is_semantic,
            is_preferred,
            weight * sum(map(_length, lines)),
        )

    no_semantic_markup = not any(map(has_semantic_markup, candidates))
    return max(candidates, key=score_candidate)


def _find_article_bounds(
    candidate: _ArticleCandidate, runs: list[_TextRun], surge: int
) -> tuple[int, int]:
    """Return the first and last surge's run indices, extended to headings and closing text."""
    threshold = min(surge, max(runs[i].peak for i in candidate.places))
    surge_indices = [i for i in candidate.places if runs[i].peak >= threshold]
    start = surge_indices[0]
    end = surge_indices[-1]
    candidate_indices = set(candidate.places)
    for i in range(start - 1, -1, -1):
        if i not in candidate_indices or not (
            runs[i + 1].adjacent or runs[i].first.main
        ):
            break
        if runs[i].first.tag in HEADING_TAGS or runs[i].has_title or runs[i].first.main:
            start = i
    while end + 1 in candidate_indices and _is_closing_run(runs[end + 1]):
        end += 1
    return start, end


def _is_closing_run(run: _TextRun) -> bool:
    """Check if a run below the ``surge`` threshold still belongs to the preceding text."""
    return run.adjacent and (
        run.first.tag not in CONTAINER_TAGS or run.first.main is not None
    )
