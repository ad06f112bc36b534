"""Extract the main text of web pages by detecting and removing site templates.

The first pass hashes every element's subtree and counts the distinct pages it occurs on per host.
Recurring subtrees are joined back to the page hashes, and the second pass removes them. Only hashes
are shuffled and aggregated; pages are shuffled only if their matches are too large to broadcast.

Frequency counts miss boilerplate that varies between pages, such as reader comments, and do not work
for hosts with few pages. Heuristics based on each page's markup handle those cases.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingdesk.functions.common import as_column
from filingdesk.llm.columns import text_or_empty, get_column_type
from filingdesk.llm.markup import HEADING_TAGS, PROSE_TAGS, Element, Page, hash_texts
from filingdesk.llm.urls import host_of
from filingdesk.operators.joins import join_lookup
from filingdesk.storage.scratch import materialize
from filingdesk.tasks import Batches, map_batches

# Sentinel subtree added to every page, so its count is the host's page count.
_ANY_PAGE = -1
_PAGES_PER_CHUNK = 256
_MIN_LINK_SHARE = 0.8

# Comment section headings. The bare word is ambiguous, as it may also be the topic of a section.
_COMMENTS = "(?:comments?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?)"
_COMMENT_HEADING = re.compile(
    rf"(?:(?P<bare>{_COMMENTS})|(?:\d+|leave a|readers?'?) {_COMMENTS}|{_COMMENTS} ?\(\d+\)):?",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class TemplateSpec:
    """Thresholds for classifying a subtree as part of a host's template.

    A standalone paragraph or heading has higher thresholds than a container or list, because articles
    quote each other and a quoted sentence is still article content.

    Attributes:
        min_pages, min_share: Minimum number and fraction of the host's pages containing the subtree.
        min_prose_pages, min_prose_share: The same thresholds for a single paragraph, heading or cell.
        enough_pages: Page count at which the share threshold no longer applies, because large hosts
            have many layouts and rotate their ads.
        enough_prose_pages: The same threshold for a paragraph, heading or cell outside the article.
    """

    min_pages: int = 3
    min_share: float = 0.2
    min_prose_pages: int = 8
    min_prose_share: float = 0.9
    enough_pages: int = 5
    enough_prose_pages: int = 100

    def __post_init__(self) -> None:
        if self.min_pages < 2 or not 0 < self.min_share <= 1:
            raise ValueError(
                "min_pages must be at least 2, and min_share above 0 and at most 1"
            )
        if min(self.enough_pages, self.enough_prose_pages) < 2:
            raise ValueError("enough_pages and enough_prose_pages must be at least 2")


def extract_main_text(
    pages: DataFrame,
    spec: TemplateSpec = TemplateSpec(),
    templates: DataFrame | None = None,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and count of removed ``template_chars``.

    The text contains the remaining blocks in document order, one per line, with character references
    decoded and whitespace collapsed. ``templates`` is a precomputed ``find_templates`` result, for
    example from an earlier crawl; by default, templates are detected from ``pages``.

    Null or empty HTML produces empty text. Long, deeply nested or malformed HTML is parsed in full.
    A page without a host has no template. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces no rows.
    """
    subtrees = _extract_subtrees(pages, url, html)
    if templates is None:
        templates = _aggregate_templates(subtrees, spec)
    entries = F.collect_set(F.struct("subtree", "widespread"))
    matches = materialize(
        join_lookup(subtrees, templates, ["host", "subtree"], spread_by=["page"])
        .groupBy("host", "page")
        .agg(F.map_from_entries(entries).alias("template"))
    )
    keyed_df = pages.select(
        as_column(page_id).alias("page_id"),
        as_column(url).cast("string").alias("url"),
        host_of(url).alias("host"),
        text_or_empty(html).alias("html"),
    ).withColumn("page", F.xxhash64("html"))
    joined_df = join_lookup(
        keyed_df, matches, ["host", "page"], "left", spread_by=["page_id", "url"]
    )
    schema = f"page_id {get_column_type(keyed_df, 'page_id')}, url string, text string, template_chars long"
    return map_batches(joined_df, _extract_text_batches, schema)


def find_templates(
    pages: DataFrame,
    spec: TemplateSpec = TemplateSpec(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return one row per ``host`` and template ``subtree`` hash.

    ``widespread`` is true if the subtree meets the share threshold rather than only the absolute
    page count. Pages are deduplicated by title, headings and longest block, so copies of an article
    are not mistaken for a template.
    """
    return _aggregate_templates(_extract_subtrees(pages, url, html), spec)


def _extract_subtrees(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Return one row per page and subtree. ``page`` is the HTML hash, as ids may not be unique."""
    html_df = pages.select(
        host_of(url).alias("host"), text_or_empty(html).alias("html")
    )
    keyed_df = html_df.filter("host != ''").withColumn("page", F.xxhash64("html"))
    schema = "host string, page long, article long, subtree array<long>, is_prose array<boolean>"
    hashed_df = materialize(map_batches(keyed_df, _hash_subtrees, schema))
    return hashed_df.select(
        "host", "page", "article", F.inline(F.arrays_zip("subtree", "is_prose"))
    )


def _aggregate_templates(subtrees: DataFrame, spec: TemplateSpec) -> DataFrame:
    is_total = F.col("subtree") == _ANY_PAGE
    n_pages = F.col("n_pages")
    counts = materialize(
        subtrees.groupBy("host", "subtree", "is_prose")
        .agg(F.count_distinct("article").alias("n_pages"))
        .filter(n_pages >= spec.min_pages)
    )
    host_totals = counts.filter(is_total).select("host", n_pages.alias("host_pages"))
    share = n_pages / F.col("host_pages")
    is_container = ~F.col("is_prose")
    meets_prose_thresholds = (n_pages >= spec.min_prose_pages) & (
        share >= spec.min_prose_share
    )
    is_widespread = (share >= spec.min_share) & (is_container | meets_prose_thresholds)
    count_threshold = F.when(is_container, spec.enough_pages).otherwise(
        spec.enough_prose_pages
    )
    return materialize(
        join_lookup(
            counts.filter(~is_total), host_totals, ["host"], spread_by=["subtree"]
        )
        .filter(is_widespread | (n_pages >= count_threshold))
        .select("host", "subtree", is_widespread.alias("widespread"))
    )


def extract_main_blocks(
    page: Page, template: Mapping[int, bool]
) -> tuple[list[str], int]:
    """Return a page's main text blocks and the number of template characters removed.

    ``template`` maps each recurring subtree's hash to its ``widespread`` flag.
    """
    boilerplate = list(_outermost(_find_boilerplate(page)))
    content_roots = _find_marked_content(
        page, hidden=_build_run_mask(page, boilerplate)
    )
    template_elements = _find_template_elements(
        page, template, boilerplate, content_roots
    )
    comments = _find_comment_sections(
        page, [*boilerplate, *template_elements], content_roots
    )
    removed_mask = _build_run_mask(page, [*boilerplate, *template_elements, *comments])
    content_mask = _build_run_mask(page, content_roots)
    runs = [
        run
        for i, run in enumerate(page.runs)
        if run is None
        or (not removed_mask[i] and (content_mask[i] or not content_roots))
    ]
    blocks = (
        " ".join("".join(block).split())
        for is_break, block in groupby(runs, lambda run: run is None)
        if not is_break
    )
    return [block for block in blocks if block], sum(
        element.n_chars for element in template_elements
    )


def _find_boilerplate(page: Page) -> Iterator[Element]:
    """Yield boilerplate elements, ignoring hints on wrappers of the headline and most of the text."""
    n_chars = sum(element.n_chars for element in _outermost(page.elements))
    for element in page.elements:
        is_link_dense = (
            element.tag not in PROSE_TAGS
            and element.link_chars >= _MIN_LINK_SHARE * element.n_chars
        )
        is_wrapper = element.has_headline and 2 * element.n_chars > n_chars
        if element.furniture or (element.hinted and not is_wrapper):
            yield element
        elif is_link_dense and not element.has_headline and element.tag != "body":
            yield element


def _find_marked_content(page: Page, hidden: bytearray) -> list[Element]:
    """Return the ``<article>`` elements outside boilerplate, falling back to ``<main>``."""
    for tag in ("article", "main"):
        if matches := [
            e for e in page.elements if e.tag == tag and not hidden[e.start]
        ]:
            return list(_outermost(matches))
    return []


def _find_template_elements(
    page: Page,
    template: Mapping[int, bool],
    boilerplate: list[Element],
    content_roots: list[Element],
) -> list[Element]:
    """Return the page's elements that belong to the template.

    Near-duplicates (edited or retitled copies) make article text recur too, so some matches are kept
    unless they are widespread. With an ``<article>``, its prose and body are kept. Otherwise, prose
    in the headline's container is kept, as is the largest container if only headings would remain.
    """
    # Content roots and their ancestors are never template elements, however often they recur.
    content_starts = [element.start for element in content_roots]
    matches = [
        e
        for e in page.elements
        if e.digest in template and not _contains_any(e, content_starts)
    ]
    outermost = list(_outermost(matches))
    content_mask = _build_run_mask(page, content_roots)
    boilerplate_mask = _build_run_mask(page, boilerplate)
    ambiguous = [
        e
        for e in outermost
        if not (template[e.digest] or boilerplate_mask[e.start])
        and (content_mask[e.start] or not content_roots)
    ]
    if not ambiguous:
        return outermost
    is_article = bool(content_roots) and content_roots[0].tag == "article"
    remaining_chars = sum(
        _text_lengths(page, [*boilerplate, *outermost], content_roots)
    )
    largest = max(ambiguous, key=lambda element: element.n_chars)
    is_body = largest.n_chars > remaining_chars if is_article else not remaining_chars
    body_mask = _build_run_mask(page, [largest] if is_body else [])
    article_mask = (
        content_mask
        if is_article
        else _build_run_mask(
            page, _find_headline_container(page, boilerplate, content_roots)
        )
    )

    def should_keep(e: Element) -> bool:
        is_article_prose = article_mask[e.start] and e.tag in PROSE_TAGS
        return not template[e.digest] and bool(body_mask[e.start] or is_article_prose)

    return list(_outermost(element for element in matches if not should_keep(element)))


def _find_headline_container(
    page: Page, boilerplate: list[Element], content_roots: list[Element]
) -> list[Element]:
    """Return the innermost container that has both a headline and non-heading text, if any."""
    prefix_sums = [0, *accumulate(_text_lengths(page, boilerplate, content_roots))]
    return [
        e
        for e in page.elements
        if e.has_headline and prefix_sums[e.end] > prefix_sums[e.start]
    ][-1:]


def _text_lengths(
    page: Page, removed: list[Element], content_roots: list[Element]
) -> list[int]:
    """Return the number of characters each run contributes to the main text, excluding headings."""
    headings = _outermost(
        element for element in page.elements if element.tag in HEADING_TAGS
    )
    skip_mask = _build_run_mask(page, [*removed, *headings])
    content_mask = _build_run_mask(page, content_roots)
    return [
        (
            len(run.strip())
            if run and (content_mask[i] or not content_roots) and not skip_mask[i]
            else 0
        )
        for i, run in enumerate(page.runs)
    ]


def _find_comment_sections(
    page: Page, removed: list[Element], content_roots: list[Element]
) -> list[Element]:
    """Find comment sections after the start of the main text on pages without an ``<article>``.

    A container qualifies if it starts with a comment heading and has no non-comment heading of the
    same or higher rank. If the heading is a bare word such as "Comments", all other text must be in
    child containers. A container's size or position is not treated as evidence.
    """
    headline = next((element for element in page.elements if element.tag == "h1"), None)
    if headline is None or (content_roots and content_roots[0].tag == "article"):
        return []
    heading_matches = {
        e: _COMMENT_HEADING.fullmatch(
            " ".join(_split_words(page.runs[e.start : e.end]))
        )
        for e in _outermost(
            element for element in page.elements if element.tag in HEADING_TAGS
        )
    }
    if not any(heading_matches.values()):
        return []
    lengths = _text_lengths(page, removed, content_roots)
    text_start = next(
        (i for i in range(headline.end, len(lengths)) if lengths[i]), len(lengths)
    )
    section_headings = [
        heading for heading, match in heading_matches.items() if not match
    ]
    section_starts = {
        tag: [e.start for e in section_headings if e.tag <= tag] for tag in HEADING_TAGS
    }

    def is_comment_section(
        container: Element, heading: Element, *siblings: Element
    ) -> bool:
        if not (match := heading_matches.get(heading)) or container.start <= text_start:
            return False
        if _split_words(page.runs[container.start : heading.start]) or _contains_any(
            container, section_starts[heading.tag]
        ):
            return False
        entry_chars = sum(
            element.n_chars for element in siblings if element.tag not in PROSE_TAGS
        )
        return not match["bare"] or heading.n_chars + entry_chars == container.n_chars

    containers = _children(page).items()
    return list(
        _outermost(
            e
            for e, children in containers
            if children and is_comment_section(e, *children)
        )
    )


def _children(page: Page) -> dict[Element, list[Element]]:
    children = {element: [] for element in page.elements}
    stack = []
    for element in page.elements:
        while stack and stack[-1].end <= element.start:
            stack.pop()
        if stack:
            children[stack[-1]].append(element)
        stack.append(element)
    return children


def _split_words(runs: Iterable[str | None]) -> list[str]:
    return "".join(" " if run is None else run for run in runs).split()


def _contains_any(element: Element, sorted_starts: list[int]) -> bool:
    return bisect_left(sorted_starts, element.start) < bisect_left(
        sorted_starts, element.end
    )


def _outermost(elements: Iterable[Element]) -> Iterator[Element]:
    end = 0
    for element in elements:
        if element.start >= end:
            end = element.end
            yield element


def _build_run_mask(page: Page, elements: Iterable[Element]) -> bytearray:
    """Return a mask of the page's text runs that fall inside any of the elements."""
    mask = bytearray(len(page.runs))
    for element in elements:
        mask[element.start : element.end] = b"\1" * (element.end - element.start)
    return mask


def _iter_chunks(batches: Batches) -> Batches:
    for batch in batches:
        for offset in range(0, len(batch), _PAGES_PER_CHUNK):
            yield batch.slice(offset, _PAGES_PER_CHUNK)


def _hash_subtrees(batches: Batches) -> Batches:
    for rows in _iter_chunks(batches):
        article_hashes, subtrees, is_prose = [], [], []
        for page in map(Page, rows["html"].to_pylist()):
            headings = [
                str(element.digest)
                for element in page.elements
                if element.tag in HEADING_TAGS
            ]
            longest_block = max(extract_main_blocks(page, {})[0], key=len, default="")
            article_hashes.append(hash_texts(page.title, longest_block, *headings))
            prose_flags = {_ANY_PAGE: False} | {
                e.digest: e.tag in PROSE_TAGS for e in page.elements
            }
            subtrees.append(list(prose_flags))
            is_prose.append(list(prose_flags.values()))
        columns = {"article": article_hashes, "subtree": subtrees, "is_prose": is_prose}
        yield pa.record_batch({"host": rows["host"], "page": rows["page"], **columns})


def _extract_text_batches(batches: Batches) -> Batches:
    for rows in _iter_chunks(batches):
        texts, template_chars = [], []
        for html, template in zip(
            rows["html"].to_pylist(), rows["template"].to_pylist()
        ):
            blocks, n_chars = extract_main_blocks(Page(html), dict(template or ()))
            texts.append("\n".join(blocks))
            template_chars.append(n_chars)
        columns = {"text": texts, "template_chars": template_chars}
        yield pa.record_batch(
            {"page_id": rows["page_id"], "url": rows["url"], **columns}
        )
