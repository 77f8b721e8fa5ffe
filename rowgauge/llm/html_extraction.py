"""Extract the main text of web pages by diffing each page against the one with the nearest URL.

Neighbouring pages on a site share a template, so the lines they have in common are boilerplate such as menus,
footers and notices. Pages are paired and aligned using narrow, range-partitioned rows of line hashes, which
scales to hosts of any size. The HTML itself is compressed and shuffled only once.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowgauge.functions.fields import explode_rows
from rowgauge.llm.alignment import find_lcs_positions
from rowgauge.llm.documents import text_or_empty
from rowgauge.llm.html_lines import (
    BoilerplateLevel,
    LineType,
    Line,
    extract_visible_lines,
)
from rowgauge.scale.joins import skew_join
from rowgauge.scale.ordering import with_previous_row
from rowgauge.scale.scratch import spill

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)[^/?#]*([^?#]*)"
_URL_KEY_COLUMNS = ["host", "path"]

# If the diff leaves less than this fraction of a page's text, the neighbour is treated as a duplicate of the article.
_MIN_UNIQUE_FRACTION = 0.1
# Non-paragraph text of up to this many characters is treated as a label or tagline.
_LABEL_CHARS = 200

_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        *((name, pa.int32()) for name in ("n_lines", "n_shared", "n_marked")),
    ]
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``url`` and main ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The text consists of the page's ``n_lines`` blocks in order, one per line, after two filtering steps:

    - Remove the ``n_shared`` lines in the longest common subsequence with the nearest neighbour: the page on the same
      host whose path differs but has the longest common prefix. Paragraphs are kept if they are marked up as article
      content or sit between lines unique to the page. If the nearest neighbour is a duplicate of the article, the
      neighbour on the other side is used instead.
    - Remove the ``n_marked`` remaining lines that the markup identifies as boilerplate. This catches content that
      varies per page, such as adverts and reader comments. An article is never removed for its wrapper's name or tag.

    Long pages are parsed and aligned in full. A page with null or empty HTML gets empty text and is never used as a
    neighbour. A page with a null or hostless URL has no neighbours. Pages with the same path, including duplicate
    rows, are never compared with each other, and ties between neighbours are broken by content. Ids are passed
    through, other columns are ignored, and an empty input gives an empty result.
    """
    host, path = (F.regexp_extract("url", _URL_PATTERN, group) for group in (1, 2))
    url_key = F.lower(host).alias("host"), F.rtrim(path, F.lit("/")).alias("path")
    keyed_pages = pages.select(
        "page_id", "url", *url_key, text_or_empty("html").alias("html")
    )
    compressed = F.arrow_udf(_compress_pages, "binary")(F.col("html").cast("binary"))
    with_neighbours = skew_join(
        keyed_pages.withColumn("html", compressed),
        spill(_find_neighbour_pages(keyed_pages)),
        _URL_KEY_COLUMNS,
        row_count="pages",
    )
    result = F.arrow_udf(_extract_main_text_batch, from_arrow_type(_RESULT_TYPE))(
        "html", "partners"
    ).alias("result")
    return with_neighbours.select("page_id", "url", result).select(
        "page_id", "url", "result.*"
    )


def select_main_lines(
    lines: Sequence[Line], partners: Sequence[Sequence[int]]
) -> list[str]:
    """Return a page's main text lines. ``partners`` holds the :func:`outline` of each neighbour, nearest first."""
    return [
        line.text
        for line in _select_article_lines(_remove_shared_lines(lines, partners))
    ]


def outline(lines: Sequence[Line]) -> list[int]:
    """Return a 32-bit hash of each line. 32 bits suffice because only two pages are compared at a time."""
    return [zlib.crc32(line.text.encode()) - 2**31 for line in lines]


def _find_neighbour_pages(keyed_pages: DataFrame) -> DataFrame:
    """Return the page count (``pages``) and the outlines of adjacent paths (``partners``) for each host and path."""
    with_outlines = keyed_pages.where(F.col("host") != "").withColumn(
        "outline", F.arrow_udf(_compute_outlines, "array<int>")("html")
    )
    paths = with_outlines.groupBy(*_URL_KEY_COLUMNS).agg(
        F.max("outline").alias("outline"), F.count("*").alias("pages")
    )
    pairs = with_previous_row(
        paths.where(F.size("outline") > 0), ["host"], ["path"]
    ).where(F.isnotnull("previous"))
    directions = [
        ("path", "pages", "previous.outline"),
        ("previous.path", "previous.pages", "outline"),
    ]
    path_similarity = _first_mismatch_position(
        F.col("path"), F.col("previous.path")
    ).alias("nearness")
    neighbours = pairs.select(
        "host",
        path_similarity,
        explode_rows(
            (map(F.col, columns) for columns in directions), "path", "pages", "outline"
        ),
    )
    nearest_first = F.sort_array(
        F.collect_list(F.struct("nearness", "outline")), asc=False
    )
    return neighbours.groupBy(*_URL_KEY_COLUMNS, "pages").agg(
        nearest_first["outline"].alias("partners")
    )


def _first_mismatch_position(path: Column, other_path: Column) -> Column:
    """Return the 1-based position of the first character at which two distinct paths differ."""
    return F.array_position(
        F.zip_with(F.split(path, ""), F.split(other_path, ""), F.equal_null), False
    )


def _remove_shared_lines(
    lines: Sequence[Line], partners: Sequence[Sequence[int]]
) -> Sequence[Line]:
    """Remove template lines by diffing the page against its neighbours."""
    hashes = outline(lines)
    fallback = lines
    min_chars = _MIN_UNIQUE_FRACTION * _count_chars(_filter_content_lines(lines))
    for neighbour_hashes in partners:
        remaining = _drop_lines(
            lines, set(find_lcs_positions(hashes, neighbour_hashes))
        )
        if (num_chars := _count_chars(_filter_content_lines(remaining))) >= min_chars:
            return remaining
        # A small remainder can mean a duplicate page, but also a short article in a large template.
        fallback = remaining if num_chars else fallback
    return fallback


def _select_article_lines(lines: Sequence[Line]) -> list[Line]:
    """Use markup heuristics to select the article from the lines that remain after diffing."""
    lines = _drop_lines(
        lines, {idx for idx, line in enumerate(lines) if line.cue is LineType.LINKS}
    )
    content, uncertain = (
        [line for line in lines if line.aside is level]
        for level in (BoilerplateLevel.NO, BoilerplateLevel.LIKELY)
    )
    may_be_article = (
        _has_cue(uncertain, LineType.ARTICLE_PROSE)
        or _has_cue(uncertain, LineType.TITLE)
        or _count_chars(uncertain) > _LABEL_CHARS
    )
    if (
        may_be_article
        and not _has_cue(content, LineType.ARTICLE_PROSE)
        and _count_chars(content) < _MIN_UNIQUE_FRACTION * _count_chars(uncertain)
    ):
        content = [line for line in lines if line.aside is not BoilerplateLevel.SURELY]

    article_lines = [
        line
        for line in content
        if line.cue in (LineType.TITLE, LineType.IN_ARTICLE, LineType.ARTICLE_PROSE)
    ]
    if _has_cue(article_lines, LineType.ARTICLE_PROSE) and 2 * _count_chars(
        article_lines
    ) > _count_chars(content):
        return article_lines
    title_containers, prose_containers = (
        {line.box for line in content if line.cue is line_type}
        for line_type in (LineType.TITLE, LineType.PROSE)
    )
    if title_containers.isdisjoint(prose_containers):
        return content
    # A container has both a title and paragraphs, so containers with only a little bare text are not article content.
    chars_by_container = Counter()
    for line in content:
        chars_by_container[line.box] += len(line.text)
    return [
        line
        for line in content
        if line.cue is not LineType.BARE
        or line.box in prose_containers
        or chars_by_container[line.box] > _LABEL_CHARS
    ]


def _drop_lines(lines: Sequence[Line], drop_indices: set[int]) -> list[Line]:
    """Drop the lines at ``drop_indices`` unless they are protected.

    Article prose is always protected. Within a container, so are lines between retained lines and titles before them.
    """
    retained_by_container: dict[int, list[int]] = {}
    for idx, line in enumerate(lines):
        if idx not in drop_indices and line.cue is not LineType.LINKS:
            retained_by_container.setdefault(line.box, []).append(idx)

    def is_protected(idx: int, line: Line) -> bool:
        siblings = retained_by_container.get(line.box)
        is_within_content = (
            siblings is not None
            and (line.cue is LineType.TITLE or siblings[0] < idx)
            and idx < siblings[-1]
        )
        return is_within_content or line.cue is LineType.ARTICLE_PROSE

    return [
        line
        for idx, line in enumerate(lines)
        if idx not in drop_indices or is_protected(idx, line)
    ]


def _filter_content_lines(lines: Iterable[Line]) -> Iterable[Line]:
    return (
        line
        for line in lines
        if line.aside is not BoilerplateLevel.SURELY and line.cue is not LineType.LINKS
    )


def _has_cue(lines: Iterable[Line], line_type: LineType) -> bool:
    return any(line.cue is line_type for line in lines)


def _count_chars(lines: Iterable[Line]) -> int:
    return sum(len(line.text) for line in lines)


def _compute_outlines(pages: pa.Array) -> pa.Array:
    return pa.array(
        (outline(extract_visible_lines(page.as_py())) for page in pages),
        pa.list_(pa.int32()),
    )


def _compress_pages(pages: pa.Array) -> pa.Array:
    return pa.array((zlib.compress(page.as_py()) for page in pages), pa.binary())


def _extract_main_text_batch(pages: pa.Array, partners: pa.Array) -> pa.Array:
    def extract_page(
        page: pa.Scalar, neighbour_outlines: pa.Scalar
    ) -> tuple[str, int, int, int]:
        lines = extract_visible_lines(zlib.decompress(page.as_py()).decode())
        article = _select_article_lines(
            unique_lines := _remove_shared_lines(
                lines, neighbour_outlines.as_py() or []
            )
        )
        return (
            "\n".join(line.text for line in article),
            len(lines),
            len(lines) - len(unique_lines),
            len(unique_lines) - len(article),
        )

    return pa.array(map(extract_page, pages, partners), _RESULT_TYPE)
