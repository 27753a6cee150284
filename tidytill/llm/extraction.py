"""Extract the main text of web pages by diffing each page against those at neighboring URLs.

Pages that are adjacent in a site's path order share a template. Lines that a page has in common
with its neighbors, in the same order, are treated as template lines and removed. Diffing misses
boilerplate that varies between pages, such as ads and comments, so the remaining lines are also
filtered by their markup.
"""

import json
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    explode,
    lag,
    lead,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    xxhash64,
)

from tidytill.llm.alignment import aligned_positions
from tidytill.llm.batches import map_rows, text_or_empty
from tidytill.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    MAIN,
    UNMARKED,
    Line,
    extract_visible_lines,
)
from tidytill.llm.urls import extract_host, extract_path, extract_query
from tidytill.scale.scratch import materialize
from tidytill.scale.skew import join_lookup


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each row of ``pages``.

    ``n_shared_lines`` counts the lines removed by diffing, and ``n_furniture_lines`` counts those
    then removed as boilerplate based on their markup. Text blocks are joined with newlines.

    Null or empty ``html`` produces empty text, and long pages are not truncated. A page with no
    host, no other pages on its host, or only duplicates as neighbors is filtered by markup alone.
    Duplicate rows each get a result, ids may be null, extra columns are ignored, and empty input
    produces no rows.
    """
    pages = pages.select(
        xxhash64("page_id", "url").alias("page"),
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        text_or_empty("html").alias("html"),
    )
    # Pages are parsed twice, so that only their compressed lines are shuffled, and only once.
    line_hashes = map_rows(
        pages.select("page", "html"),
        _hash_page_lines,
        "partner long, lines array<long>",
    )
    line_hashes = line_hashes.groupBy("partner").agg(F.max("lines").alias("lines"))
    neighbors = (
        join_lookup(
            materialize(pair_neighbor_pages(pages), "pairs"), line_hashes, ["partner"]
        )
        .groupBy("page")
        .agg(
            collect_list(struct("address", "partner_address", "lines")).alias(
                "partners"
            )
        )
    )
    parsed = map_rows(
        pages, _compress_page_lines, "page long, page_id long, url string, lines binary"
    )
    return map_rows(
        parsed.join(neighbors, "page", "left").drop("page"),
        _extract_main_texts,
        "page_id long, url string, text string, n_chars long, "
        "n_shared_lines long, n_furniture_lines long",
    )


def pair_neighbor_pages(pages: DataFrame) -> DataFrame:
    """Pair each ``page`` with a ``partner`` at the previous and next address on the same host.

    An address is the path and query of the ``url``. Addresses are range-partitioned rather than
    partitioned by host, which spreads large hosts across tasks. Each partition also receives the
    boundary address of each adjacent partition.
    """
    url = col("url")
    addresses = pages.select(
        "page",
        extract_host(url).alias("host"),
        concat(extract_path(url), extract_query(url)).alias("address"),
    )
    addresses = materialize(addresses.filter(col("host") != "").distinct(), "addresses")
    # Materialize because range boundaries are sampled and could differ between evaluations.
    partitioned = materialize(
        addresses.groupBy("host", "address")
        .agg(F.min("page").alias("page"))
        .repartitionByRange("host", "address")
        .select(struct("*").alias("at"), spark_partition_id().alias("range")),
        "ranges",
    )
    boundaries = partitioned.groupBy("range").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    boundaries = boundaries.selectExpr(
        "stack(2, first, range - 1, last, range + 1) AS (at, range)"
    )

    window = Window.partitionBy("range", "at.host").orderBy("at.address")
    adjacent = array_compact(array(lag("at").over(window), lead("at").over(window)))
    neighbors = (
        partitioned.withColumn("is_own", lit(True))
        .unionByName(boundaries, allowMissingColumns=True)
        .select("at.host", "at.address", adjacent.alias("beside"), "is_own")
        .filter("is_own")
    )
    return (
        join_lookup(addresses, neighbors, ["host", "address"])
        .select("page", "address", explode("beside").alias("other"))
        .selectExpr(
            "page",
            "address",
            "other.page AS partner",
            "other.address AS partner_address",
        )
    )


def _hash_lines(lines: list[Line]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]


def _hash_page_lines(pages: Iterator[tuple]) -> Iterator[tuple]:
    for page_key, html in pages:
        yield page_key, _hash_lines(extract_visible_lines(html))


def _compress_page_lines(pages: Iterator[tuple]) -> Iterator[tuple]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for *fields, html in pages:
        yield *fields, compress(
            json.dumps(extract_visible_lines(html), ensure_ascii=False).encode()
        )


def _extract_main_texts(pages: Iterator[tuple]) -> Iterator[tuple]:
    decompress = zstandard.ZstdDecompressor().decompress
    for page_id, url, compressed, neighbors in pages:
        lines = [Line(*fields) for fields in json.loads(decompress(compressed))]
        content = _content_by_markup(lines)
        shared = _find_template_lines(lines, content, neighbors or [])
        article = _filter_to_article(lines, sorted(content - shared))
        text = "\n".join(lines[i].text for i in article)
        yield page_id, url, text, len(text), len(shared), len(lines) - len(
            shared
        ) - len(article)


def _content_by_markup(lines: list[Line]) -> set[int]:
    """Return the indices of lines in the page's most specific content zone, excluding link lists.

    Link-only articles are treated as teasers if the main zone has prose. An article without a
    title uses the last preceding title in the main zone.
    """
    main_prose = [line for line in lines if line.zone >= MAIN and not line.is_links]
    zone = max((line.zone for line in main_prose or lines), default=FURNITURE)
    prose_containers = {line.container for line in lines if not line.is_links}
    content = {
        i
        for i, line in enumerate(lines)
        if line.zone == max(zone, UNMARKED)
        and (zone == ARTICLE or line.container in prose_containers)
    }
    if zone == ARTICLE and not any(lines[i].is_title for i in content):
        preceding = enumerate(lines[: min(content)])
        content.update(
            [i for i, line in preceding if line.is_title and line.zone == MAIN][-1:]
        )
    return content


def _filter_to_article(lines: list[Line], indices: list[int]) -> list[int]:
    """If no article is marked up, keep lines under the title and largest text's common ancestor."""
    title = next((lines[i] for i in indices if lines[i].is_title), None)
    sizes, lineages = Counter(), {}
    for line in (lines[i] for i in indices if not lines[i].is_title):
        sizes[line.container] += len(line.text)
        lineages[line.container] = line.lineage
    if not title or not sizes or title.zone == ARTICLE:
        return indices
    article_lineage = commonprefix([title.lineage, lineages[max(sizes, key=sizes.get)]])
    return [
        i
        for i in indices
        if lines[i].lineage[: len(article_lineage)] == article_lineage
    ]


def _find_template_lines(
    lines: list[Line], content: set[int], neighbors: list[dict]
) -> set[int]:
    """Return the indices of lines aligned with all the closest neighbors, except within body text.

    Closeness is the number of leading directories in common. A neighbor that matches no lines, or
    all of the content, gives no information about the template and is skipped.
    """
    hashes, aligned_by_depth = _hash_lines(lines), {}
    for neighbor in neighbors:
        aligned = set(aligned_positions(hashes, neighbor["lines"]))
        if aligned and not content <= aligned:
            depth = commonprefix(
                [neighbor["address"], neighbor["partner_address"]]
            ).count("/")
            aligned_by_depth[depth] = aligned & aligned_by_depth.get(depth, aligned)
    shared = aligned_by_depth[max(aligned_by_depth)] if aligned_by_depth else set()

    # Two articles may share a sentence. Keep it if its container also has text unique to this page.
    # Outside the main and article zones, unique text must appear both before and after it.
    first_unique, last_unique = {}, {}
    for i in sorted(content - shared):
        first_unique.setdefault(lines[i].container, i)
        last_unique[lines[i].container] = i

    def is_body_text(i: int) -> bool:
        container = lines[i].container
        if container not in first_unique:
            return False
        return (
            lines[i].zone >= MAIN
            or first_unique[container] < i < last_unique[container]
        )

    return {i for i in shared if not is_body_text(i)}
