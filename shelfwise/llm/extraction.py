"""Main text of web pages: the lines by which a page differs from its neighbours, checked against the page's own markup."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.htmltext import ARTICLE, PAGE, PROSE, aligned, page_lines
from shelfwise.llm.store import saved
from shelfwise.tables import read_table

BREAK = "\n\n"
KEPT = "host struct<name: string, marked: boolean>, path string, layout struct<codes: array<bigint>, prose: array<boolean>>, kept array<boolean>"


def host_of(url: Column) -> Column:
    """The host in lower case; empty if the text is no full URL."""
    return F.lower(F.regexp_extract(url, r"^(?:[^:/?#]+:)?//([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """The path, without query and fragment."""
    return F.regexp_extract(url, r"^(?:(?:[^:/?#]+:)?//[^/?#]*)?([^?#]*)", 1)


def neighbouring_paths(pages: DataFrame) -> DataFrame:
    """(host, path, before, after): for every path of a host one page (``row``) of the paths next to it in order.

    Paths are sorted in ranges, so a host with very many pages takes many
    tasks; the neighbours across the ends of a range come from a table with one
    row per range.
    """
    ranges = saved(
        pages.groupBy("host", "path").agg(F.min("row").alias("page")).repartitionByRange("host", "path").withColumn("part", F.spark_partition_id()), "paths"
    )
    one = "struct(host, path, page)"
    ends = ranges.groupBy("part").agg(F.expr(f"min({one})").alias("first"), F.expr(f"max({one})").alias("last"))
    ends = ends.selectExpr("part", "lag(last) over (order by part) as earlier", "lead(first) over (order by part) as later")
    order = "over (partition by part order by host, path)"
    near = ranges.join(F.broadcast(ends), "part").selectExpr(
        "host", "path", f"coalesce(lag({one}) {order}, earlier) as earlier", f"coalesce(lead({one}) {order}, later) as later"
    )
    return near.selectExpr("host", "path", "if(earlier.host = host, earlier.page, null) as before", "if(later.host = host, later.page, null) as after")


def _parsed(pages: DataFrame) -> DataFrame:
    """The pages with the lines that may be text, and what a comparison needs: host, path and layout.

    Pages that mark an article form a host of their own, because their lines
    leave out the surroundings that other pages still have.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, prose, marked = [], [], []
            for page in batch.column("html"):
                lines = page_lines(page.as_py() or "")
                content = min(max((part for part, _ in lines), default=PAGE), ARTICLE)
                texts.append([text for part, text in lines if part >= content])
                prose.append([part == PROSE for part, _ in lines if part >= content])
                marked.append(content == ARTICLE)
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.list_(pa.string())), pa.array(prose, pa.list_(pa.bool_())), pa.array(marked)]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "lines", "prose", "marked"])

    parsed = pages.selectExpr("cast(page_id as bigint) as page_id", "cast(url as string) as url", "cast(html as string) as html").mapInArrow(
        parse, "page_id long, url string, lines array<string>, prose array<boolean>, marked boolean"
    )
    url = F.coalesce("url", F.lit(""))
    codes = F.transform("lines", lambda line: F.xxhash64(line))
    return parsed.select(
        "page_id", "url", "lines", F.struct(host_of(url).alias("name"), "marked").alias("host"), path_of(url).alias("path"), F.struct(codes.alias("codes"), "prose").alias("layout")
    )


def site_lines(codes: list[int], prose: list[bool], marked: bool, others: list[list[int] | None]) -> set[int]:
    """The places of the lines that belong to the site, going by the lines of the pages next to this one.

    A page with all the lines is a copy and does not count.  Articles are also
    copied in part, so in a marked article a line goes only if both neighbours
    repeat it, most of their text differs, and it is no prose.
    """
    shared = [set(aligned(codes, other)) for other in others if other is not None]
    if not marked:
        return set().union(*(places for places in shared if len(places) < len(codes)))
    if len(shared) < 2 or any(2 * len(places) >= len(codes) for places in shared):
        return set()
    return {k for k in shared[0] & shared[1] if not prose[k]}


def _differenced(parsed: DataFrame) -> DataFrame:
    """(host, path, layout, kept) of all pages that lose lines to their site; ``kept`` tells for each line whether it stays.

    Only hashes of the lines are compared and stored, not the texts.
    """
    layouts = saved(parsed.where("host.name != ''").select("host", "path", "layout").distinct(), "page-layouts")
    linked = layouts.join(neighbouring_paths(layouts.withColumnRenamed("layout", "row")), ["host", "path"])

    def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for host, layout, before, after in zip(*(batch.column(c).to_pylist() for c in ("host", "layout", "before", "after"))):
                gone = site_lines(layout["codes"], layout["prose"], host["marked"], [before, after])
                kept.append([k not in gone for k in range(len(layout["codes"]))] if gone else None)
            columns = [batch.column(c) for c in ("host", "path", "layout")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.list_(pa.bool_()))], names=["host", "path", "layout", "kept"])

    compared = linked.selectExpr("host", "path", "layout", "before.codes as before", "after.codes as after").mapInArrow(difference, KEPT)
    return saved(compared.where("kept is not null"), "site-lines")


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page with its main text: blocks in page order, parted by an empty line.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    left out by the elements and names that mark them.  Then every page is
    compared with the pages of its host whose URL paths come just before and
    after its own: lines that a longest common subsequence aligns belong to the
    site, not to the page, and go.  A neighbour that has every line of the page
    is a copy and is not used.

    Where a page marks its article, the markup has the last word: paragraphs,
    headings, quotes and tables of the article stay, also those that other
    pages repeat.  Its other lines go if both neighbours, with articles of
    their own, repeat them.

    References are decoded, and white space inside a block is one space.  A
    null or empty page has an empty text; a page without a full URL has no
    neighbours.  Repeated rows are pages of their own.  An empty table gives no
    rows, and extra columns are ignored.  The pages are read twice, so that
    their texts need not be stored.

    Columns: page_id, url, text, n_chars (code points).
    """
    parsed = _parsed(pages)
    own = F.filter("lines", lambda _, k: F.coalesce(F.get("kept", k), F.lit(True)))
    texts = parsed.join(_differenced(parsed), ["host", "path", "layout"], "left").select("page_id", "url", F.array_join(own, BREAK).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(read_table(spark, root, "pages"))
