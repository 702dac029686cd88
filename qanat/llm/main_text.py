"""Main text of web pages, found by comparing each page with its nearest neighbour.

Pages of a host that lie next to each other by URL path share their frame: menus,
notices, footers. The lines of two such pages are aligned by their longest common
subsequence, and shared lines are deleted. Markup then settles what one neighbour
cannot show:

- lines inside an article or main element stay, also if shared, as copies of an
  article are on several pages; so do those of a page that shares all its lines;
- lines inside elements that are never content (navigation, footers, forms, asides,
  scripts and the like, or blocks whose class or id says so) go, also if unshared;
- a form, or a block with a name such as has-sidebar, can also wrap the whole page. An
  article or main element inside it is content, and if no text stands outside such
  wrappers, theirs is the page's.

Neighbours come from one sort of the short URL rows, so a host with very many pages is
spread over all tasks. Only the hashes of a neighbour's frame lines travel, never
its text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qanat.session import work_dir

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|</?[a-zA-Z](?:[^>\"']|\"[^\"]*\"|'[^']*')*>|<[!?][^>]*>|[^<]+|<", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements whose text stands in a line with what is around it.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of the main text.
FRAME = frozenset("nav header footer aside form button menu dialog head".split())
#: Words in a class, id or role that mark a block as part of the frame.
FRAME_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header menu nav navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())
#: Those that mark what others add to a page, which may come as articles of its own.
ADDED_NAMES = frozenset(
    "ad ads advert advertisement comment comments disqus newsletter popup promo related replies share sharing social "
    "sponsor sponsored subscribe widget".split())
CONTENT = frozenset(("article", "main"))
#: Inside an article, only a whole name says that a block is none of it: one of the words above, or a name for the
#: place of added material, such as share-buttons. An article-header holds its headline, and market-share is a topic.
ADDED_PLACE = re.compile(
    "(?:" + "|".join(sorted(ADDED_NAMES)) + ")[-_]+(?:area|articles|bar|block|box|buttons|container|form|icons|links|list|"
    "posts|section|slot|thread|unit|widget|wrapper)|.*[-_]comments")
#: End tags that are often out of place. They close nothing beyond the element they stand in.
STRAY = INLINE | {"p", "li"}


def lines(page: str | None) -> list[tuple[str, str]]:
    """Text blocks in page order as (kind, text); kind is "content", "frame", "wrapped" or "open".

    Wrapped text stands in an element that is a part of the frame or wraps the page.
    Character references are decoded, and white space in a block becomes one space.
    """
    found: list[tuple[str, str]] = []
    open_tags: list[tuple[str, str]] = []  # name, kind of what is inside
    parts: list[str] = []
    kind = "open"

    def end_block() -> None:
        if text := " ".join("".join(parts).split()):
            found.append((kind, text))
        parts.clear()

    for match in TOKENS.finditer(page or ""):
        token = match[0]
        tag = TAG.match(token)
        if tag is None:
            if token[0] != "<" or token == "<":
                parts.append(html.unescape(token))
            continue
        name = tag[2].lower()
        if match[1] is not None:  # with all that is inside
            if name not in INLINE:
                parts.append(" ")
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            opened = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
            if opened is not None and not (name in STRAY and any(x[0] in CONTENT | FRAME for x in open_tags[opened:])):
                if open_tags[opened][1] != (open_tags[opened - 1][1] if opened else "open"):
                    end_block()
                del open_tags[opened:]
            kind = open_tags[-1][1] if open_tags else "open"
        elif name not in VOID and not token.endswith("/>"):
            inside = kind
            if kind != "frame":
                whole = {w for x in NAMES.findall(token) for w in x.lower().strip("\"'").split()}
                names = {w for x in whole for w in re.split(r"[^a-z]+", x)}
                heads_article = name == "header" and kind == "content"
                if kind == "content":
                    named_frame = not FRAME_NAMES.isdisjoint(whole - {"header"}) or any(map(ADDED_PLACE.fullmatch, whole))
                else:
                    named_frame = name not in ("body", "html", *CONTENT) and not FRAME_NAMES.isdisjoint(names)
                if named_frame or (name in FRAME and not heads_article):
                    # "sidebar" names a sidebar, but "has-sidebar" may tell of the page.
                    closed = (kind == "content" and named_frame) or not FRAME_NAMES.isdisjoint(whole) or not ADDED_NAMES.isdisjoint(names)
                    inside = "frame" if closed or name in FRAME - {"form"} else "wrapped"
                elif name in CONTENT:
                    inside = "content"
            if inside != kind:
                end_block()
            open_tags.append((name, inside))
            kind = inside
    end_block()
    return found


def line_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) - (1 << 63)


#: Entries of an alignment table that is filled as a whole.
TABLE = 1 << 20


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``."""
    start = next((i for i, (x, y) in enumerate(zip(own, other)) if x != y), min(len(own), len(other)))
    most = min(len(own), len(other)) - start
    end = next((i for i, (x, y) in enumerate(zip(reversed(own), reversed(other))) if x != y or i == most), most)
    middle = _aligned(*(np.array(x[start:len(x) - end], dtype=np.int64) for x in (own, other)))
    return {*range(start), *(start + k for k in middle), *range(len(own) - end, len(own))}


def _common_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of a longest common subsequence of ``a`` with each beginning of ``b``."""
    row = np.zeros(len(b) + 1, dtype=np.int32)
    for x in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], np.where(b == x, row[:-1] + 1, 0)))
    return row


def _aligned(a: np.ndarray, b: np.ndarray) -> set[int]:
    if not len(a) or not len(b):
        return set()
    if len(a) > 1 and len(a) * len(b) > TABLE:
        # Long pages are halved where the halves have most in common, so that memory grows with their lines only.
        half = len(a) // 2
        cut = int((_common_lengths(a[:half], b) + _common_lengths(a[:half - 1:-1], b[::-1])[::-1]).argmax())
        return _aligned(a[:half], b[:cut]) | {half + k for k in _aligned(a[half:], b[cut:])}
    length = np.zeros((len(a) + 1, len(b) + 1), dtype=np.int32)
    for i in range(len(a) - 1, -1, -1):
        # Extend a match diagonally, then carry the best from the right and from below.
        best = np.maximum(length[i + 1, :-1], np.where(b == a[i], length[i + 1, 1:] + 1, 0))
        length[i, :-1] = np.maximum.accumulate(best[::-1])[::-1]
    places, i, j = set(), 0, 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            places.add(i)
            i, j = i + 1, j + 1
        elif length[i + 1, j] >= length[i, j + 1]:
            i += 1
        else:
            j += 1
    return places


def main_text(page: str | None, neighbour: list[int] | None) -> str:
    """The page's blocks without its frame, joined by line breaks."""
    found = lines(page)
    outside = [k for k, (kind, _) in enumerate(found) if kind != "content"]
    shared = shared_lines([line_hash(found[k][1]) for k in outside], neighbour or [])
    shared = {outside[k] for k in shared}
    inside = ([k for k, (kind, _) in enumerate(found) if kind in ("content", "open")]
              or [k for k, (kind, _) in enumerate(found) if kind == "wrapped"])
    own = [k for k in inside if k not in shared] or inside  # with nothing of its own, the page is a copy
    return "\n".join(found[k][1] for k in own)


def frame_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(url, html) -> (url, lines outside articles as hashes)."""
    for batch in batches:
        rows = [[line_hash(text) for kind, text in lines(page) if kind != "content"]
                for page in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["url"], pa.array(rows, pa.list_(pa.int64()))], names=["url", "frame"])


URL = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^?#]*)"  # host and path


def nearest_frames(pages: DataFrame) -> DataFrame:
    """(url, neighbour): for each URL, the frame lines of the one nearest by path in its host."""
    spark = pages.sparkSession
    frames = (pages.filter("url is not null").select("url", "html")
              .mapInArrow(frame_hashes, "url string, frame array<long>").groupBy("url").agg(F.min("frame").alias("frame")))
    # One sort over all tasks. It is written, so that the numbers of its parts hold.
    where = work_dir(spark, "pages-by-path")
    (frames.select(F.lower(F.regexp_extract("url", URL, 1)).alias("host"), F.regexp_extract("url", URL, 2).alias("path"),
                   "url", "frame")
     .repartitionByRange("host", "path", "url").withColumn("part", F.spark_partition_id()).write.parquet(where))
    rows = spark.read.schema("host string, path string, url string, frame array<long>, part int").parquet(where)

    entry = F.struct("host", "path", "url", "frame")
    in_part = Window.partitionBy("part").orderBy("host", "path", "url")
    by_part = Window.orderBy("part")  # over one small row for each part
    edges = (rows.groupBy("part").agg(F.min(entry).alias("first"), F.max(entry).alias("last"))
             .select("part", F.lag("last").over(by_part).alias("last_before"),
                     F.lead("first").over(by_part).alias("first_after")))
    rows = (rows.withColumn("before", F.lag(entry).over(in_part)).withColumn("after", F.lead(entry).over(in_part))
            .join(edges, "part")
            .withColumn("before", F.coalesce("before", "last_before"))
            .withColumn("after", F.coalesce("after", "first_after")))

    def closeness(side: str) -> Column:
        """How many leading characters the two paths share; -1 for another host or no page."""
        other = F.col(side)["path"]
        alike = F.filter(F.sequence(F.lit(0), F.least(F.length("path"), F.length(other))),
                         lambda n: F.left("path", n) == F.left(other, n))
        return F.when(F.col(side)["host"] == F.col("host"), F.size(alike)).otherwise(-1)

    rows = rows.withColumn("near_before", closeness("before")).withColumn("near_after", closeness("after"))
    nearest = (F.when(F.greatest("near_before", "near_after") < 0, None)
               .when(F.col("near_before") >= F.col("near_after"), F.col("before")["frame"])
               .otherwise(F.col("after")["frame"]))
    return rows.select("url", nearest.alias("neighbour"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text (the main text) of every page.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. A null or empty
    page has an empty text. A page without a URL, or alone in its host, has no
    neighbour and is judged by its markup. Rows with the same URL stand for one
    neighbour and each get their own text.
    """
    @F.arrow_udf("string")
    def text(pages: pa.Array, neighbours: pa.Array) -> pa.Array:
        rows = zip(pages.to_pylist(), neighbours.to_pylist(), strict=True)
        return pa.array([main_text(page, near) for page, near in rows], pa.string())

    return (pages.select("page_id", "url", "html").join(nearest_frames(pages), "url", "left")
            .select("page_id", "url", text("html", "neighbour").alias("text")))
