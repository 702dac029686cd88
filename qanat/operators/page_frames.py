"""Take running titles and page numbers out of decoded pages.

A first line belongs to the frame of its document if a page next to it begins in the same way, and a last line
if one ends so. Numbers may count upwards with the pages. Each page is compared with the two before and
the two after it that have text.

Pages are dealt in blocks of page numbers, so no task holds a whole document. What a block needs to know of its
neighbours is the lines of their outermost pages, which is a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qanat.functions import text as tx

#: Page numbers in a block, as a power of two.
BLOCK_BITS = 10
#: Pages on each side with which a page is compared.
REACH = 2

_DIGITS = "[0-9]+"


def _line(text: Column) -> Column:
    """A line as it is compared: in one spacing, with its numbers apart."""
    clean = tx.collapse_whitespace(text)
    return F.struct(clean.alias("text"), F.regexp_replace(clean, _DIGITS, "0").alias("form"),
                    F.regexp_extract_all(clean, F.lit(_DIGITS), F.lit(0)).alias("numbers"))


def _runs_on(page: Column, other: Column, line: str) -> Column:
    """Whether two pages have the same line, apart from numbers that count with the pages."""
    a, b, pages = page[line], other[line], other["page_no"] - page["page_no"]

    def counts(x: Column, y: Column) -> Column:
        # Numbers too long to calculate with must be written alike.
        return (x == y) | F.coalesce((y.try_cast("decimal(38,0)") - x.try_cast("decimal(38,0)")).isin(F.lit(0), pages), F.lit(False))

    return (a["form"] == b["form"]) & F.forall(
        F.zip_with(a["numbers"], b["numbers"], counts), lambda same: same)


def remove_page_frames(page_texts: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Each page without its running first and last line: doc_id, page_no, text, header, footer.

    Pages without text are left out, replayed ones count once. Blank lines and blank pages are passed over.
    The lines that go are returned in one spacing, or null. A document's only page keeps its text.
    """
    lines = F.split("text", "\n", -1)
    written = F.transform(lines, lambda t: t.rlike(tx.NON_WS_CLASS))
    first = F.array_position(written, True).cast("int")
    last = (F.size(written) + 1 - F.array_position(F.reverse(written), True)).cast("int")
    own = F.struct("page_no", _line(F.get("lines", F.col("first") - 1)).alias("top"),
                   _line(F.get("lines", F.col("last") - 1)).alias("bottom"))
    pages = (page_texts.filter(F.col("text").isNotNull())
             .select("doc_id", "page_no", "text", F.shiftright("page_no", block_bits).alias("blk"))
             .dropDuplicates(["doc_id", "blk", "page_no"])
             .withColumn("lines", lines).withColumn("first", first).withColumn("last", last)
             .withColumn("own", F.when(F.col("first") > 0, own)))

    # collect_list passes over blank pages, whose ``own`` is null.
    edges = (pages.groupBy("doc_id", "blk").agg(F.array_sort(F.collect_list("own")).alias("p")).filter(F.size("p") > 0)
             .select("doc_id", "blk", F.slice("p", 1, REACH).alias("head"), _last("p").alias("tail")))
    over_blocks = Window.partitionBy("doc_id").orderBy("blk")

    def blocks_away(column: str, move) -> list[Column]:
        return [F.coalesce(move(column, i).over(over_blocks), F.slice(column, 1, 0)) for i in range(1, REACH + 1)]

    edges = edges.select("doc_id", "blk", F.concat(*reversed(blocks_away("tail", F.lag))).alias("earlier"),
                         F.concat(*blocks_away("head", F.lead)).alias("later"))

    pages = pages.join(edges.hint("shuffle_hash"), ["doc_id", "blk"], "left")
    # Blank pages are in a part of their own, so that the others are next to each other.
    near = Window.partitionBy("doc_id", "blk", F.col("own").isNull()).orderBy("page_no")
    before = F.array(*[F.lag("own", i).over(near) for i in range(REACH, 0, -1)])
    after = F.array(*[F.lead("own", i).over(near) for i in range(1, REACH + 1)])
    pages = (pages.withColumn("before", F.array_compact(F.concat("earlier", before)))
             .withColumn("after", F.array_compact(F.concat(after, "later")))
             .withColumn("near", F.concat(_last("before"), F.slice("after", 1, REACH))))

    def frame(line: str) -> Column:
        found = F.exists("near", lambda other: _runs_on(F.col("own"), other, line))
        return F.when(found, F.col("own")[line]["text"])

    pages = pages.withColumn("header", frame("top")).withColumn("footer", frame("bottom"))
    ended = F.transform("lines", lambda t, i: F.struct(
        i.alias("i"), F.when(i < F.size("lines") - 1, F.concat(t, F.lit("\n"))).otherwise(t).alias("t")))
    gone = [F.when(F.col(c).isNotNull(), F.col(place) - 1).otherwise(-1) for c, place in (("header", "first"), ("footer", "last"))]
    kept = F.array_join(F.filter(ended, lambda x: ~x["i"].isin(*gone))["t"], "")
    return pages.select("doc_id", "page_no", F.when(F.coalesce("header", "footer").isNull(), F.col("text")).otherwise(kept).alias("text"),
                        "header", "footer")


def _last(pages: str) -> Column:
    return F.slice(pages, F.greatest(F.size(pages) - REACH + 1, F.lit(1)), REACH)
