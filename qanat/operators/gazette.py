"""Published legal texts: their articles, who issued them, and what they are about.

Works on the official gazette, the press and the register of bills. Dictionaries of
regions and topics are fixed tables; their names become one pattern, so a text is
read once whatever the number of names.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qanat.functions import text as tx

# White space around a heading, without the line feed that ends its line.
_LINE_WS = r"[\p{Z}\x09\x0B-\x0D\x1C-\x1F\x85]*"
HEADING = rf"(?imd)^{_LINE_WS}(?:article|المادة) ([0-9]+|premier){_LINE_WS}$"
# Noncharacters, which no text holds, mark where an article and its text begin.
_ARTICLE, _TEXT = "﷐", "﷑"


def texts_once(gazette_texts: DataFrame) -> DataFrame:
    """Gazette texts with each replayed ``text_id`` kept once."""
    return gazette_texts.dropDuplicates(["text_id"])


def _blank(text: Column | str) -> Column:
    return F.coalesce(tx.strip_ws(text), F.lit("")) == ""


def gazette_articles(gazette_texts: DataFrame) -> DataFrame:
    """One row per article: text_id, position, article_no, kind, number, text.

    An article opens at a line that holds only its heading and runs to the next
    one. What stands before the first heading has position 0 and no article_no, and
    is left out when blank. Texts are cleaned by their language.
    """
    marked = F.regexp_replace("body", HEADING, f"{_ARTICLE}$1{_TEXT}")
    parts = (texts_once(gazette_texts).filter(~_blank("body"))
             .select("text_id", "kind", "number", "language", F.posexplode(F.split(marked, _ARTICLE)).alias("position", "part")))
    opened = F.col("position") > 0
    heading = F.substring_index("part", _TEXT, 1)
    body = F.when(opened, F.expr(f"substring(part, instr(part, '{_TEXT}') + 1)")).otherwise(F.col("part"))
    return (parts.withColumn("raw", body).filter(opened | ~_blank("raw"))
            .select("text_id", "position",
                    F.when(opened, F.when(F.lower(heading) == "premier", "1").otherwise(heading)).alias("article_no"),
                    "kind", "number", F.coalesce(tx.clean_text("raw", "language"), F.lit("")).alias("text")))


def gazette_rejects(gazette_texts: DataFrame) -> DataFrame:
    """Texts that have no body to cut: text_id and reason."""
    reason = F.when(F.col("body").isNull(), "no body").otherwise("blank body")
    return texts_once(gazette_texts).filter(_blank("body")).select("text_id", reason.alias("reason"))


def citation_resolution(citations: DataFrame, gazette_texts: DataFrame) -> DataFrame:
    """The gazette text that each cited law or decree names: id, kind, ref, n, n_texts, text_id.

    Numbers agree when their parts do, whether joined by dots or hyphens. Of several
    texts with one number the earliest counts, then the smallest text_id.
    """
    named = (texts_once(gazette_texts).filter(F.col("number").isNotNull())
             .groupBy("kind", F.translate("number", "-", ".").alias("key"))
             .agg(F.count(F.lit(1)).alias("n_texts"), F.min(F.struct("published_on", "text_id")).alias("first")))
    cited = citations.filter(F.col("kind").isin("loi", "dahir")).withColumn("key", F.translate("ref", "-", "."))
    return cited.join(named, ["kind", "key"], "left").select(
        "id", "kind", "ref", "n", F.coalesce("n_texts", F.lit(0)).cast("long").alias("n_texts"),
        F.col("first.text_id").alias("text_id"))


def _comparable(text: Column | str, language: Column | str) -> Column:
    return F.lower(tx.clean_text(text, language))


def term_mentions(texts: DataFrame, terms: DataFrame, term: str, label: str) -> DataFrame:
    """Every mention of a dictionary term: id, language, year and ``label``.

    ``texts`` has id, language, year and text. Names and texts are cleaned and
    lower-cased alike. A name counts as a whole word, also next to punctuation, and
    where one name is part of another the longer one counts.
    """
    dictionary = (terms.select(_comparable(term, "language").alias("name"), label)
                  .groupBy("name").agg(F.min(label).alias(label)))
    names = sorted((r["name"] for r in dictionary.collect() if r["name"]), key=lambda n: (-len(n), n))  # a fixed table
    pattern = r"(?<![\p{L}\p{N}])(" + "|".join(map(re.escape, names)) + r")(?![\p{L}\p{N}])"
    found = F.regexp_extract_all(_comparable("text", "language"), F.lit(pattern), F.lit(1))
    return texts.select("id", "language", "year", F.explode(found).alias("name")).join(dictionary, "name").drop("name")


def _gazette(gazette_texts: DataFrame) -> DataFrame:
    return texts_once(gazette_texts).select(
        F.col("text_id").alias("id"), "language", F.year("published_on").alias("year"), F.col("body").alias("text"))


def region_mentions(gazette_texts: DataFrame, region_names: DataFrame) -> DataFrame:
    """Mentions of each region in published texts: region, n_mentions, n_texts; zeros included."""
    found = (term_mentions(_gazette(gazette_texts), region_names, "name", "region")
             .groupBy("region").agg(F.count(F.lit(1)).alias("n_mentions"), F.countDistinct("id").alias("n_texts")))
    zero = F.lit(0).cast("long")
    return (region_names.select("region").distinct().join(found, "region", "left")
            .select("region", F.coalesce("n_mentions", zero).alias("n_mentions"), F.coalesce("n_texts", zero).alias("n_texts")))


def _topic_shares(texts: DataFrame, topic_terms: DataFrame, by: str) -> DataFrame:
    """Share of the texts of each ``by`` value that use a term of each topic."""
    totals = texts.groupBy(by).agg(F.count(F.lit(1)).alias("n_all"))
    return (term_mentions(texts, topic_terms, "term", "topic").groupBy(by, "topic")
            .agg(F.countDistinct("id").alias("n_texts")).join(totals, by)
            .select(by, "topic", "n_texts", (F.col("n_texts") / F.col("n_all")).alias("share")))


def topics_per_year(gazette_texts: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """Legislative agenda: year, topic, n_texts and their share of the year's texts.

    A text counts for every topic of which it uses a term.
    """
    return _topic_shares(_gazette(gazette_texts), topic_terms, "year")


def press_parliament_gap(press_articles: DataFrame, gazette_texts: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """Each topic's share of press articles against its share of published texts, per language.

    Columns: language, topic, press_share, adopted_share and gap, the first less the second.
    """
    press = press_articles.dropDuplicates(["article_id"]).select(
        F.col("article_id").alias("id"), "language", F.year("published_at").alias("year"), "text")
    sides = [_topic_shares(texts, topic_terms, "language").select("language", "topic", F.col("share").alias(name))
             for texts, name in ((press, "press_share"), (_gazette(gazette_texts), "adopted_share"))]
    shares = sides[0].join(sides[1], ["language", "topic"], "full").fillna(0.0, ["press_share", "adopted_share"])
    return shares.withColumn("gap", F.col("press_share") - F.col("adopted_share"))


def ministry_share(gazette_texts: DataFrame) -> DataFrame:
    """Share of each year's texts that each ministry issued: year, ministry, n_texts, share.

    Ministries are compared without regard to letter case and white space. A joint text
    counts for each of its ministries; one without a ministry counts in the total only.
    """
    texts = texts_once(gazette_texts).select("text_id", F.year("published_on").alias("year"), "issuers")
    names = F.array_distinct(F.transform("issuers", lambda x: F.lower(tx.collapse_whitespace(x))))
    issued = (texts.select("year", F.explode(names).alias("ministry")).filter(F.coalesce("ministry", F.lit("")) != "")
              .groupBy("year", "ministry").agg(F.count(F.lit(1)).alias("n_texts")))
    totals = texts.groupBy("year").agg(F.count(F.lit(1)).alias("n_all"))
    return issued.join(totals, "year").select("year", "ministry", "n_texts", (F.col("n_texts") / F.col("n_all")).alias("share"))


def legislative_velocity(bills: DataFrame) -> DataFrame:
    """Days from the introduction of bills to their adoption, by category.

    Columns: category, n_bills, n_adopted, n_misdated (adopted before the introduction,
    or without one; left out of the days), mean_days, median_days and p90_days.
    """
    days = F.datediff("adopted_on", "introduced_on")
    valid = F.when(days >= 0, days)
    adopted = F.col("adopted_on").isNotNull()
    return bills.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_bills"), F.count(F.when(adopted, 1)).alias("n_adopted"),
        F.count(F.when(adopted & valid.isNull(), 1)).alias("n_misdated"), F.avg(valid).alias("mean_days"),
        F.percentile_approx(valid, 0.5, 10000).alias("median_days"), F.percentile_approx(valid, 0.9, 10000).alias("p90_days"))
