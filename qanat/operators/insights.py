"""Citations of articles, laws and decrees in cleaned legal texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qanat.functions import citations as ct
from qanat.operators import documents


#: A citation has three words at most, so one that begins in a window ends two words later at the latest.
SHARED_WORDS = 2


def citation_extraction(cleaned: DataFrame, stride: int | None = None) -> DataFrame:
    """Article, law and decree citations per document: (id, kind, ref, n).

    ``cleaned`` has whole documents or, with ``stride``, windows that start every
    ``stride`` words and share ``SHARED_WORDS`` with the next one. What is found in the
    shared words alone counts for the next window, so it is taken off.
    """
    def signed(text, n: int):
        return F.transform(ct.citation_matches(text), lambda m: F.struct(m.alias("m"), F.lit(n).alias("n")))

    found = signed("cleaned_text", 1)
    if stride:
        shared = F.array_join(F.slice(F.split("cleaned_text", " "), stride + 1, SHARED_WORDS), " ")
        found = F.concat(found, signed(shared, -1))
    m = cleaned.filter(F.col("cleaned_text").isNotNull()).select("id", F.inline(found))
    return (m.select("id", ct.citation_kind(F.col("m")).alias("kind"), ct.citation_ref(F.col("m")).alias("ref"), "n")
            .groupBy("id", "kind", "ref").agg(F.sum("n").alias("n")).filter("n > 0"))


def top_cited_laws(citations: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` laws and decrees cited by most documents, per catalog language."""
    c = (citations.filter(F.col("kind").isin("loi", "dahir"))
         .join(catalog.select("id", "language"), "id"))
    g = c.groupBy("language", "kind", "ref").agg(F.countDistinct("id").alias("n_docs"))
    w = Window.partitionBy("language").orderBy(F.desc("n_docs"), "kind", "ref")
    return (g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("language", F.col("rank").cast("int").alias("rank"), "kind", "ref", "n_docs"))


# Reference SQL (DuckDB, tables as views). DuckDB's regular expressions have no
# lookbehind, so a citation is preceded by the start of the text or one
# consumed character that is not a letter or digit; since matches never
# overlap, that character always lies between two matches.
CITATION_EXTRACTION_SQL = r"""
WITH c AS (""" + documents.CLEAN_TEXT_SQL + r"""),
m AS (SELECT id, unnest(regexp_extract_all(cleaned_text,
        '(?i)(?:^|[^\p{L}\p{N}])(article (?:[0-9]+|premier)|(?:المادة|الفصل) [0-9]+|loi n° [0-9]+\.[0-9]+'
        || '|dahir n° [0-9]+-[0-9]+-[0-9]+|ظهير رقم [0-9]+\.[0-9]+\.[0-9]+)', 1)) AS hit
      FROM c WHERE cleaned_text IS NOT NULL),
k AS (SELECT id,
             CASE WHEN starts_with(lower(hit), 'loi') THEN 'loi'
                  WHEN starts_with(lower(hit), 'dahir') OR starts_with(hit, 'ظهير') THEN 'dahir'
                  ELSE 'article' END AS kind,
             CASE WHEN ends_with(lower(hit), 'premier') THEN 'premier'
                  ELSE regexp_extract(hit, '([0-9][0-9.\-]*)$', 1) END AS ref
      FROM m)
SELECT id, kind, ref, count(*) AS n FROM k GROUP BY id, kind, ref
"""

TOP_CITED_LAWS_SQL = r"""
WITH cit AS (""" + CITATION_EXTRACTION_SQL + r"""),
g AS (SELECT d.language, cit.kind, cit.ref, count(DISTINCT cit.id) AS n_docs
      FROM cit JOIN law_documents d ON d.id = cit.id
      WHERE cit.kind IN ('loi', 'dahir') GROUP BY d.language, cit.kind, cit.ref),
r AS (SELECT *, row_number() OVER (PARTITION BY language ORDER BY n_docs DESC, kind, ref) AS rank FROM g)
SELECT language, rank::INTEGER AS rank, kind, ref, n_docs FROM r WHERE rank <= 10
"""
