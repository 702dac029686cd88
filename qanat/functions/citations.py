"""Legal citation patterns in cleaned Arabic and French text.

A single alternation is scanned left to right, so matches never overlap.
Latin letters match in any case; a match may not follow a letter or digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Citation forms: 'article 12' or 'article premier'; 'المادة 12' or 'الفصل 3'
# (article); 'loi n° 17.95' (law); 'dahir n° 1-58-250' and 'ظهير رقم 1.04.22'
# (decree). Digits are ASCII digits and runs are maximal.
CITATION_PATTERN = (
    "(?i)(?<![\\p{L}\\p{N}])(?:"
    "article (?:[0-9]+|premier)"
    "|(?:المادة|الفصل) [0-9]+"
    "|loi n° [0-9]+\\.[0-9]+"
    "|dahir n° [0-9]+-[0-9]+-[0-9]+"
    "|ظهير رقم [0-9]+\\.[0-9]+\\.[0-9]+"
    ")"
)
REF_PATTERN = "([0-9][0-9.\\-]*|(?i:premier))\\z"


def citation_matches(text: Column | str) -> Column:
    """All citation matches of a text, in order, as an array of strings."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(t, F.lit(CITATION_PATTERN), 0)


def citation_kind(match: Column) -> Column:
    """'article', 'loi' or 'dahir' for one match."""
    low = F.lower(match)
    return (F.when(low.startswith("loi"), F.lit("loi"))
            .when(low.startswith("dahir") | match.startswith("ظهير"), F.lit("dahir"))
            .otherwise(F.lit("article")))


def citation_ref(match: Column) -> Column:
    """The cited number as written; 'premier' lower-cased."""
    ref = F.regexp_extract(match, REF_PATTERN, 1)
    return F.when(F.lower(ref) == "premier", F.lit("premier")).otherwise(ref)
