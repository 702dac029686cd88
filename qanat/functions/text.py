"""Column expressions for text cleaning, file naming and fingerprints.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and runs the same on batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() defines it: U+0009-U+000D,
# U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000, written as the separator category Z
# plus the control characters. U+200B (zero width space) is not in it.
WS_CLASS = "[\\p{Z}\\x09-\\x0D\\x1C-\\x1F\\x85]"
NON_WS_CLASS = "[^\\p{Z}\\x09-\\x0D\\x1C-\\x1F\\x85]"
WS_RUN = WS_CLASS + "+"

# Arabic marks removed by cleaning: U+0610-U+061A (Quranic signs),
# U+064B-U+065F (harakat) and U+0640 (tatweel).
ARABIC_MARKS_CLASS = "[\\x{0610}-\\x{061A}\\x{064B}-\\x{065F}\\x{0640}]"
# Hamza and madda alef forms folded to bare alef U+0627: U+0623, U+0625, U+0622.
ARABIC_ALEF_FORMS = "أإآ"
ARABIC_BARE_ALEF = "ااا"
# French guillemets U+00AB and U+00BB become the ASCII apostrophe.
FRENCH_QUOTES = "«»"
FRENCH_QUOTE_REPLACEMENT = "''"

# Catalog storage root and the link marker used by the listing pages.
DEFAULT_STORAGE_ROOT = "/data/raw/laws"
DOCUMENT_LINK_MARKER = "api/uploads/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (the Python whitespace set)."""
    return F.regexp_replace(_col(c), "^" + WS_RUN + "|" + WS_RUN + "\\z", "")


def collapse_whitespace(c: Column | str) -> Column:
    """Replace every whitespace run by one space and strip the ends."""
    return F.trim(F.regexp_replace(_col(c), WS_RUN, " "))


def normalize_arabic(c: Column | str) -> Column:
    """Delete marks and tatweel, then fold hamza and madda alef to bare alef.

    Spaces are left alone, so a free-standing mark leaves two spaces behind.
    """
    return F.translate(
        F.regexp_replace(_col(c), ARABIC_MARKS_CLASS, ""), ARABIC_ALEF_FORMS, ARABIC_BARE_ALEF
    )


def normalize_french(c: Column | str) -> Column:
    """Guillemets become straight apostrophes; U+2019 and ligatures stay."""
    return F.translate(_col(c), FRENCH_QUOTES, FRENCH_QUOTE_REPLACEMENT)


def language_normalize(text: Column | str, language: Column | str) -> Column:
    """The language-specific step of cleaning, for already collapsed text.

    Language matching is exact: 'FR' or NULL get no language step.
    """
    t, lang = _col(text), _col(language)
    return (
        F.when(lang == F.lit("ar"), normalize_arabic(t))
        .when(lang == F.lit("fr"), normalize_french(t))
        .otherwise(t)
    )


def clean_text(text: Column | str, language: Column | str) -> Column:
    """Per-language cleaning: NULL or '' gives NULL; whitespace first, then letters."""
    t = _col(text)
    return F.when(t.isNull() | (t == F.lit("")), F.lit(None).cast("string")).otherwise(
        language_normalize(collapse_whitespace(t), language)
    )


def safe_file_name(title: Column | str, max_chars: int = 80) -> Column:
    """Keep letters, digits, space, '-' and '_'; cut to ``max_chars``; add '.pdf'.

    An unset title is 'unknown'. Filtering happens before cutting.
    """
    kept = F.regexp_replace(F.coalesce(_col(title), F.lit("unknown")), "[^\\p{L}\\p{N} _-]", "")
    return F.concat(F.substring(kept, 1, max_chars), F.lit(".pdf"))


def storage_path(category: Column | str, file_name: Column | str,
                 root: str = DEFAULT_STORAGE_ROOT) -> Column:
    """``<root>/<category>/<file name>``."""
    return F.concat(F.lit(root.rstrip("/") + "/"), _col(category), F.lit("/"), _col(file_name))


def sha256_hex(c: Column | str) -> Column:
    """Lowercase hex SHA-256 of bytes or of a string's UTF-8 bytes."""
    return F.sha2(_col(c), 256)


def size_kb(n_bytes: Column | str) -> Column:
    """Bytes / 1024 to two places, ties to even (128 bytes give 0.12)."""
    return F.bround(_col(n_bytes).cast("double") / F.lit(1024.0), 2)


def parse_number(c: Column | str) -> Column:
    """A decimal number written as text, as double; NULL when it does not parse."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike("^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"), t.try_cast("double")
    )


def chunk_id(doc_id: Column | str, index: Column | str) -> Column:
    """Stable chunk id: hex SHA-256 of '<doc id>_<index>'."""
    return F.sha2(F.concat(_col(doc_id).cast("string"), F.lit("_"), _col(index).cast("string")), 256)


def url_host(url: Column | str) -> Column:
    """Authority of a URL (text between '//' and the next '/'), lower-cased."""
    return F.lower(F.regexp_extract(_col(url), "//([^/]*)", 1))


def week_start(ts: Column | str) -> Column:
    """Monday 00:00 on or before a naive timestamp."""
    return F.date_trunc("week", _col(ts)).cast("timestamp_ntz")
