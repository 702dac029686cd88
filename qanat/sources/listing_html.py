"""Document links from raw listing-page HTML.

HTML is parsed with Python's tolerant standard-library parser inside an
Arrow-batched ``mapInArrow`` stage, the one place where this needs Python:
Spark has no HTML tree parser, and its ``xpath`` functions fail on broken
markup. One pass yields, per anchor whose ``href`` contains the link marker,
its position, raw ``href``, first text node (the title) and the absolute URL,
carrying the page's own columns along so no join back to the pages is needed.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from qanat.functions.text import DOCUMENT_LINK_MARKER

# RFC 3986 appendix B: scheme, authority, path, query and fragment of a reference.
_URI_PARTS = re.compile(r"^(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$", re.S)


def _remove_dot_segments(path: str) -> str:
    """RFC 3986 section 5.2.4."""
    out: list[str] = []
    i = path
    while i:
        if i.startswith("../"):
            i = i[3:]
        elif i.startswith("./"):
            i = i[2:]
        elif i.startswith("/./"):
            i = i[2:]
        elif i == "/.":
            i = "/"
        elif i.startswith("/../"):
            i = i[3:]
            if out:
                out.pop()
        elif i == "/..":
            i = "/"
            if out:
                out.pop()
        elif i in (".", ".."):
            i = ""
        else:
            start = 1 if i.startswith("/") else 0
            cut = i.find("/", start)
            seg = i if cut < 0 else i[:cut]
            out.append(seg)
            i = "" if cut < 0 else i[cut:]
    return "".join(out)


def resolve_reference(base: str, ref: str) -> str:
    """Resolve ``ref`` against ``base`` exactly as RFC 3986 section 5.2 says.

    Unlike ``urllib.parse.urljoin`` it never strips spaces or control
    characters, never keeps the base fragment for an empty reference, and
    leaves case and percent-encoding alone.
    """
    bs, ba, bp, bq, _ = _URI_PARTS.match(base).groups()
    rs, ra, rp, rq, rf = _URI_PARTS.match(ref).groups()
    if rs is not None:
        ts, ta, tp, tq = rs, ra, _remove_dot_segments(rp), rq
    else:
        if ra is not None:
            ta, tp, tq = ra, _remove_dot_segments(rp), rq
        else:
            if rp == "":
                tp = bp
                tq = rq if rq is not None else bq
            else:
                if rp.startswith("/"):
                    tp = _remove_dot_segments(rp)
                else:
                    if ba is not None and bp == "":
                        merged = "/" + rp
                    else:
                        cut = bp.rfind("/")
                        merged = (bp[:cut + 1] if cut >= 0 else "") + rp
                    tp = _remove_dot_segments(merged)
                tq = rq
            ta = ba
        ts = bs
    out = ""
    if ts is not None:
        out += ts + ":"
    if ta is not None:
        out += "//" + ta
    out += tp
    if tq is not None:
        out += "?" + tq
    if rf is not None:
        out += "#" + rf
    return out


class _AnchorScanner(HTMLParser):
    """Collects (href, first text node) of every anchor, and the first base href.

    Script and style content is raw text to the parser and comments are
    reported separately, so neither can yield an anchor. An anchor left open
    is closed by the next ``<a>``, as browsers do.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors: list[tuple[str | None, str]] = []
        self.base_href: str | None = None
        self._href: str | None = None
        self._in_anchor = False
        self._parts: list[str] = []
        self._text_done = False

    def _close_text(self):
        if self._in_anchor and self._parts:
            self._text_done = True

    def _finish(self):
        if self._in_anchor:
            self.anchors.append((self._href, "".join(self._parts)))
        self._in_anchor = False
        self._href = None
        self._parts = []
        self._text_done = False

    def handle_starttag(self, tag, attrs):
        self._close_text()
        if tag == "a":
            self._finish()
            self._in_anchor = True
            self._href = next((v for k, v in attrs if k == "href"), None)
        elif tag == "base" and self.base_href is None:
            self.base_href = next((v for k, v in attrs if k == "href" and v is not None), None)

    def handle_startendtag(self, tag, attrs):
        # A self-closing slash means nothing on HTML elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close_text()
        if tag == "a":
            self._finish()

    def handle_data(self, data):
        if self._in_anchor and not self._text_done:
            self._parts.append(data)

    def handle_comment(self, data):
        self._close_text()

    def handle_decl(self, decl):
        self._close_text()

    def handle_pi(self, data):
        self._close_text()

    def close(self):
        super().close()
        self._finish()


def scan_page(url: str | None, html: str, marker: str = DOCUMENT_LINK_MARKER):
    """Document anchors of one page: ``[(link_pos, href, title, pdf_url)]``.

    The title is the anchor's first text node stripped of whitespace; the URL
    is the href cut before its first '#', resolved against the first base
    element (itself resolved against the page) or else the page URL.
    """
    scanner = _AnchorScanner()
    scanner.feed(html)
    scanner.close()
    base = url or ""
    if scanner.base_href is not None:
        base = resolve_reference(base, scanner.base_href) if base else scanner.base_href
    out = []
    pos = 0
    for href, text in scanner.anchors:
        if href is None or marker not in href:
            continue
        ref = href.split("#", 1)[0]
        out.append((pos, href, text.strip(), resolve_reference(base, ref)))
        pos += 1
    return out


LINK_FIELDS = [
    T.StructField("link_pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("pdf_url", T.StringType()),
]


def extract_page_links(pages: DataFrame, keep: list[str] | None = None,
                       marker: str = DOCUMENT_LINK_MARKER) -> DataFrame:
    """One row per document anchor of each page, with the page columns in ``keep``.

    ``pages`` needs ``url`` and ``html``; filter it to usable pages first so the
    scan reads only those. Output columns: ``keep`` + link_pos, href, title, pdf_url.
    """
    keep = list(keep or ["page_id"])
    source = pages.select(*dict.fromkeys(keep + ["url", "html"]))
    keep_fields = [f for f in source.schema.fields if f.name in keep]
    out_schema = T.StructType(keep_fields + LINK_FIELDS)
    arrow_schema = pa.schema([
        pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields
    ])

    def scan_batches(batches):
        for batch in batches:
            urls = batch.column("url").to_pylist()
            htmls = batch.column("html").to_pylist()
            take: list[int] = []
            cols: list[list] = [[], [], [], []]
            for i, (u, h) in enumerate(zip(urls, htmls)):
                if h is None:
                    continue
                for link in scan_page(u, h, marker):
                    take.append(i)
                    for c, v in zip(cols, link):
                        c.append(v)
            idx = pa.array(take, pa.int64())
            arrays = [batch.column(f.name).take(idx) for f in keep_fields]
            arrays += [pa.array(cols[0], pa.int32()), pa.array(cols[1], pa.string()),
                       pa.array(cols[2], pa.string()), pa.array(cols[3], pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return source.mapInArrow(scan_batches, out_schema)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
        T.TimestampNTZType: pa.timestamp("us"), T.BooleanType: pa.bool_(),
        T.DoubleType: pa.float64(), T.DateType: pa.date32(),
    }
    for k, v in mapping.items():
        if isinstance(dt, k):
            return v
    raise TypeError(f"unsupported pass-through type {dt}")
