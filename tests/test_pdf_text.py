"""The plain PDF reader on made-up files."""

from __future__ import annotations

import zlib

import pytest

from qanat.sources.pdf_text import extract_pdf_text, simple_pdf_pages

FONT = (b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding "
        b"<< /BaseEncoding /WinAnsiEncoding /Differences [1 /fi /e] >> >>")


def pdf(*contents: bytes, font: bytes = FONT) -> bytes:
    """A file whose first page comes last."""
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>", 3: font}
    kids = []
    for k, content in enumerate(reversed(contents)):
        packed = zlib.compress(content)
        kids.insert(0, b"%d 0 R" % (4 + 2 * k))
        objects[4 + 2 * k] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (5 + 2 * k)
        objects[5 + 2 * k] = b"<< /Length %d /Filter /FlateDecode >>\nstream\n%b\nendstream" % (len(packed), packed)
    objects[2] = b"<< /Type /Pages /Resources << /Font << /F1 3 0 R >> >> /Kids [%b] >>" % b" ".join(kids)
    body = b"".join(b"%d 0 obj\n%b\nendobj\n" % x for x in sorted(objects.items()))
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def test_lines_pages_and_characters():
    first = b"BT /F1 10 Tf 14 TL 50 800 Td\n(l\x92article) Tj T*\n(\\001n \\(d\xe9\\) \x02t) Tj T*\n[(de) -250 (l) 20 (a)] TJ (loi) ' ET"
    assert simple_pdf_pages(pdf(first, b"", b"BT /F1 10 Tf (Fin) Tj ET")) == [
        "l\u2019article\n\ufb01n (d\u00e9) et\nde la\nloi\n", "", "Fin\n"]


def test_streams_that_end_in_a_carriage_return():
    words = ["z" * n + chr(c) for n in range(9) for c in range(97, 123)]
    word, page = next((w, p) for w in words if zlib.compress(p := b"BT /F1 9 Tf (%b) Tj ET" % w.encode()).endswith(b"\r"))
    assert simple_pdf_pages(pdf(page)) == [word + "\n"]


def test_unknown_characters_fail_the_file_only(spark):
    page = b"BT /F1 10 Tf (ab) Tj ET"
    embedded = b"<< /Type /Font /Subtype /TrueType /FontDescriptor 9 0 R >>"
    with pytest.raises(ValueError, match="97"):
        simple_pdf_pages(pdf(page, font=embedded))
    rows = [(1, pdf(page, page)), (2, pdf(page, font=embedded)), (3, None)]
    got = {r.id: r for r in extract_pdf_text(spark.createDataFrame(rows, "id long, body binary")).collect()}
    assert (got[1].raw_text, got[1].num_pages, got[1].error) == ("ab\nab", 2, None)
    assert all(got[i].raw_text is None and got[i].error for i in (2, 3))
