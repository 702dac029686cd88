"""Text layer of PDF bytes, decoded in Arrow batches with a pluggable decoder.

A decoder maps ``bytes -> list of page texts`` and raises on a file it
cannot read. ``default_decoder`` uses PyMuPDF when it is installed and
otherwise a small reader for plain files: uncompressed objects, plain or
Flate-compressed content, and single-byte fonts. What it cannot read for
sure is an error, not a guess. Failures never stop the job: the document
gets NULL text and the error message.
"""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_OBJECT = re.compile(rb"(?<!\d)(\d+)\s+\d+\s+obj\b(.*?)\bendobj", re.S)
_STREAM = re.compile(rb"(.*?>>)\s*stream\r?\n(.*)", re.S)
#: String, hex string, name, number or operator; the data of inline images is skipped.
_TOKEN = re.compile(rb"\(((?:\\.|[^\\()]|\((?:\\.|[^\\()])*\))*)\)|<([0-9A-Fa-f\s]*)>|/([^\s/<>\[\]()]+)|([-+]?[\d.]+)"
                    rb"|\bID\s.*?\sEI\b|([A-Za-z'\"][A-Za-z0-9*]*)", re.S)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(\r?\n|.))", re.S)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r\n": b""}
_LIGATURES = {b"ff": "\ufb00", b"fi": "\ufb01", b"fl": "\ufb02", b"ffi": "\ufb03", b"ffl": "\ufb04"}
#: Operators after which text stands elsewhere.
_MOVES = frozenset((b"T*", b"Td", b"TD", b"Tm", b"ET", b"'", b'"'))
_UNREAD = {rb"/Encrypt\b": "document is encrypted", rb"/ObjStm\b": "document has compressed objects",
           rb"/Subtype\s*/Form\b": "document has form objects"}


def _value(objects: dict[int, bytes], source: bytes, key: bytes) -> bytes:
    """What follows a key, or the object that it refers to; empty without the key."""
    m = re.search(rb"/" + re.escape(key) + rb"(?![\w.+-])\s*(?:(\d+)\s+\d+\s+R\b)?", source)
    return b"" if m is None else objects[int(m[1])] if m[1] else source[m.end():]


def _listed(objects: dict[int, bytes], source: bytes, key: bytes) -> list[bytes]:
    """The objects of a key that holds one reference or an array of them."""
    value = _value(objects, source, key)
    if not value.lstrip().startswith(b"["):
        return [value] if value else []
    return [objects[int(n)] for n in re.findall(rb"(\d+)\s+\d+\s+R\b", value[:value.index(b"]")])]


def _content(objects: dict[int, bytes], stream: bytes) -> bytes:
    head, body = _STREAM.match(stream).groups()
    body = body[:int(re.match(rb"\s*(\d+)", _value(objects, head, b"Length"))[1])]
    for name in re.findall(rb"/(\w+Decode)\b", head):
        if name != b"FlateDecode":
            raise ValueError(f"page content needs {name.decode()}")
        body = zlib.decompress(body)  # a damaged stream fails the file, whose text would have a gap
    return body


def _characters(objects: dict[int, bytes], font: bytes) -> dict[int, str]:
    """The characters of a font's codes, as far as its encoding tells them."""
    encoding = _value(objects, font, b"Encoding")
    standard = b"/Type1" in font and b"/FontDescriptor" not in font
    codec = "cp1252" if b"/WinAnsiEncoding" in encoding else "ascii" if standard else None
    known = {n: c for n in (9, 10, 13, *range(32, 256)) if codec and (c := bytes([n]).decode(codec, "ignore"))}
    changed = re.search(rb"/Differences\s*\[(.*?)\]", encoding, re.S)
    code = 0
    for number, name in re.findall(rb"(\d+)|/([^\s/]+)", changed[1] if changed else b""):
        if number:
            code = int(number)
            continue
        known.pop(code, None)
        if len(name) == 1 or name in _LIGATURES:
            known[code] = _LIGATURES.get(name) or name.decode()
        code += 1
    return known


def _page(objects: dict[int, bytes], resources: bytes, content: bytes) -> str:
    """The text that a page shows; each change of place ends a line."""
    text, operands, characters = "", [], {}
    for token in _TOKEN.finditer(content):
        op = token[5]
        if op is None:
            operands.append(token)
            continue
        if op in _MOVES:
            text += "\n"
        if op == b"Tf":
            characters = _characters(objects, _value(objects, _value(objects, resources, b"Font"), operands[-2][3]))
        elif op in (b"Tj", b"TJ", b"'", b'"'):
            for string, codes, _, number, _ in (x.groups() for x in operands):
                if string is not None:
                    codes = _ESCAPE.sub(lambda m: bytes([int(m[1], 8) & 0xFF]) if m[1] else _ESCAPES.get(m[2], m[2]), string)
                elif codes is not None:
                    codes = bytes.fromhex(codes.decode())
                elif op == b"TJ" and float(number) < -200:  # a gap as wide as a space
                    text += " "
                text += "".join(characters[c] for c in codes or b"")
        operands = []
    return "".join(f"{line}\n" for line in text.split("\n") if line)


def _pages(objects: dict[int, bytes], node: bytes, resources: bytes = b"") -> list[str]:
    """Page texts under a node of the page tree, in reading order."""
    resources = _value(objects, node, b"Resources") or resources
    if b"/Kids" in node:
        return [text for kid in _listed(objects, node, b"Kids") for text in _pages(objects, kid, resources)]
    return [_page(objects, resources, b"\n".join(_content(objects, s) for s in _listed(objects, node, b"Contents")))]


def simple_pdf_pages(data: bytes) -> list[str]:
    """Page texts of a plain PDF in page order, each line ended by a line break."""
    if not data.startswith(b"%PDF-"):
        raise ValueError("not a PDF file")
    for mark, what in _UNREAD.items():
        if re.search(mark, data):
            raise ValueError(what)
    root = re.findall(rb"/Root\s+(\d+)", data)
    if not root:
        raise ValueError("no page tree found")
    objects = {int(n): body for n, body in _OBJECT.findall(data)}
    try:
        pages = _pages(objects, _value(objects, objects[int(root[-1])], b"Pages"))
    except KeyError as exc:
        raise ValueError(f"no object or character has the number {exc}") from exc
    if not any(pages):
        raise ValueError(f"no text layer found ({len(pages)} page objects)")
    return pages


def default_decoder(data: bytes) -> list[str]:
    try:
        import fitz
    except ImportError:
        return simple_pdf_pages(data)
    with fitz.open(stream=data, filetype="pdf") as doc:
        return [page.get_text() for page in doc]


PDF_TEXT = [
    T.StructField("raw_text", T.StringType()),
    T.StructField("num_pages", T.IntegerType()),
    T.StructField("error", T.StringType()),
]


def extract_pdf_text(bodies: DataFrame, key: str = "id", body: str = "body", decoder=default_decoder) -> DataFrame:
    """(key, raw_text, num_pages, error): pages joined in order with no separator, ends stripped.

    Blank text is NULL. A file that fails to decode keeps NULL text and its
    error, and is never passed on as document text.
    """
    src = bodies.select(key, body)
    key_field = next(f for f in src.schema.fields if f.name == key)
    schema = T.StructType([key_field] + PDF_TEXT)

    def run(batches):
        for b in batches:
            texts, pages, errors = [], [], []
            for data in b.column(body).to_pylist():
                try:
                    got = decoder(bytes(data or b""))
                    text = "".join(got).strip()
                    texts.append(text or None)
                    pages.append(len(got))
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    pages.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays(
                [b.column(key), pa.array(texts, pa.string()), pa.array(pages, pa.int32()),
                 pa.array(errors, pa.string())], names=[f.name for f in schema.fields])

    return src.mapInArrow(run, schema)
