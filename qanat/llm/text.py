"""Word splitting on UTF-8 bytes, shared by the text operators.

All splitters work on bytes, because ``bytes.translate`` and ``bytes.split``
run at memory speed and treat every multi-byte character as word content.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))

#: Lower-cases A-Z and leaves every other byte.
LOWER = bytes.maketrans(_UPPER, _UPPER.lower())
#: Lower-cases A-Z and turns every byte that is no word content into a space.
WORDS_ONLY = bytes(b if b in _WORD_BYTES else 0x20 for b in LOWER)

#: The same words in a text that is not lower-cased, to find their places.
WORD_PLACES = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters; none for null."""
    return text.encode().translate(WORDS_ONLY).split() if text else []


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space; none for null."""
    return text.encode().translate(LOWER).split() if text else []


#: Bytes of text that are held as Python objects at once. These take several times the size of an Arrow batch,
#: which can hold thousands of long texts.
AT_ONCE = 1 << 20


def _bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of parts that have ``AT_ONCE`` bytes at most, or a single row."""
    size = np.cumsum(np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
    at = 0
    while at < len(size):
        upto = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + AT_ONCE, "right")))
        yield at, upto - at
        at = upto


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a bounded amount of text in ``column``."""
    for at, n in _bounds(batch[column]):
        yield batch.slice(at, n)


def in_parts(apply: Callable[..., pa.Array], texts: pa.Array, *others: pa.Array) -> pa.Array:
    """The result of ``apply`` on the columns, computed for a bounded amount of text at a time."""
    done = [apply(*(c.slice(at, n) for c in (texts, *others))) for at, n in _bounds(texts)]
    return pa.concat_arrays(done) if done else apply(texts, *others)
