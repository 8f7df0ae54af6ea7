"""Words of a text as bytes: ASCII letters lower-cased, split at ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of a text that are split at a time; a longer text is taken in parts, so memory stays bounded.
PART = 1 << 22
SPACES = b" \t\n\x0b\x0c\r"


def word_parts(text: str) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, as one list or, for a very long text, several."""
    data = text.encode("utf-8", "surrogatepass").lower()  # bytes.lower() changes A-Z alone
    start = 0
    while len(data) - start > PART:
        end = start + PART
        while end < len(data) and data[end] not in SPACES:
            end += 1
        yield data[start:end].split()
        start = end
    yield data[start:].split()
