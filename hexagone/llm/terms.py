"""Terms of whole texts as runs of chosen bytes, with A-Z read as a-z."""

from __future__ import annotations

from collections.abc import Iterator

CHUNK_BYTES = 1 << 20
"""Bytes split at once; more only where a single term is longer."""


def term_bytes(letters_only: bool) -> bytes:
    """A translation table that keeps term bytes, in lower case, and turns all others into spaces.

    Terms hold ASCII letters and everything outside ASCII; digits too, unless ``letters_only``.
    """
    def kept(byte: int) -> bool:
        return byte >= 128 or chr(byte).isalpha() or (chr(byte).isdigit() and not letters_only)

    return bytes(ord(chr(b).lower()) if b < 128 and kept(b) else b if kept(b) else 32 for b in range(256))


def split_terms(text: str, table: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists that cover about a megabyte each."""
    raw = text.encode().translate(table)
    at = 0
    while at < len(raw):
        upto = raw.find(b" ", at + CHUNK_BYTES)
        upto = len(raw) if upto < 0 else upto
        yield raw[at:upto].split()
        at = upto
