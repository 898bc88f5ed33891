"""Cutting texts into short lists of words, whatever their length."""

from __future__ import annotations

from collections.abc import Iterator

BLOCK_BYTES = 1 << 21   # text that is held as separate words at a time
BREAK = b"\xff"         # stands between pieces of text; no UTF-8 text holds this byte


def translation(spaces: bytes, breaks: bytes = b"", lower: bool = False) -> bytes:
    """A ``bytes.translate`` table: ``spaces`` become blanks, ``breaks`` become ``BREAK``."""
    table = bytearray(range(256))
    for source, target in ((spaces, b" "), (breaks, BREAK)):
        for byte in source:
            table[byte] = target[0]
    if lower:
        table[65:91] = table[97:123]
    return bytes(table)


def word_blocks(text: bytes, overlap: int = 0, block: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of ``text`` (blanks between them), about ``block`` bytes at a time.

    Every ``BREAK`` is a word of its own.  A block starts with the last
    ``overlap`` words of the one before it, so each run of ``overlap + 1`` words
    lies in exactly one block.
    """
    start, last = 0, []
    while start < len(text):
        end = text.find(b" ", start + block)
        end = len(text) if end < 0 else end
        words = last + text[start:end].replace(BREAK, b" \xff ").split()
        yield words
        last = words[len(words) - overlap:] if overlap and len(words) > overlap else words if overlap else []
        start = end
