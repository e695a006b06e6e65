"""Words of texts in UTF-8, cut by the bytes that separate them."""

from __future__ import annotations

from collections.abc import Iterator

# Letters, digits and all bytes of characters beyond ASCII stay, A-Z become a-z, the rest blanks.
TABLE = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32
              for b in range(128)) + bytes(range(128, 256))
BLOCK = 1 << 20  # bytes of a text cut at once


def word_blocks(text: bytes | None, size: int = BLOCK) -> Iterator[list[bytes]]:
    """The words of a text in lower case, in lists made from about ``size`` bytes each."""
    clean = (text or b"").translate(TABLE)
    start = 0
    while start < len(clean):
        end = clean.find(b" ", start + size)
        end = end if end >= 0 else len(clean)
        yield clean[start:end].split()
        start = end
