"""Search terms of whole texts: runs of letters and digits, with A-Z as a-z.

Every character beyond ASCII belongs to a term. Terms are UTF-8 bytes.
"""

from __future__ import annotations


def _folded(byte: int) -> int:
    if byte < 128 and not chr(byte).isalnum():
        return ord(" ")
    return ord(chr(byte).lower()) if byte < 128 else byte


_FOLDED = bytes(_folded(byte) for byte in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in order, repeats included; null has none."""
    return text.translate(_FOLDED).split() if text else []
