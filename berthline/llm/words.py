"""Words of a text, as runs of letters and digits in lower case."""

from __future__ import annotations

#: Lower-cases A-Z; ASCII characters that are no letter or digit become spaces.
#: Every byte stays in its place, so offsets hold for the original text.
FOLD = bytes(ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text; everything beyond ASCII belongs to words."""
    return text.translate(FOLD).split()
