"""Plain text helpers shared by the corpus operators."""

from __future__ import annotations

import zlib


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of ``text``, split at ASCII white space, with A-Z in lower case (NULL: none)."""
    return (text or "").encode("utf-8", "replace").lower().split()


def fold(doc_id: int | None, folds: int) -> int:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return zlib.crc32(str(doc_id).encode()) % folds
