"""What the entries of tokenizer files stand for, and where their tokens must end.

A seam is a space that follows a character other than white space. If no entry
holds one inside, no token can cross a seam, and since merges only ever make
entries, the text on each side is encoded as if it stood alone.
"""

from __future__ import annotations

import re

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

SEAM = re.compile(r"(?<=\S) ")
# a space with what follows up to the next seam
PIECE = re.compile(r" \s*(?:\S+|[^\S ]\s*)*")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level files write for each byte: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_level_entries(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level file."""
    letters, vocabulary = _byte_letters(), tokenizer.get_vocab()
    entries = [b""] * (max(vocabulary.values()) + 1)
    for entry, i in vocabulary.items():
        entries[i] = bytes(map(letters.__getitem__, entry)) if all(c in letters for c in entry) else entry.encode()
    return entries


def piece_entries(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a sentencepiece file."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def ends_at_seams(entries: list[bytes]) -> bool:
    """Whether no entry holds a seam inside."""
    return not any(SEAM.search(e.decode(errors="replace")) for e in entries)
