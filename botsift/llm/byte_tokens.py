"""Fast splitting of text for byte-level vocabularies, and what each split part becomes.

A pattern cuts text into pre-tokens that are encoded apart.  A cut always falls
before a space followed by a non-space, so text between such spaces can be looked
up whole in a cache, and only new parts meet the pattern.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from typing import Any

import regex

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries of the caches of pre-tokens, and of words with a space before them.
PART_ENTRIES, SPACED_ENTRIES = 600_000, 250_000
_AWKWARD = re.compile(r" (?:\s|$)")
_CUTS = regex.compile(r" (?=\S)")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A file of the folder of public vocabularies (default: the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class CachedEncoder:
    """Encodes text by encoding its distinct parts once.

    ``encode_part`` gives the value of one pre-token (UTF-8 bytes) and ``combine``
    that of a list of values.  Both caches start anew when full, which bounds
    memory and changes no result.
    """

    def __init__(self, encode_part: Callable[[bytes], Any], combine: Callable[[list], Any] = b"".join,
                 part_entries: int = PART_ENTRIES, spaced_entries: int = SPACED_ENTRIES):
        self.encode_part, self.combine = encode_part, combine
        self.part_entries, self.spaced_entries = part_entries, spaced_entries
        self.spaced: dict[str, Any] = {}
        self.parts: dict[str, Any] = {}
        self.split = regex.compile(PATTERN).findall

    def _pieces(self, text: str) -> Any:
        found = []
        for part in self.split(text):
            value = self.parts.get(part)
            if value is None:
                if len(self.parts) >= self.part_entries:
                    self.parts.clear()
                value = self.parts[part] = self.encode_part(part.encode())
            found.append(value)
        return self.combine(found)

    def _missing(self, rest: list[str]) -> list:
        if len(self.spaced) >= self.spaced_entries:
            self.spaced.clear()
        found, get = [], self.spaced.get
        for unit in rest:
            value = get(unit)
            if value is None:
                value = self._pieces(" " + unit)
                if len(unit) < 40 and "\n" not in unit:
                    self.spaced[unit] = value
            found.append(value)
        return found

    def encode(self, text: str) -> Any:
        units = text.split(" ") if _AWKWARD.search(text) is None else _CUTS.split(text)
        return self.combine([self._pieces(units[0]), *self._missing(units[1:])])
