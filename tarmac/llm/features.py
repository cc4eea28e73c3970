"""Hashed text features computed with numpy inside tasks."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np

WORD = re.compile(r"\w+")
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


class WordHashes(dict):
    """32-bit hashes of words, remembered up to ``limit`` words at a time."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = crc32(word.encode("utf-8", "replace")) * 0x9E3779B1 & 0xFFFFFFFF
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint32, len(words))


def gram_buckets(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words, word pairs and pairs one word apart, and how often each occurs."""
    m = _MULTIPLIERS
    parts = [hashes, hashes[:-1] * m[0] + hashes[1:] * m[1], hashes[:-2] * m[2] + hashes[2:] * m[3]]
    return np.unique(np.concatenate(parts) >> np.uint32(32 - bits), return_counts=True)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))
