"""Turn texts into arrays of word numbers, so that each distinct word is looked at once."""

from __future__ import annotations

import re

import numpy as np


class Coded:
    """Words of several texts: ``codes`` are numbers into ``distinct``, text after text.

    Text ``i`` has ``lengths[i]`` words from ``starts[i]`` on.
    """

    def __init__(self, texts: list[str], pattern: re.Pattern):
        numbers: dict[str, int] = {}
        parts = []
        for text in texts:
            words = pattern.findall(text.lower())
            parts.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int32))
        self.distinct = list(numbers)
        self.codes = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        self.lengths = np.array([len(p) for p in parts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
