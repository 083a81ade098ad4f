"""Whole-text statistics of a document: counts, and the ratios that the quality models read."""

from __future__ import annotations

import math

import numpy as np

#: Characters counted as symbols.
SYMBOLS = b"#*$%&|<>"
_SPACES = np.array([32, 9, 10, 11, 12, 13])
_SYMBOLS = np.frombuffer(SYMBOLS, np.uint8)
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: The ratios in the order of ``features``; the sign tells how quality may change when it grows.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbol_share": -1, "upper_share": -1, "digit_share": 0,
    "exclamation_share": -1, "pipe_share": -1, "punctuation_share": 0, "duplicate_line_share": -1,
    "repeated_word_share": -1, "distinct_word_share": 0, "words_per_line": 0, "wide_character_share": 0,
}


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words covered by windows of ``size`` words that occur at least twice in the text."""
    n = len(words)
    if n <= size:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    key = codes[: n - size + 1].copy()
    for i in range(1, size):
        key = key * _MIX + codes[i : n - size + 1 + i]
    _, first, counts = np.unique(key, return_inverse=True, return_counts=True)
    twice = counts[first] > 1
    if not twice.any():
        return 0
    edges = np.zeros(n + 1, np.int64)
    edges[: len(twice)] += twice
    edges[size : size + len(twice)] -= twice
    return int((np.cumsum(edges[:n]) > 0).sum())


def describe(text: str | None) -> tuple[dict[str, int], list[float]]:
    """Counts and ``FEATURES`` of a whole text; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars = int(len(raw) - seen[128:192].sum() - seen[_SPACES].sum())
    lines = [x for x in raw.split(b"\n") if x.strip()]
    n = len(words)
    counts = {"n_words": n, "word_chars": chars, "n_symbols": int(seen[_SYMBOLS].sum()),
              "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated_words(words)}
    per_char, per_word = 1 / max(chars, 1), 1 / max(n, 1)
    features = [
        math.log1p(n), chars * per_word, counts["n_symbols"] * per_char, int(seen[65:91].sum()) * per_char,
        int(seen[48:58].sum()) * per_char, int(seen[33]) * per_char, int(seen[124]) * per_char,
        int(seen[44] + seen[46] + seen[58] + seen[59] + seen[63]) * per_char,
        counts["n_dup_lines"] / max(len(lines), 1), counts["n_repeat_words"] * per_word,
        len(set(words)) * per_word, n / max(len(lines), 1), int(seen[192:].sum()) * per_char]
    return counts, features
