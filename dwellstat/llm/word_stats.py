"""Counts over the words and lines of one text, as document-quality rules use them.

Words are runs of anything but ASCII white space. Empty and missing texts count as nothing.
"""

from __future__ import annotations

from collections import Counter

SPACES = " \t\n\x0b\x0c\r"
MARKS = "#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, marks, repeated lines and words in repeated windows."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, MARKS)),
            repeated_lines(data), repeated_words(words))
