"""Plain-Python versions of the tokenizers and ordered scans, for brute-force checks."""

from __future__ import annotations

import re
from collections import Counter

NONWORD = re.compile(r"[^a-zA-Z0-9_]+")


def java_split(text: str, pattern: re.Pattern) -> list[str]:
    """Java's String.split(regex): trailing empty pieces dropped."""
    if text == "":
        return [""]
    parts = pattern.split(text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def message_words(value: bytes | None, tokenizer: str = "nonword") -> list[str]:
    if value is None:
        return []
    text = bytes(value).decode("utf-8", errors="replace").lower()
    if tokenizer == "nonword":
        return java_split(text, NONWORD)
    return java_split(text, re.compile(" "))


def word_totals(values, tokenizer: str = "nonword") -> Counter:
    counts = Counter()
    for v in values:
        counts.update(message_words(v, tokenizer))
    return counts


def sessions(times: list[int], max_gap: int) -> list[tuple[int, int, int]]:
    """(start, end, readings) runs of sorted epoch seconds with gaps <= max_gap."""
    out = []
    for t in sorted(times):
        if out and t - out[-1][1] <= max_gap:
            s, _, n = out[-1]
            out[-1] = (s, t, n + 1)
        else:
            out.append((t, t, 1))
    return out
