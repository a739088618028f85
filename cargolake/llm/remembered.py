"""Texts cut where no pre-token can cross, and a memory for the stretches that repeat.

Byte-pair encoders split a text into pre-tokens and encode each alone. Words repeat
far more often than they are new, so a stretch's result is computed once. The memory
lives as long as the Python worker, which runs many tasks one after another.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

_LONGEST_KEPT = 40
_MOST_KEPT = 1_000_000

# The start of a run of white space: no pre-token crosses from a visible character into one.
_CUT = re.compile(r"(?<=\S)(?= )")
_UNSAFE = re.compile(r"\s ")


class Remembered(dict):
    """stretch -> what ``compute`` makes of it; short stretches are kept, up to a limit."""

    def __init__(self, compute: Callable[[str], Any]):
        self.compute = compute

    def __missing__(self, stretch: str) -> Any:
        result = self.compute(stretch)
        if len(stretch) <= _LONGEST_KEPT and len(self) < _MOST_KEPT:
            self[stretch] = result
        return result


def stretches(text: str) -> list[str]:
    """``text`` cut before each run of white space that begins with a space."""
    if _UNSAFE.search(text):
        return [s for s in _CUT.split(text) if s]
    first, *rest = text.split(" ")
    return [*([first] if first else []), *[" " + s for s in rest]]
