"""Token ids of whole texts from the tokenizers library, which is asked once for each repeated stretch.

The ids are those the library gives for the whole text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from cargolake.llm.remembered import Remembered, stretches


def load(path: str) -> Tokenizer:
    """A tokenizer file; the strings of special tokens in a text are ordinary text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class ByteLevelIds:
    """Ids of a byte-level tokenizer whose pre-tokens carry the one space before them."""

    def __init__(self, path: str):
        tokenizer = load(path)
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._known = Remembered(
            lambda s: np.array(tokenizer.encode(s, add_special_tokens=False).ids, self.dtype).tobytes()
        )

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian integers of ``dtype``."""
        return b"".join(map(self._known.__getitem__, stretches(text)))


class WordIds:
    """Ids of a tokenizer that drops white space, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        tokenizer = load(path)
        self._known = Remembered(
            lambda s: np.array(tokenizer.encode(s, add_special_tokens=False).ids, "<u4").tobytes()
        )

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self._known.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def byte_level_ids(path: str) -> ByteLevelIds:
    """The encoder of a file, shared by the tasks of a Python worker."""
    return ByteLevelIds(path)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The encoder of a file, shared by the tasks of a Python worker."""
    return WordIds(path)
