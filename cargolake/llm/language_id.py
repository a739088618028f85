"""Language identification by prediction by partial matching (PPM).

Per language, a tree of byte contexts of up to ``order`` bytes counts which
byte followed each context. A byte's code length is that of the longest context
that has seen it; every longer context that has not adds its escape
probability (distinct followers / (occurrences + distinct followers)). A text
belongs to the language whose frozen counts encode it in the fewest bits.

Contexts reach back to the start of a word. So a word's code length does not
depend on its neighbours, and the exact code length of a text is the sum over
its words, of which the frequent ones are remembered.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolake.llm.staging import bound_batches

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_MOST_KEPT = 400_000


def words(text: str) -> list[bytes]:
    """Lower-case words in UTF-8, each with a space before and after it."""
    return [b" %b " % w for w in text.lower().encode().split()]


def context_counts(found: Counter[bytes], order: int) -> Counter[bytes]:
    """How often each context with its next byte occurs in the given words."""
    counts: Counter[bytes] = Counter()
    for word, n in found.items():
        for i in range(1, len(word)):
            for k in range(min(i, order) + 1):
                counts[word[i - k : i + 1]] += n
    return counts


@dataclass
class ContextTree:
    """Code lengths in bits of one language: of a byte after a context, and of a context's escape."""

    bits: dict[bytes, float]
    escapes: dict[bytes, float]

    @classmethod
    def of(cls, counts: dict[bytes, int]) -> ContextTree:
        total: defaultdict[bytes, int] = defaultdict(int)
        followers: defaultdict[bytes, int] = defaultdict(int)
        for gram, n in counts.items():
            total[gram[:-1]] += n
            followers[gram[:-1]] += 1
        size = {c: total[c] + followers[c] for c in total}
        return cls(
            {g: log2(size[g[:-1]] / n) for g, n in counts.items()},
            {c: log2(size[c] / followers[c]) for c in total},
        )

    def cost(self, gram: bytes) -> float:
        """Bits of the last byte of ``gram`` after the bytes before it."""
        bits = 0.0
        for i in range(len(gram)):
            if (known := self.bits.get(gram[i:])) is not None:
                return bits + known
            bits += self.escapes.get(gram[i:-1], 0.0)
        return bits + 8.0  # a byte never seen in training: all 256 are alike


class _Costs(dict):
    """Bytes -> the row of ``table`` with their code length in each language, computed when missing."""

    def __init__(self, compute: Callable[[bytes], np.ndarray], languages: int):
        self.compute = compute
        self.table = np.zeros((1024, languages))

    def __missing__(self, key: bytes) -> int:
        costs, row = self.compute(key), len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = costs
        self[key] = row
        return row

    def total(self, keys: Iterable[bytes]) -> np.ndarray:
        """The summed code length of ``keys``."""
        rows = list(map(self.__getitem__, keys))
        return self.table[rows].sum(axis=0)

    def trim(self) -> None:
        """Start anew if too much is remembered."""
        if len(self) > _MOST_KEPT:
            self.clear()


class LanguageModel:
    """The context trees of all languages, in alphabetical order."""

    def __init__(self, counts: dict[str, dict[bytes, int]], order: int):
        self.languages = sorted(counts)
        self.order = order
        self.trees = [ContextTree.of(counts[name]) for name in self.languages]

    def scorer(self) -> Callable[[str | None], tuple[str, float]]:
        """A function from a text to its language and the probability of that language."""
        order, languages = self.order, len(self.languages)
        grams = _Costs(lambda gram: np.array([t.cost(gram) for t in self.trees]), languages)
        costs = _Costs(lambda w: grams.total(w[max(0, i - order) : i + 1] for i in range(1, len(w))), languages)

        def score(text: str | None) -> tuple[str, float]:
            if not text or not languages or not _LETTER.search(text):
                return UNDETERMINED, 0.0
            grams.trim()
            costs.trim()
            bits = costs.total(words(text))
            best = int(bits.argmin())
            return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())

        return score


def train(labelled: DataFrame, order: int = 4, texts_per_language: int = 1000) -> LanguageModel:
    """Fit the context trees on ``labelled`` (doc_id, text, lang).

    The fit uses a sample of about ``texts_per_language`` rows of each language,
    chosen by a hash of the doc_id; that bounds the model, which every task
    holds whole. Rows with a null text or language are left out. Without any
    row the model knows no language, and every text is undetermined.
    """
    bound_batches(labelled.sparkSession)
    usable = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, texts_per_language / n)).otherwise(share)
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[str, Counter[bytes]] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                found[lang].update(words(text.as_py()))
        for lang, seen in found.items():
            counts = context_counts(seen, order)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts)), pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                ["lang", "gram", "n"],
            )

    summed = (
        chosen.select("text", "lang")
        .mapInArrow(count, "lang string, gram binary, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    counts: defaultdict[str, dict[bytes, int]] = defaultdict(dict)
    for row in summed.collect():
        counts[row["lang"]][bytes(row["gram"])] = row["n"]
    return LanguageModel(counts, order)


def predicted(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for a text column.

    ``lang`` is a language of the model, or ``und`` for a text that is null or has
    no letter. ``score`` (0 to 1) is the probability of that language among the
    model's, all being equally likely beforehand; 0 for ``und``.
    """

    @F.pandas_udf("lang string, score double")
    def languages(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = model.scorer()
        for batch in texts:
            yield pd.DataFrame([score(t) for t in batch], columns=["lang", "score"])

    # Else Spark would compute it again for a filter on its result.
    return languages.asNondeterministic()(text)
