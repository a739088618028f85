"""Finding licences in documents: MinHash over overlapping windows for long texts, exact phrases for names.

A template of n word shingles is looked for in windows of 2s shingles that
start every s, with s the smallest power of two that is at least n - 1. So each
occurrence lies whole in some window. If a share ``containment`` of the template
is there, window and template have a Jaccard similarity of at least
``containment * n / (2s + (1 - containment) * n)``. Each band is one MinHash value
and agrees with just that probability, so the number of bands follows from the
chance of missing an occurrence that the caller accepts. Windows that agree
with a template in any band are candidates, and the exact share of the
template's shingles that stand in the document there decides.

A wording so short that one other word would break more than the allowed share of
its shingles is a phrase, which must be there word for word.

Licences quote and resemble each other: the GPL names the LGPL, and file headers
of the GPL's versions differ in one number. So of matches that cover the same
words only the one that explains most of the text counts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from cargolake.llm.license_texts import LICENSES
from cargolake.llm.staging import bound_batches

_PUNCTUATION = b".,;:!?\"'()[]{}<>*#|&%$/"


def words(text: str) -> list[bytes]:
    """Lower-case words without punctuation."""
    return text.lower().encode().translate(None, _PUNCTUATION).split()


def shingle_hashes(found: list[bytes], size: int) -> np.ndarray:
    """One number for each run of ``size`` words; none for a shorter text."""
    n = len(found) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    mixed = each[:n].copy()
    for i in range(1, size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + each[i : i + n]
    return mixed


@dataclass
class _Template:
    """``shingles``: each with the place where it first stands."""

    license: str
    n_words: int
    shingles: dict[tuple[bytes, ...], int]
    hashes: np.ndarray

    def similarity(self, step: int, containment: float) -> float:
        n = len(self.shingles)
        return ceil(containment * n) / (2 * step + n - ceil(containment * n))


@dataclass
class _Match:
    """``strength``: how many shingles (of a phrase: words) agree; ``covered``: the places of these words."""

    license: str
    strength: int
    share: float
    first_word: int
    covered: np.ndarray


class LicenseFinder:
    """The phrases by first word, and the longer templates' signatures by the window step that suits their length."""

    def __init__(self, templates: Mapping[str, Sequence[str]], size: int, containment: float, missed: float):
        self.size, self.containment = size, containment
        self.phrases: dict[tuple[bytes, ...], str] = {}
        by_step: defaultdict[int, list[_Template]] = defaultdict(list)
        for name, text in ((name, text) for name, texts in templates.items() for text in texts):
            found = words(text)
            if not found:
                raise ValueError(f"a wording of {name!r} has no words")
            if (len(found) - size + 1) * (1 - containment) < size:
                self.phrases.setdefault(tuple(found), name)
                continue
            shingles: dict[tuple[bytes, ...], int] = {}
            for i, shingle in enumerate(self._shingles(found)):
                shingles.setdefault(shingle, i)
            template = _Template(name, len(found), shingles, np.unique(shingle_hashes(found, size)))
            by_step[1 << max(0, len(template.hashes) - 2).bit_length()].append(template)
        lengths: defaultdict[bytes, set[int]] = defaultdict(set)
        for phrase in self.phrases:
            lengths[phrase[0]].add(len(phrase))
        self.lengths = {first: sorted(found, reverse=True) for first, found in lengths.items()}
        self.by_step = dict(sorted(by_step.items()))
        bands = {
            step: ceil(log(missed) / log(1 - min(t.similarity(step, containment) for t in group)))
            for step, group in self.by_step.items()
        }
        random = np.random.default_rng(0)
        most = max(bands.values(), default=0)
        self.factors = random.integers(0, 1 << 63, most, np.uint64) * np.uint64(2) + np.uint64(1)
        self.signatures = {
            step: [np.array([(t.hashes * f).min() for t in group]) for f in self.factors[: bands[step]]]
            for step, group in self.by_step.items()
        }

    def _shingles(self, found: list[bytes]) -> Iterator[tuple[bytes, ...]]:
        return zip(*(found[i:] for i in range(self.size)))

    def candidates(self, hashes: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, int, _Template]]:
        """Text, first shingle (in its text), step and template of all windows that agree in a band.

        ``hashes`` holds the shingles of several texts in a row, ``sizes`` how many each has.
        The least values of long blocks are taken from those of the next shorter ones.
        """
        layout, shorter, parts = {}, 1, sizes
        for step in self.by_step:
            blocks = -(-sizes // step)
            text = np.repeat(np.arange(len(sizes)), blocks)
            place = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            starts = np.repeat(np.cumsum(parts) - parts, blocks) + place * (step // shorter)
            layout[step] = text, place * step, starts, text[1:] == text[:-1]
            shorter, parts = step, blocks
        found = set()
        for band, factor in enumerate(self.factors):
            least = hashes * factor
            for step, (text, place, starts, continued) in layout.items():
                least = np.minimum.reduceat(least, starts)
                if band >= len(self.signatures[step]):
                    continue
                window = least.copy()
                window[:-1] = np.where(continued, np.minimum(least[:-1], least[1:]), least[:-1])
                for t, value in enumerate(self.signatures[step][band]):
                    found.update((step, t, at) for at in np.flatnonzero(window == value).tolist())
        for step, t, at in sorted(found):
            text, place, _, _ = layout[step]
            yield int(text[at]), int(place[at]), step, self.by_step[step][t]

    def occurrences(self, text: list[bytes], start: int, end: int, template: _Template) -> Iterator[_Match]:
        """The places between two words where enough of the template stands, the most complete first."""
        shingles = list(self._shingles(text[start:end]))
        at = np.array([i for i, s in enumerate(shingles) if s in template.shingles], np.int64)
        # Where the template would begin, judged by each of its shingles alone.
        begin = at - np.array([template.shingles[shingles[i]] for i in at], np.int64)
        while len(at):
            values, counts = np.unique(begin, return_counts=True)
            first = values[counts.argmax()]
            # Words put in or left out move parts of the template against each other.
            taken = (abs(begin - first) <= template.n_words // 2) | ((at >= first) & (at < first + template.n_words))
            strength = len({shingles[i] for i in at[taken]})
            share = strength / len(template.shingles)
            if share < self.containment:
                return
            covered = np.unique(at[taken][:, None] + np.arange(self.size)) + start
            yield _Match(template.license, strength, share, int(at[at >= first].min()) + start, covered)
            at, begin = at[~taken], begin[~taken]

    def named(self, text: list[bytes]) -> Iterator[_Match]:
        """The longest phrase that starts at each word."""
        for i, word in enumerate(text):
            for n in self.lengths.get(word, ()):
                phrase = tuple(text[i : i + n])
                if phrase in self.phrases:
                    yield _Match(self.phrases[phrase], len(phrase), 1.0, i, np.arange(i, i + len(phrase)))
                    break

    def find(self, texts: list[list[bytes]]) -> Iterator[tuple[int, str, float, int]]:
        """(text, licence, share of the wording found, its first word) for the words of several texts."""
        matches = {i: found for i, text in enumerate(texts) if (found := list(self.named(text)))}
        each = [shingle_hashes(t, self.size) for t in texts]
        hashes, sizes = np.concatenate(each), np.array([len(h) for h in each])
        if len(hashes):
            for i, place, step, template in self.candidates(hashes, sizes):
                around = max(0, place - step), place + 3 * step + self.size
                matches.setdefault(i, []).extend(self.occurrences(texts[i], *around, template))
        for i, found in matches.items():
            explained = np.zeros(len(texts[i]), bool)
            best: dict[str, tuple[float, int]] = {}
            for m in sorted(found, key=lambda m: (-m.strength, -m.share, m.first_word)):
                if 2 * explained[m.covered].sum() <= len(m.covered):
                    explained[m.covered] = True
                    best[m.license] = max(best.get(m.license, (0.0, 0)), (m.share, -m.first_word))
            versioned = {re.split(r"-(?=\d)", name)[0] for name in best if re.search(r"-\d", name)}
            for license_, (share, place) in best.items():
                if license_ not in versioned:
                    yield i, license_, share, -place


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSES,
    shingle_words: int = 5,
    containment: float = 0.8,
    missed: float = 1e-6,
) -> DataFrame:
    """(doc_id, license, containment, first_word): the licences found in each row of ``documents`` (doc_id, text).

    ``templates`` holds the texts and wordings of each licence. A long one is found where
    a window of the text holds at least ``containment`` of its shingles; ``missed`` is the
    accepted chance of overlooking one. A short one, such as a licence's name, must be there word
    for word, and any mention counts. ``first_word`` is where the best match begins. Texts that are null,
    empty or without a licence give no row; repeated rows give repeated results.
    """
    bound_batches(documents.sparkSession)
    names = ["doc_id", "license", "containment", "first_word"]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenseFinder(templates, shingle_words, containment, missed)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            found = list(finder.find([words(t.as_py() or "") for t in batch.column(1)]))
            if found:
                text, license_, share, place = zip(*found)
                columns = [[ids[t] for t in text], license_, share, place]
                kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return documents.select("doc_id", "text").mapInArrow(
        scanned, "doc_id long, license string, containment double, first_word long"
    )
