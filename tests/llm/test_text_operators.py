"""Text operators against brute force on small texts made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from importlib.resources import files
from zlib import crc32

import corpus_pipeline
import numpy as np
import pytest
import tiktoken
from cargolake.llm import language_id
from cargolake.llm.license_scan import scan_licenses
from cargolake.llm.packing import pack_documents
from cargolake.llm.piece_ids import ByteLevelIds, WordIds, load
from cargolake.llm.rank_queue_bpe import SPLIT_PATTERN, RankBpe, TextCodec, encode_and_decode
from cargolake.llm.simhash import fingerprint, keep_one_per_group, simhash_components, trie_links
from cargolake.llm.text_quality import clean_documents, judged
from cargolake.llm.token_files import read_token_files, write_token_files
from corpus_pipeline import known_language

PROSE = "The ship left the old harbour at dawn and sailed north along the coast. "
LONG = " ".join(f"Word{i} follows word{i * 7 % 90} past gate{i * 3} and then it stops." for i in range(60))
TEXTS = [
    (1, LONG),
    (2, LONG),
    (3, PROSE + "\nHome | News | Sport | Weather\n" + PROSE),
    (4, None),
    (5, ""),
    (6, "  two  spaces \n\n and\ttabs <|endoftext|> it's ÉTÉ 漢字 "),
    (7, "x" * 5000),
    (7, "x" * 5000),
    (None, "No id here."),
    (8, LONG.replace("Word9 ", "Other ")),
]


@pytest.fixture(scope="module")
def documents(spark):
    """Rows with an extra column whose name an operator might use itself."""
    rows = [(i, text, "mine") for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids32(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4").tobytes())


def test_simhash_components_match_all_pairs(spark, documents):
    got = simhash_components(documents).collect()
    assert len(got) == len(TEXTS)
    prints = [(i, fingerprint(t, 4)) for i, t in TEXTS]
    groups = {p: {p} for _, p in prints}
    for _ in groups:
        for a in groups:
            for b in groups:
                if (a ^ b).bit_count() <= 4:
                    groups[a] = groups[b] = groups[a] | groups[b]
    expected = {
        (i, f"{p:016x}", min((j for j, q in prints if q in groups[p] and j is not None), default=None))
        for i, p in prints
    }
    assert {tuple(r) for r in got} == expected


def test_trie_links_connect_what_all_pairs_connect():
    random = np.random.default_rng(1)
    seeds = random.integers(0, 1 << 63, 20, np.uint64)
    flips = np.array([1 << int(a) | 1 << int(b) for a, b in random.integers(0, 40, (2000, 2))], np.uint64)
    codes = np.unique(seeds[random.integers(0, 20, 2000)] ^ flips)
    a, b = trie_links(np.zeros(len(codes), np.int64), codes, 4)
    root = {int(c): int(c) for c in codes} | {int(x): int(y) for x, y in zip(a, b)}
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    for i, j in zip(*np.nonzero(near)):
        assert root[int(codes[i])] == root[int(codes[j])]
    assert len(a) < len(codes)


def test_one_document_of_each_group_stays(documents):
    kept = keep_one_per_group(documents)
    assert kept.columns == documents.columns
    ids = sorted((r["doc_id"] for r in kept.collect()), key=str)
    assert ids.count(7) == 1 and 1 in ids and 2 not in ids and None in ids
    assert keep_one_per_group(documents.limit(0)).count() == 0


def test_quality_counts_and_cleaning(documents):
    rows = {r["row"]["doc_id"]: r for r in judged(documents).collect()}
    assert rows[4]["n_words"] == 0 and rows[4]["base_failed"] and not rows[5]["kept"]
    assert rows[3]["n_symbols"] == 3 and "Sport" not in rows[3]["clean_text"]
    assert rows[3]["n_dup_lines"] == 1 and rows[3]["n_repeat_words"] == 28
    kept = clean_documents(documents)
    assert kept.columns == documents.columns and {r["doc_id"] for r in kept.collect()} == {1, 2, 8}


def test_prose_stays_in_any_script_and_spacing(spark):
    # Made up: prose in several scripts, prose with tabs between words, and two menus.
    good = [
        "जहाज बंदरगाह से निकला।",
        "船はゆっくりと港を出た。",
        "船只在清晨离开了旧港口然后沿着海岸向北航行了整整三天",
        "أبحرت السفينة شمالا؟",
        "the\tship\tleft\tthe\told\tharbour\tat\tdawn\tand\tsailed",
    ]
    bad = ["Home\tNews\tSport", "首页 新闻 体育"]
    rows = [(i, f"{PROSE}\n{line}\n") for i, line in enumerate(good + bad)]
    cleaned = judged(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "clean_text").collect()
    assert {r["doc_id"] for r in cleaned if rows[r["doc_id"]][1] == r["clean_text"]} == set(range(len(good)))


def brute_force_counts(text: str | None, min_words: int = 50) -> tuple:
    """Words, characters in words, symbols, repeated lines, words in repeated windows, and the verdict on them."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(found, found[1:], found[2:]))
    repeated = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(found) < min_words or 100 * len(repeated) > 50 * len(found)
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts_match_brute_force(spark, documents):
    random = np.random.default_rng(5)
    pieces = ["a", "b", "ship", "*", "漢", " ", "\t", "\n", "\n\n", "\x1c", "\u00a0", "<b>", "𝒳."]
    texts = [t for _, t in TEXTS] + ["".join(pieces[i] + " " * (i % 2) for i in random.integers(0, 13, n)) for n in range(0, 300, 7)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r["doc_id"]: tuple(r)[1:] for r in judged(rows).select("row.doc_id", *columns).collect()}
    assert got == {i: brute_force_counts(text) for i, text in enumerate(texts)}


def test_packing_holds_every_token_once(documents):
    tokenizer = load(path("word_bpe_49k.json"))
    rows = pack_documents(documents, path("word_bpe_49k.json")).collect()
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in TEXTS}
    for doc_id, ids in expected.items():
        copies = sum(i == doc_id for i, _ in TEXTS)
        pieces = [r for r in rows if r["doc_id"] == doc_id]
        assert sum(r["length"] for r in pieces) == copies * len(ids)
        for r in pieces:
            assert r["ids_crc32"] == ids32(ids[r["start"] : r["start"] + r["length"]])
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048


def test_token_files_round_trip(spark, scratch, documents):
    tokenizer = load(path("byte_bpe_50k.json"))
    write_token_files(documents, scratch + "/files", path("byte_bpe_50k.json"), end_id=2)
    rows = sorted(read_token_files(spark, scratch + "/files").collect(), key=lambda r: r["start"])
    at = 0
    for r in rows:
        ids = tokenizer.encode(dict(TEXTS)[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), ids32(ids))
        at += len(ids)
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 7, 8]


def test_rank_queue_encodes_as_tiktoken_does(documents):
    bpe = RankBpe.load(path("byte_bpe_multi_50k.tiktoken"))
    ranks = {token: rank for rank, token in bpe.token_bytes.items()}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in encode_and_decode(documents, path("byte_bpe_multi_50k.tiktoken")).collect():
        text = dict(TEXTS)[r["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_windows_that_share_a_hash_are_no_repeats(spark):
    # Made up: both halves have the same 64-bit hash.
    rows = [(1, "thirteen northern harbours ship1854 port0000 NYMNf8bY"), (2, "a b c d a b c e")]
    got = judged(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "n_repeat_words").collect()
    assert {r["doc_id"]: r["n_repeat_words"] for r in got} == {1: 0, 2: 6}


def test_licenses_are_found_inside_long_texts(spark):
    rows = [(1, LONG + " Released under the MIT License. " + LONG), (2, LONG), (3, None), (4, "MIT")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["license"], r["containment"]) for r in found] == [(1, "MIT", 1.0)]


def test_licenses_are_told_apart_in_usual_wordings_headers_and_full_texts(spark):
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0}General Public"
        " License as published by the Free Software Foundation; either version {1} of the License, or (at your option) any"
        " later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without"
        " even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public"
        " License for more details. "
    )
    full = files("cargolake.llm").joinpath("license_files")
    cases = [
        ("Licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("This file is licensed under the Apache License 2.0.", {"Apache-2.0"}),
        ("Code: 3-clause BSD license. Text: CC BY-SA 4.0.", {"BSD-3-Clause", "CC-BY-SA-4.0"}),
        (header.format("", 2), {"GPL-2.0-or-later"}),
        (header.format("Affero ", 3), {"AGPL-3.0-or-later"}),
        (header.format("", 3) + header.format("", 2), {"GPL-3.0-or-later", "GPL-2.0-or-later"}),
        *((full.joinpath(f"{name}.txt").read_text(), {name}) for name in ("Apache-2.0", "GPL-2.0", "LGPL-2.1", "MPL-2.0")),
        ("Das Schiff kam mit dem Apache an.", set()),
    ]
    rows = [(i, f"{LONG} {text} {LONG}") for i, (text, _) in enumerate(cases)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for i, (_, expected) in enumerate(cases):
        assert {r["license"] for r in found if r["doc_id"] == i} == expected


def test_language_of_held_out_texts(spark):
    english, german = "the ship and the harbour with this weather", "das schiff und der hafen mit diesem wetter"
    rows = [(i, english if i % 2 else german, "en" if i % 2 else "de") for i in range(20)] + [(99, None, "en")]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    score = model.scorer()
    assert score("The weather in the harbour")[0] == "en" and score("Der Hafen und das Wetter")[0] == "de"
    assert score(None) == score("12 !") == score("½ ² ① Ⅷ") == ("und", 0.0)


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "The ship and the harbour.", None), (2, "12 !", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in known_language(spark, docs, "").collect()] == [1]


def test_the_language_found_is_stored_and_unclear_texts_go(spark):
    english, german = "the ship and the harbour with this weather", "das schiff und der hafen mit diesem wetter"
    rows = [(i, english if i % 2 else german, "en" if i % 2 else "de") for i in range(20)]
    rows += [(20, "The harbour and the ship.", None), (21, "Das Wetter und der Hafen.", "en"), (22, "½ 12", "en"), (23, None, "de")]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, lang string, found string")
    kept = known_language(spark, docs, "")
    assert kept.columns == docs.columns
    langs = {r["doc_id"]: r["lang"] for r in kept.collect()}
    assert set(langs) == set(range(22)) and (langs[20], langs[21]) == ("en", "de")


def test_pipeline_goes_from_documents_to_sequences(spark, scratch):
    junk = "Home | News | Sport | Weather"
    rows = [(1, LONG, "en"), (2, LONG, "en"), (3, PROSE, None), (4, junk, "en"), (5, None, "en"), (6, "", None)]
    table = spark.createDataFrame([(*r, "web", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert len({r["doc_id"] for r in pieces} & {1, 2}) == 1 and {r["doc_id"] for r in pieces} - {1, 2} == {3}
    tokenizer = load(path("word_bpe_49k.json"))
    ids = tokenizer.encode(LONG, add_special_tokens=False).ids + [1]
    assert sum(r["length"] for r in pieces if r["doc_id"] != 3) == len(ids)
    table.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_texts_cut_at_spaces_keep_the_ids_of_the_whole_text():
    folder = os.environ["TOKENIZER_DIR"]
    # Made up: runs and kinds of white space at which a wrong cut would change the ids.
    texts = ["", " ", "  ", " \n x  y\t z ", "a\x1c b", "x\x1f\x1f  y", "\x85 a", "a \n b", "it's  'll\n\n 12 3", "é\r\n\r\n ß"]
    codec = TextCodec(f"{folder}/byte_bpe_multi_50k.tiktoken")
    ranks = {token: rank for rank, token in codec.bpe.token_bytes.items()}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoders = [
        (ByteLevelIds(f"{folder}/byte_bpe_50k.json"), load(f"{folder}/byte_bpe_50k.json"), "<u2"),
        (WordIds(f"{folder}/word_bpe_49k.json"), load(f"{folder}/word_bpe_49k.json"), "<u4"),
    ]
    for text in texts:
        ids = library.encode_ordinary(text)
        assert codec(text) == (len(ids), ",".join(map(str, ids)), text.encode())
        for encode, whole, dtype in encoders:
            assert np.frombuffer(encode(text), dtype).tolist() == whole.encode(text, add_special_tokens=False).ids
