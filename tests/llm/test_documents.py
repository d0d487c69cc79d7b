"""Operators on documents against plain Python over small made-up texts."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tracklake.llm import contamination, huffman, jaccard, packing, quality, suffixes
from tracklake.llm.tokens import END_ID, token_ids, tokenizer_file
from tracklake.workspace import new_folder

WORDS = [a + b for a in "ba ce di fo gu".split() for b in "l m n r s t é ß".split()]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice("      \n\t") for _ in range(n))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


BASE = prose(1, 120)
COPIES = [" ".join([*words(BASE)[:k], "changed", *words(BASE)[k + 1 :]]) for k in range(0, 120, 9)]
SHARED = prose(2, 60)
ROWS = [
    *enumerate([None, "", " \n ", "one", "One", "a b c", BASE, BASE, BASE.upper(), *COPIES, "Zürich " * 40]),
    (40, prose(3, 80) + SHARED + prose(4, 80)),
    (41, prose(5, 30) + SHARED + prose(6, 200)),
    (42, prose(7, 20_000)),
    (43, prose(3, 80) + " " + prose(8, 9)),
    (44, "a\na\n\na \nb\na"),
    (45, prose(9, 12) * 3),
]


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_near_duplicates(docs, size, percent):
    sets = {}
    for i, text in ROWS:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = jaccard.near_duplicates(docs([*ROWS, (None, BASE)]), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(found) == len(ROWS) + 1
    assert jaccard.near_duplicates(docs([]), size, percent).count() == 0


def test_large_families_are_compared_in_blocks(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs(ROWS)).collect()}
    monkeypatch.setattr(jaccard, "BLOCK_NGRAMS", 300)
    assert {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs(ROWS)).collect()} == whole


def test_long_chains_of_candidates_are_divided(spark, docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs(ROWS)).collect()}
    monkeypatch.setattr(jaccard, "LARGE_FAMILY", 0)
    assert {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs(ROWS)).collect()} == whole
    # A chain of 100 texts, where only neighbours have a key in common.
    members = spark.range(100).selectExpr("id", "id AS set_a", "id AS set_b", "10L AS n_shingles", "0L AS family")
    agreeing = spark.range(99).selectExpr("explode(array(id, id + 1)) AS id", "id AS first", "id + 1000 AS key")
    groups = jaccard._divided(members, agreeing).groupBy("family").count().collect()
    assert len(groups) == 99 and {row["count"] for row in groups} == {2}


def test_repeated_passages(docs):
    table = docs([*ROWS, (None, BASE)])
    seen, want = set(), collections.defaultdict(set)
    for i, text in ROWS:
        w = words(text)
        for k in range(len(w) - 49):
            window = tuple(w[k : k + 50])
            if window in seen:
                want[i].update(range(k, k + 50))
            seen.add(window)
    passages = suffixes.repeated_passages(table).persist()
    found = collections.defaultdict(set)
    for r in passages.collect():
        assert r.n_words == r.end_word - r.first_word >= 50
        found[r.doc_id].update(range(r.first_word, r.end_word))
    assert found[41] == want[41] == set(range(30, 90))
    assert all(want[i] <= found[i] for i in want)

    cut = suffixes.cut_passages(table, passages)
    assert cut.columns == table.columns
    left = {r.doc_id: r.text for r in cut.collect()}
    assert words(left[41]) == words(ROWS[-5][1])[:30] + words(ROWS[-5][1])[90:]
    assert left[40] == ROWS[-6][1] and left[0] is None and cut.count() == len(ROWS) + 1
    assert suffixes.repeated_passages(docs([])).count() == 0


def test_passages_whose_first_holder_lacks_a_part(docs):
    rows = []
    for case in range(40):
        passage = words(prose(1000 + case, 51 + case % 3 * 4))
        # The first document has all but the outer words, or one word changed.
        first = passage[1:-1] if case % 2 else [*passage[: case + 5], "changed", *passage[case + 6 :]]
        for k, part in enumerate([first, passage, passage, passage]):
            around = [words(prose(2000 + 10 * case + k + side, 30)) for side in (0, 5)]
            rows.append((10 * case + k, " ".join(around[0] + part + around[1])))
    seen, want = set(), collections.defaultdict(set)
    for i, text in rows:
        w = words(text)
        for k in range(len(w) - 49):
            if tuple(w[k : k + 50]) in seen:
                want[i].update(range(k, k + 50))
            seen.add(tuple(w[k : k + 50]))
    found = {r.doc_id: set(range(r.first_word, r.end_word)) for r in suffixes.repeated_passages(docs(rows)).collect()}
    assert found == want and all(10 * case + k in found for case in range(40) for k in (2, 3))


def test_contamination(spark, docs):
    tests = [(1, prose(2, 60)), (2, "Short, test!"), (3, None), (4, "..."), (5, prose(2, 60)), (None, BASE)]
    tests = [(i, t) for i, t in tests]
    rows = [*ROWS, (60, "x short test y"), (61, "short x test"), (62, "SHORT-TEST " * 5)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for i, t in tests:
        w = split(t)
        for k in range(max(1, len(w) - 12)) if w and i else ():
            windows[tuple(w[k : k + 13])].add(i)
    want = {}
    for i, t in rows:
        w, hit, items = split(t), set(), set()
        for window in windows:
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    items |= windows[window]
        want[i] = (len(w), len(hit), sorted(map(str, items)), bool(hit) and 20 * len(hit) >= len(w))
    table = spark.createDataFrame(tests, "item_id long, text string")
    found = contamination.contamination(docs(rows), table).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == want
    assert {r.contaminated for r in contamination.contamination(docs(rows), table.limit(0)).collect()} == {False}


def test_edited_passages_are_near(spark, docs):
    item = [f"w{k}" for k in range(20)]
    rest = ["w10", *[f"z{k}" for k in range(40)]]  # w10 is no rare term, so a text may lack it
    rows = [(1, rest + item + rest), (2, rest + item[:10] + ["new"] + item[10:] + rest), (3, rest + item[:10] + ["other"] + item[11:]), (4, rest + [w for word in item for w in (word, "far", "far", "far")]), (5, rest)]
    rows = [(i, " ".join(words)) for i, words in rows]
    tests = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.contamination(docs([*rows, (6, None)]), tests, slack=2).collect()}
    assert {i for i, r in found.items() if r.item_ids} == {1}
    assert {i for i, r in found.items() if r.near_item_ids == ["7"]} == {1, 2, 3} and found[6].near_item_ids == []

    # Against all pairs of places, on random ones.
    rng = random.Random(3)
    places = [(rng.randrange(3), rng.choice("pq"), rng.randrange(2), rng.randrange(-3, 60)) for _ in range(60)]
    begins = spark.createDataFrame(places, "doc_id long, phrase string, place int, start int")
    wanted = spark.createDataFrame([("p", 2), ("q", 2)], "phrase string, wanted long")
    for slack in (0, 1, 3):
        want = {(d, p) for d, p, place, start in places for d2, p2, other, there in places if (d, p) == (d2, p2) and place != other and abs(start - there) <= slack}
        assert set(map(tuple, contamination.near_matches(begins, wanted, slack).collect())) == want


def test_pairs_of_words_count_both_ways(spark, docs):
    # Made-up texts of the same words: trusted ones in one order, toxic ones in another.
    rng = random.Random(5)
    pairs = [(f"left{k}", f"right{k}") for k in range(12)]
    rows = []
    for i in range(400):
        some = [rng.choice(pairs) for _ in range(30)]
        rows.append((i, " ".join(" ".join(p if i % 2 else p[::-1]) for p in some)))
    labels = spark.createDataFrame([(i, 1, 1 - i % 2) for i in range(400)], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(docs(rows), labels)
    assert model.ratios.min() < 0 < model.ratios.max()
    kept = {r.doc_id for r in quality.judge_quality(docs(rows), model).collect() if r.score >= model.threshold}
    assert kept == set(range(1, 400, 2))


def test_text_measures_and_verdicts(spark, docs):
    model = quality.QualityModel(np.zeros(1 << quality.BUCKET_BITS, np.float32), -np.inf)
    found = {r.doc_id: r for r in quality.judge_quality(docs([*ROWS, (None, BASE)]), model).collect()}
    for i, text in ROWS:
        w, seen, again = words(text), set(), 0
        for line in (text or "").split("\n"):
            if words(line):
                again += line in seen
                seen.add(line)
        windows = collections.Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for j in range(5)}
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        want = (i, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), again, len(repeated), failed, not failed)
        assert tuple(found[i])[:8] == want


def test_quality_tells_held_out_toxic_texts(spark, docs):
    # Made-up texts: a tenth of them carry an insult every 20 words.
    rows = [(i, prose(i, 200) if i % 10 else prose(i, 200).replace(" b", " scum b")) for i in range(100, 1000)]
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i, _ in rows if i % 3], "doc_id long, quality int, toxic int")
    table = docs(rows)
    held_out = [r for r in quality.judge_quality(table, quality.fit_quality(table, labels)).collect() if r.doc_id % 3 == 0]
    right = sum(r.kept == (r.doc_id % 10 > 0) for r in held_out)
    assert right >= 0.97 * len(held_out)
    kept = quality.judge_quality(table, quality.fit_quality(table, labels.limit(0)))
    assert kept.where("NOT kept").count() == 0


def _ids(name, text):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


def test_packing_places_every_id_once(docs):
    limits = packing.Limits(tokens=256, segments=6, loss_tokens=200)
    pieces = packing.pack_texts(docs([*ROWS, (None, "x")]).coalesce(2), tokenizer_file("byte_bpe_50k.json"), limits, prompt="lang").collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in ROWS:
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = _ids("byte_bpe_50k.json", "en")[:-1] + _ids("byte_bpe_50k.json", text)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist() == ids
        assert sum(p.loss_tokens for p in own) == len(ids) - 1
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) <= 256 and len(own) <= 6 and sum(p.loss_tokens for p in own) <= 200


def test_full_sequences_have_no_padding(docs):
    pieces = packing.pack_texts(docs(ROWS), tokenizer_file("byte_bpe_50k.json")).groupBy("sequence_id").sum("length").collect()
    assert all(n & (n - 1) == 0 and n <= 2048 for _, n in pieces)


def test_token_files_round_trip(spark, docs, monkeypatch):
    monkeypatch.setattr(huffman, "BLOCK_IDS", 500)
    folder = new_folder(spark, "test-token-files")
    huffman.write_token_files(docs([*ROWS, (3, "again")]), tokenizer_file("word_bpe_49k.json"), folder)
    found = huffman.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted([*dict(ROWS), 3])
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]
    for r in found:
        if r.doc_id != 3:
            assert zlib.crc32(r.ids) == zlib.crc32(np.array(_ids("word_bpe_49k.json", dict(ROWS)[r.doc_id]), "<u4").tobytes())
    empty = new_folder(spark, "test-token-files")
    huffman.write_token_files(docs([]), tokenizer_file("word_bpe_49k.json"), empty)
    assert huffman.read_token_files(spark, empty).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *(2**k for k in range(40))])
    lengths = huffman.code_lengths(counts, 8).astype(int)
    assert lengths[0] == 0 and lengths.max() == 8 and sum(2.0**-n for n in lengths[1:]) == 1
    assert huffman.code_lengths(np.array([5, 1, 1])).tolist() == [1, 2, 2]
    assert huffman.code_lengths(np.array([0, 3])).tolist() == [0, 1]


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_file("x.json") == os.path.join(os.environ["TOKENIZER_DIR"], "x.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizers_library(name):
    # Random texts made up for the test, most of them of Latin characters.
    rng = random.Random(11)
    characters = [chr(c) for c in (*range(0x250), *range(0x2010, 0x2028))] + [" ", "\n", "'", "'s", "a", "1", "\x85", "I"] * 40
    texts = ["".join(rng.choices(characters, k=rng.randrange(40))) for _ in range(5000)]
    texts += ["<|endoftext|> it's", "İx", "日本 x", None, "", "   a  "]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    found = token_ids(pa.array(texts), tokenizer_file(name))
    for ids, text in zip(found, texts, strict=True):
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], text
