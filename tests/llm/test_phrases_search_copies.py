"""Collocations, ranked search and MinHash groups against brute force, on texts made up for the tests."""

from __future__ import annotations

import glob
import math
import os
import random
import re
import tracemalloc
from array import array
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from pixledger.llm import collocations, language_id, license_scan, lexical_search, near_duplicates, ngram_join
from pixledger.llm import pseudonyms, source_mixing, token_file
from pixledger.session import scratch_tables, shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, words string, bucket string, rank int"
TO_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def table(spark, texts, langs=None):
    """Documents with extra columns whose names the operators also use."""
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame([(i, t, lang, "s", "x", "x", 0) for i, (t, lang) in enumerate(zip(texts, langs))], SCHEMA)


def brute_force_phrases(rows, least, top):
    counts, total, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(TO_LOWER)):
            ws = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(ws)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(ws[i : i + k]) for i in range(len(ws) - k + 1))
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if a >= least}
        inside = {p[i : i + k] for p, a in kept.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if a >= kept[p[i : i + k]]}
        scored = []
        for p, a in kept.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(found)


def test_phrases_equal_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["New", "york", "City", "the", "of", "é", "½", "a\x00b", "of the", "in New York City", "x.", "y,\n", "\t"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(60)] + [None, "", " \n", "the " * 3000]
    langs = [rng.choice(["en", "de", None]) for _ in texts]
    got = collocations.collocations(table(spark, texts, langs), min_count=5, top=25).collect()
    assert sorted(map(tuple, got)) == brute_force_phrases(zip(texts, langs), 5, 25)


def test_phrases_of_empty_tables_are_empty(spark):
    assert collocations.collocations(table(spark, ["a b"]).limit(0)).collect() == []


def brute_force_search(texts, items, best):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER))

    held = [Counter(terms(text)) for text in texts]
    n_docs, n_terms = sum(map(bool, held)), sum(sum(c.values()) for c in held)
    df, found = Counter(t for c in held for t in c), []
    for item, text in items:
        scores = []
        for doc, c in enumerate(held):
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            scores.append((-score, doc))
        found += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:best])]
    return sorted(found)


@pytest.mark.parametrize("block", [3, 500_000])
def test_search_equals_brute_force_in_any_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(lexical_search, "CELLS", 20)
    rng = random.Random(3)
    vocabulary = ["one", "Two", "three", "Ä", "x-y", "½", "four_five", "six"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(80)] * 2 + [None, "", "?!"]
    items = [(1, "one two"), (2, "Ä ä X"), (3, None), (4, ""), (5, "six six one missing"), (6, "absent")]
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = lexical_search.ranked_documents(table(spark, texts).repartition(5), queries, best=7).collect()
    assert sorted(map(tuple, got)) == brute_force_search(texts, items, 7)


def test_search_of_empty_tables_is_empty(spark):
    docs, items = table(spark, ["a"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.ranked_documents(docs.limit(0), items).collect() == []
    assert lexical_search.ranked_documents(docs, items.limit(0)).collect() == []


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(5), [None, "", "one", "one", "ONE ", "a b c", "a b\nc"]
    for family in range(12):
        base = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(rng.choice([8, 40, 90]))]
        for _ in range(10):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice("xyz")
            texts.append(" ".join(copy))
    sets = [set(ngram_join.ngram_hashes(text, 3).tolist()) for text in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), least[i], least[i] == i) for i in range(len(texts))}


def test_near_duplicates_of_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (7, "e f g"), (None, "e f g")], "doc_id long, text string")
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (0, 0, True), (0, 7, False), (7, 7, True)]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).collect() == []


def test_signatures_of_similar_sets_agree_as_often_as_the_sets_overlap():
    grams = ngram_join.ngram_hashes(" ".join(map(str, range(300))), 3)
    agree = [(near_duplicates.signature(grams[:n]) == near_duplicates.signature(grams[: n * 9 // 10])).mean() for n in (10, 50, 290)]
    assert all(0.8 < share <= 1 for share in agree)


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License, Version 1.1", set()),
    ("Licensed under the Apache License, Version 2.0", {"apache-2"}),
    ("Released under the NIST license", set()),
    ("released under the BIT license", set()),
    ("Released under the MIT licence", {"mit"}),
])
def test_similar_names_of_other_licenses_get_no_label(text, labels):
    assert {span[0] for span in license_scan.fuzzy_spans(license_scan.normalise(text))} == labels


def test_number_signs_are_no_letters():
    assert [language_id.LETTERS.findall(t) for t in ("½ ² Ⅷ 12 _", "añb½c")] == [[], ["añb", "c"]]


def test_pseudonyms_of_endless_names_and_impossible_numbers(spark):
    # Personal data made up for the test.
    texts = ["x@" + "a." * 20_000 + "org", "a" * 1_000_000, "000-00-0000 and 0000 0000 0000 0000", "me@site.org. 078-05-1120"]
    rows = pseudonyms.pseudonymised(table(spark, texts), "k").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [1, 0, 0, 2]
    assert [r.text for r in rows[1:3]] == texts[1:3]
    assert re.fullmatch(r"u\w{24}@mail\.invalid\. (?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", rows[3].text)


def test_whole_documents_repeat_as_often_as_the_mix_takes_them(spark):
    docs = table(spark, ["a b", "c d", "e"]).unionByName(table(spark, ["a b"]))
    mixed = source_mixing.mix_sources(docs, spark.createDataFrame([], "doc_id long, quality int"), whole_docs=True)
    rows = source_mixing.repeat_whole(docs, mixed)
    assert sorted(r.text for r in rows.collect()) == ["a b", "a b", "c d", "e"]
    assert rows.columns == docs.columns


def test_pairs_are_counted_exactly_in_little_memory(monkeypatch):
    class Texts:
        mapInArrow = staticmethod(lambda function, schema: function)

    monkeypatch.setattr(collocations, "CHUNK_BYTES", 100)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 900, "text": [b"left right. other"] * 900})
    tracemalloc.start()
    found = [row for part in collocations._pairs_and_words(Texts)(iter([batch])) for row in part.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(row["n"] for row in found if row["word"] is None) == 900
    assert len({row["key"] for row in found if row["word"] is None}) == 1
    assert sorted(row["word"] for row in found if row["word"]) == [b".", b"left", b"other", b"right"]
    assert peak < 100_000_000


def test_only_runs_with_number_signs_are_searched_twice(monkeypatch):
    searched = []
    letters = language_id.LETTERS
    monkeypatch.setattr(language_id, "LETTERS", SimpleNamespace(findall=lambda text: searched.append(text) or letters.findall(text)))
    for text in (None, "", "½ ² Ⅷ 12 _", "Plain words, añejo", "An AÑB½c x² d_e 𝟙𐄇f"):
        assert language_id.letter_words(text) == letters.findall((text or "").lower())
    assert "añb½c" in searched and "plain" not in searched and max(map(len, searched)) < 6


def test_words_of_plain_letters_go_straight_to_the_model(monkeypatch):
    encoder = token_file.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_file.TOKENIZER_FILE))
    texts = ["Several plain\nwords unseen\tzqxvbn", "it's añejo, 12!! <|endoftext|> x|y", ""]
    whole = [array("i", encoder.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
    assert encoder.encode([text.encode() for text in texts], b"") == whole
    monkeypatch.setattr(encoder, "_ids", None)
    encoder.known.clear()
    assert encoder.encode([texts[0].encode()], b"") == whole[:1]


def test_open_lists_with_the_same_members_are_compared_once(spark):
    rows = [(1, 10, 10), (1, 20, 20), (2, 10, 10), (2, 20, 20), (3, 10, 10), (3, 30, 10), (4, 20, 20), (4, 30, 10)]
    placed = spark.createDataFrame([(b, (node,), c) for b, node, c in rows], "bundle long, set struct<node: long>, component long")
    found = ngram_join._open_lists(placed).collect()
    assert sorted((r.bundle, r.set.node) for r in found) == [(1, 10), (1, 20), (4, 20), (4, 30)]


def test_finding_copies_leaves_no_scratch_tables(spark):
    before = {*glob.glob(f"{shared_dir(spark)}/scratch-*")}
    docs = table(spark, ["a b c d e f g", "a b c d e f g", "h i j k l m"])
    assert sorted(r.doc_id for r in ngram_join.keep_one_per_group(docs).collect()) == [0, 2]
    assert {*glob.glob(f"{shared_dir(spark)}/scratch-*")} == before
    with scratch_tables(spark) as scratch:
        assert scratch(docs).count() == 3
        assert len({*glob.glob(f"{shared_dir(spark)}/scratch-*")} - before) == 1
    assert {*glob.glob(f"{shared_dir(spark)}/scratch-*")} == before


def test_a_pair_on_many_lists_is_made_once(spark):
    sketch = [0] * (ngram_join.FINE_BITS // 64)
    placed = [(bundle, (node,), node) for bundle in range(30) for node in (1, 2)] + [(30, (node,), node) for node in (2, 3)]
    placed = spark.createDataFrame(placed, "bundle long, set struct<node: long>, component long")
    nodes = spark.createDataFrame([(node, 50, sketch) for node in (1, 2, 3)], "node long, n_shingles long, fine array<long>")
    assert sorted(map(tuple, ngram_join._open_pairs(placed, nodes, 80).collect())) == [(1, 2), (2, 3)]


def test_windows_take_little_more_room_than_their_texts():
    class Texts:
        mapInArrow = staticmethod(lambda function, schema: function)
        sparkSession = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value)))

    text = " ".join(str(i) for i in range(100_000, 100_300)).encode()
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 1800, "text": [text] * 1800})
    frequent = np.full(1 << (collocations.CELL_BITS - 6), -1, dtype=np.int64).view(np.uint64)
    tracemalloc.start()
    found = sum(sum(part["n"].to_pylist()) for part in collocations._windows(Texts, frequent)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 300 * 1800
    assert peak < 70_000_000, peak
