"""Text operators against brute force, round trips and held-out labels, on rows built here."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest

from pixledger.llm import decontamination, language_id, license_scan, line_dedup, ngram_join
from pixledger.llm import pseudonyms, quality_rules, source_mixing, token_file, warc
from pixledger.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def table(spark, texts, ids=None, sources=None):
    """Documents with an extra column whose name an operator also uses."""
    ids = ids or range(len(texts))
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, "en", s, 0, "extra") for i, t, s in zip(ids, texts, sources)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, null and repeated ids, repeated rows, one word, one very long text."""
    long = " ".join(words(1, 30_000))
    return table(
        spark,
        [None, "", " \n\t", "one", "one", "a b\n\na b", long, long, "é ü " * 9, "a b c d e f"],
        [1, 2, None, None, 3, 3, 4, 4, 5, 6],
        ["x", None, "x", "y", None, "y", "x", "x", "", "z"],
    )


OPERATORS = {
    "ledger": lambda d, _: quality_rules.rule_ledger(d),
    "groups": lambda d, _: ngram_join.similar_groups(d),
    "mix": lambda d, _: source_mixing.mix_sources(d, d.selectExpr("doc_id", "1 AS quality").limit(0)),
    "tokens": lambda d, _: token_file.tokenized(d),
    "licenses": lambda d, _: license_scan.license_notices(d),
    "pseudonyms": lambda d, _: pseudonyms.pseudonymised(d, "k"),
    "lines": lambda d, _: line_dedup.without_repeats(d),
    "archive": lambda d, folder: warc.read_archives(
        warc.write_archives(d.selectExpr("doc_id AS page_id", "source AS url", "text AS html", "size"), folder)
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_of_odd_and_empty_tables_comes_back(odd, name, scratch):
    assert len(OPERATORS[name](odd, f"{scratch}/a").collect()) == odd.count()
    assert OPERATORS[name](odd.limit(0), f"{scratch}/b").collect() == []


def test_filters_accept_odd_and_empty_tables(spark, odd):
    items = spark.createDataFrame([(1, None), (None, "a b c d e f"), (2, ""), (2, "")], "item_id long, text string")
    assert {r.doc_id for r in decontamination.leaked_items(odd, items).collect()} == {6}
    assert decontamination.remove_leaks(odd, items).count() == odd.count() - 1
    assert decontamination.remove_leaks(odd, items.limit(0)).count() == odd.count()
    assert decontamination.remove_leaks(odd.limit(0), items).columns == odd.columns


def test_similar_groups_equal_brute_force(spark):
    rng, texts = random.Random(5), []
    for family in range(12):
        base = words(family, 80)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(80)] = rng.choice("xyz")
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b in range(a):
                if 100 * len(x & sets[b]) >= 90 * len(x | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[r] == r for r in root):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(table(spark, texts)).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_short_item_is_found_in_a_long_document_despite_edits(spark):
    item = words(7, 60)
    edited = [*item[:20], "other", *item[21:]]
    half = [*item[:30], *words(8, 30)]
    docs = table(spark, [" ".join([*words(i, 9000), *part, *words(i + 9, 900)]) for i, part in enumerate([edited, half, []])])
    items = spark.createDataFrame([(4, " ".join(item).upper())], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.n_found) for r in decontamination.leaked_items(docs, items).collect()] == [(0, 4, 51)]


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(3)
    for n in (0, 7, 8, 9, 40, 300):
        text = [rng.choice("ab") for _ in range(n)]
        windows = [tuple(text[i : i + 8]) for i in range(n - 7)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert quality_rules.repeated_words(text) == len(inside)


def test_ablation_counts_what_a_rule_rejects_alone(spark):
    ledger = quality_rules.rule_ledger(table(spark, ["a b", "a # # # #", " ".join(words(1, 30))]))
    rows = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablations(ledger, "2").collect()}
    assert rows["too_short"] == (2, 1)
    assert rows["symbol_heavy"] == (1, 0)


def test_mix_meets_targets_exactly_and_reruns_agree(spark):
    sources = ["a"] * 40 + ["b"] * 5 + [None] * 15
    docs = table(spark, [" ".join(words(i, 10 + i)) for i in range(60)], sources=sources)
    labels = spark.createDataFrame([(3, 1), (4, 0), (4, 1)], "doc_id long, quality int")
    taken = {r.doc_id: r.taken for r in source_mixing.mix_sources(docs, labels).collect()}
    assert taken == {r.doc_id: r.taken for r in source_mixing.mix_sources(docs.repartition(5), labels).collect()}
    size = {s: sum(10 + i for i in range(60) if sources[i] == s) for s in ("a", "b", None)}
    total, capped = sum(size.values()), 3 * size["b"]
    target = {"b": capped, "a": (total - capped) / 4, None: min(3 * size[None], (total - capped) * 3 / 4)}
    for source in target:
        assert abs(sum(taken[i] for i in range(60) if sources[i] == source) - target[source]) <= 1


def test_tokens_come_back_as_written(spark, odd):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_file.TOKENIZER_FILE))
    texts, start = ["b c", None, "some words", "é"], 0
    rows = token_file.tokenized(table(spark, texts).repartition(3)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_archived_copies_are_revisits_of_the_largest_id(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "same"), (5, "u\r\nX: y", "same"), (3, None, None)], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(pages, scratch)).collect()
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in rows}
    assert found == {1: (4, "revisit", 5), 5: (4, "response", None), 3: (0, "response", None)}


def test_misspelt_notice_is_labelled_and_base_places_are_counted():
    found = license_scan.scan_text("Released undr the MIT Licence. Cc-BY nc; cc by nc")
    assert (found["n_base"], found["first_word"], found["last_word"]) == (2, 5, 8)
    assert found["labels"] == "cc-by-nc,mit" and found["base_labels"] == "cc-by-nc"
    assert license_scan.scan_text("under the mitigated license")["labels"] == ""


def test_languages_of_unseen_texts(spark):
    # Two made-up languages with different syllables.
    rng = random.Random(2)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["ost", "erk", "ilm"]}
    known = [(text(p), lang) for lang, p in syllables.items() for _ in range(5)]
    model = language_id.learn(spark.createDataFrame([*known, (None, "aa"), ("kalomi", None)], "text string, lang string"))
    new = [(text(p), lang) for lang, p in syllables.items() for _ in range(5)] + [(None, "und"), ("12 !", "und")]
    rows = spark.createDataFrame(new, "text string, lang string")
    rows = rows.select("lang", language_id.identify(rows["text"], model).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0 <= r.p.score <= 1 for r in rows)


def test_rare_label_and_copies_leave_other_languages_intact(spark):
    # Made-up languages; one label has a single short text, one text has more copies than a sample takes.
    rng = random.Random(4)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(40))
    syllables = {"aa": ["ka", "lo", "mi", "ost"], "bb": ["ost", "erk", "ilm", "ka"]}
    known = [(text(p), lang) for lang, p in syllables.items() for _ in range(5)]
    copies = [(f"kalo {i}", "aa") for i in range(2) for _ in range(language_id.SAMPLE_DOCS)]
    model = language_id.learn(spark.createDataFrame([*known, *copies, ("ok", "zz")], "text string, lang string"))
    assert set(dict(model)["aa"].split()) == {w for t, lang in [*known, *copies] if lang == "aa" for w in t.split() if w.isalpha()}
    new = [(text(p), lang) for lang, p in syllables.items() for _ in range(20)]
    rows = spark.createDataFrame(new, "text string, lang string")
    rows = rows.select("lang", language_id.identify(rows["text"], model).alias("p")).collect()
    assert [r.p.lang_pred for r in rows] == [r.lang for r in rows]


def test_pseudonyms_keep_format_links_and_surroundings(spark):
    # Personal data made up for the test.
    text = "{} mail x.y@site.org, card 4111 1111 1111 1111, 2024-02-29; 10.0.0.1 +1 (212) 555-0100 999.1.1.1 4111111111111112"
    a, b = [r.text for r in pseudonyms.pseudonymised(table(spark, [text.format("A"), text.format("B")]), "k").collect()]
    assert a[1:] == b[1:]
    form = r"A mail u\w{24}@mail\.invalid, card (\d{4} \d{4} \d{4} \d{4}), (\d{4}-\d\d-\d\d); [\d.]+ \+1 \(\d{3}\) \d{3}-\d{4} 999\.1\.1\.1 4111111111111112"
    card = [int(c) for c in re.fullmatch(form, a)[1] if c != " "]
    assert sum(card[1::2]) + sum(sum(divmod(2 * c, 10)) for c in card[::2]) in range(0, 200, 10)
    for old in ("4111 1111 1111 1111", "2024-02-29", "10.0.0.1", "555-0100"):
        assert old not in a


def test_card_numbers_are_found_beside_other_numbers(spark):
    # Card numbers and their surroundings are made up for the test.
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    texts = {
        f"{card} 12/27": 1, f"{spaced} 123": 1, f"7 {card}": 1, f"2031 {spaced}": 1, f"{spaced} {spaced}": 2,
        "3782 822463 10005 1234": 1, "41111111 11111111": 1, "1 2 3 4 5 6 7 8 9 10 11 12": 0,
    }
    rows = pseudonyms.pseudonymised(table(spark, list(texts)), "k").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == list(texts.values())
    assert not any(card in re.sub(r"\D", "", r.text) for r in rows)
    assert [re.sub(r"\d", "0", r.text) for r in rows] == [re.sub(r"\d", "0", t) for t in texts]
    assert rows[0].text.endswith(" 12/27") and rows[1].text.endswith(" 123") and rows[2].text.startswith("7 ")
    assert rows[3].text.startswith("2031 ") and rows[5].text.endswith(" 1234")


def test_digit_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    values = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    assert values.select(pseudonyms.permuted_digits(F.col("v"), F.lit("k")).alias("p")).distinct().count() == 1000


def test_later_copy_of_a_passage_is_deleted(spark):
    line = lambda i: " ".join(words(i, 10))
    passage = [line(i) for i in range(4)]
    texts = ["\n".join([line(10), *passage]), "\n".join([line(11), "", *passage, line(12)]), f"{line(0)}\n{line(13)}"]
    rows = {r.doc_id: r.text for r in line_dedup.without_repeats(table(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: f"{line(11)}\n\n{line(12)}", 2: texts[2]}


def test_repeats_are_found_though_their_lines_stood_alone_before(spark):
    rng = random.Random(6)
    line = lambda i: " ".join(words(i, 4 + i % 9))
    passage, alone = [line(i) for i in range(6)], [x for i in range(6) for x in (line(i), line(50 + i))]
    docs = [alone, [line(70), *passage], [*passage, line(71)], [line(5)] * 9]
    docs += [[line(rng.randrange(8)) for _ in range(30)] for _ in range(6)]
    seen, expected = {}, []
    for d, lines in enumerate(docs):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x.split()) for x in lines[a:b]) >= 25:
                    if seen.setdefault(tuple(lines[a:b]), (d, a)) != (d, a):
                        gone |= set(range(a, b))
        expected.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    rows = line_dedup.without_repeats(table(spark, ["\n".join(d) for d in docs])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == expected
    assert expected[2] == line(71)


def test_window_minima_equal_a_plain_search():
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 9, 200).astype(np.uint64)
    start = rng.integers(0, 199, 500)
    end = np.minimum(start + rng.integers(1, 40, 500), 200)
    plain = [a + int(np.argmin(hashes[a:b])) for a, b in zip(start, end)]
    assert line_dedup.window_minima(hashes, start, end).tolist() == plain


def test_passage_inside_longer_lines_is_deleted(spark):
    part = lambda i: " ".join(words(i, 9)) + "."
    passage = [part(i) for i in range(4)]
    texts = [f"{part(10)} {' '.join(passage)} {part(11)}\nx", f"  {part(12)} {passage[0]} {passage[1]}\n{passage[2]}  {passage[3]} {part(13)}\n\ny "]
    rows = line_dedup.without_repeats(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_removed, r.text) for r in rows] == [(0, texts[0]), (4, f"  {part(12)}\n{part(13)}\n\ny ")]


@pytest.mark.parametrize("text, labels", [
    ("Distributed under the MIT Licence", "mit"), ("Licensed under the MIT Licence.", "mit"),
    ("Licensed under the Apache License 2.0", "apache-2"), ("Apache Licence, Version 2.0", "apache-2"),
    ("Apache License 1.1", ""), ("Apache License, Version 1.1", ""), ("under the BIT license", ""),
])
def test_short_notices_may_be_misspelt_but_not_name_another_license(text, labels):
    assert license_scan.scan_text(text)["labels"] == labels


def test_secrets_in_capitals_and_written_dates_are_replaced(spark):
    # Secrets and dates made up for the test.
    secret = "0123456789ABCDEF" * 2
    texts = [f'TOKEN = "{secret}"', secret.lower(), "14.03.1985", "14/03/1985", "03/14/1985", "1985-03-14", "4.3.1985.", "31.02.1985", "1.2.3.1985"]
    rows = [r.text for r in pseudonyms.pseudonymised(table(spark, texts), "k").orderBy("doc_id").collect()]
    assert re.fullmatch(r'TOKEN = "[0-9A-F]{32}"', rows[0]) and secret not in rows[0] and rows[0][9:-1].lower() == rows[1]
    year, month, day = rows[5].split("-")
    assert rows[2:5] == [f"{day}.{month}.{year}", f"{day}/{month}/{year}", f"{month}/{day}/{year}"] and rows[5] != texts[5]
    assert re.fullmatch(r"[1-9]\d?\.[1-9]\d?\.\d{4}\.", rows[6]) and rows[6] != texts[6] and rows[7:] == texts[7:]


def test_one_row_of_each_group_stays_though_ids_repeat_or_are_null(spark):
    copy, other, nameless = (" ".join(words(i, 40)) for i in (20, 21, 22))
    texts = [copy, copy, copy, copy, other, nameless, nameless, "", ""]
    docs = table(spark, texts, [1, 1, None, 2, 2, None, None, 3, 3])
    rows = [(r.doc_id, r.text) for r in ngram_join.keep_one_per_group(docs).collect()]
    assert sorted(rows, key=str) == sorted([(1, copy), (2, other), (None, nameless), (3, ""), (3, "")], key=str)


def test_pipeline_mixes_whole_documents_near_the_targets(spark, scratch):
    import corpus_pipeline

    texts = [" ".join(words(i, 10 + i)) for i in range(60)]
    docs = table(spark, texts, sources=["a"] * 40 + ["b"] * 20)
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    rows = corpus_pipeline.mixing(spark, docs, scratch).collect()
    assert all(r.text == texts[r.doc_id] for r in rows)
    total = sum(10 + i for i in range(60))
    for source, weight in (("a", 1), ("b", 2)):
        taken = sum(len(r.text.split()) for r in rows if r.source == source)
        assert abs(taken - total * weight / 3) <= 35


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_more_bundles_than_are_left_out(percent):
    rng = np.random.default_rng(percent)
    for size in [9, 10, 20, 33, 100, 700, 5000]:
        base = np.unique(rng.integers(-(2**63), 2**63 - 1, size))
        # Drop as many n-grams as the similarity allows.
        part = np.sort(rng.permutation(base)[: -(-len(base) * percent // 100)])
        held = [{b["level"]: b for b in ngram_join.bundles(grams, percent)} for grams in (base, part)]
        assert len(part) == len(base) or any(
            len(np.intersect1d(held[0][level]["keys"], held[1][level]["keys"])) > held[0][level]["left_out"]
            for level in held[0].keys() & held[1].keys()
        )
        sketches = [ngram_join.parity_sketch(grams) for grams in (base, part)]
        differing = sum(int(x).bit_count() for x in (sketches[0] ^ sketches[1]).view(np.uint64))
        assert differing <= len(base) - len(part)
