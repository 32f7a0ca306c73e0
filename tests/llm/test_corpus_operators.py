"""Corpus operators against brute force, round trips and held-out texts. All texts are made up for the tests."""

import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventmart.llm import byte_bpe, exact_dedup, html_text, language, licenses, packing, quality, repeats, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string"
ODD = [(None, None, None, None, "x"), (1, None, None, None, "x"), (2, "", "en", "s", "x"), (3, " \t\n", "en", "s", "x"), (4, "...", None, "s", None)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["river", "Stone", "über", "mañana", "the", "of", "a", "漢字", "ends.", "it's"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", str(rng.randrange(60))]) for _ in range(rng.randrange(1, 90))) for _ in range(60)]
    long = " ".join(f"w{rng.randrange(5000)}" for _ in range(9000))
    texts += [texts[3], texts[3].replace(" ", "\n", 2), texts[5] + " tail " + texts[7], long, long + " more", "a a a a a a\na a\na a"]
    return ODD + [(10 + i, t, "en", f"s{i % 2}", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def known(rows):
    return [(i, t or "") for i, t, *_ in rows if i is not None]


def test_exact_duplicates(docs, rows):
    same = {}
    for i, t in known(rows):
        same.setdefault(" ".join(f"|{t}|".split()), []).append(i)
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert len(got) == len(rows)
    for ids in same.values():
        assert all(got[i].keep_id == min(ids) and got[i].kept == (i == min(ids)) for i in ids)


def test_repeats_match_a_direct_search(docs, rows, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(repeats, "RANGE_BYTES", 30_000)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert set(repeats.remove_repeats(docs).columns) == {*docs.columns, "n_words", "n_removed"}
    first = {}
    for i, t in sorted(known(rows)):
        words, gone = t.split(), set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_near_duplicates_match_all_pairs(docs, rows):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: int(got[i].fingerprint) % (1 << 64) for i, _ in known(rows)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert group == {i: got[i].component_id for i in prints}


def test_token_round_trip(docs, rows):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(docs, path, offsets=True)
    for r in byte_bpe.decode_documents(encoded, path).collect():
        text = r.text or ""
        assert bytes(r.decoded).decode() == text
        assert len(r.ids) == len(r.starts) and (not r.ids or (r.starts[0], r.ends[-1]) == (0, len(text)))


def test_packing_fills_every_sequence_without_gaps(spark, docs, rows):
    pieces = packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), with_ids=False).checkpoint()
    placed = packing.pack(pieces).collect()
    assert len(placed) == pieces.count() and {r.doc_id for r in placed} == {i for i, *_ in rows}
    by = {}
    for r in placed:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in by.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [a for a, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_packing_of_lengths_keeps_every_piece():
    rng = random.Random(1)
    for _ in range(200):
        counts = Counter(rng.randint(1, 50) for _ in range(rng.randint(1, 80)))
        back = Counter()
        for pattern, many in packing.pack_lengths(dict(counts), 50):
            assert sum(n * each for n, each in pattern) <= 50
            back.update({n: each * many for n, each in pattern})
        assert back == counts


def test_text_counts(docs, rows):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, t in known(rows):
        w = t.split()
        threes = Counter(zip(w, w[1:], w[2:]))
        covered = {k + d for k in range(len(w) - 2) if threes[tuple(w[k : k + 3])] > 1 for d in range(3)}
        lines = [x for x in t.split("\n") if x.strip()]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))


def test_lines_common_to_a_host_do_not_count(spark):
    shared = "menu home about contact " * 20
    texts = [(i, f"{shared}\nown{i}", None, "h", None) for i in range(5)] + [(9, shared, None, "other", None)]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(texts, SCHEMA), max_texts=3).collect()}
    # The one on another host fails only for repeating itself.
    assert not any(kept.values())
    common = quality.common_words(spark.createDataFrame(texts, SCHEMA), max_texts=3)
    assert {r.doc_id: r.n_common for r in common.collect()} == {i: 80 for i in range(5)}


def test_common_lines_are_a_share_of_the_host(spark):
    own = [" ".join(f"own{i}x{k}" for k in range(60)) for i in range(1000)]
    texts = [(i, f"menu home about\n{own[i]}", None, "small", None) for i in range(20)]
    # On a large host, a line in 12 % of the texts is common and one in 2 % is not, as on a host of a tenth of its size.
    for host, size in (("middle", 200), ("large", 2000)):
        for i in range(size):
            line = "log in to reply" if i % 25 < 3 else "it was raining again" if i % 50 == 3 else f"line {i}"
            texts.append((10_000 * size + i, f"{line}\n{own[i % 1000]} {i}", None, host, None))
    found = quality.common_words(spark.createDataFrame(texts, SCHEMA)).groupBy("host", "n_common").count().collect()
    assert {(r.host, r.n_common, r["count"]) for r in found} == {("small", 3, 20), ("middle", 4, 24), ("large", 4, 240)}


def test_rows_that_are_there_twice_count_their_common_lines_once(spark):
    own = " ".join(f"own{k}" for k in range(60))
    texts = [(i, f"menu home about contact\n{own} {i}", None, "h", None) for i in range(5)]
    judged = quality.judge(spark.createDataFrame(texts + texts * 20, SCHEMA), max_texts=3).collect()
    assert len(judged) == 105 and all(r.n_common == 4 and r.kept for r in judged)


def test_page_text():
    page = (
        "<title>T</title><nav><a href=1>Home</a></nav><div class=ad>Buy now and save a lot of money today</div><article><h1>A &amp; B</h1>"
        "<p>First <b>bold</b>\n line.<p>Of.</article><footer>All rights reserved by us</footer>"
    )
    assert html_text.main_text(page) == "A & B\nFirst bold line.\nOf."
    assert html_text.main_text("") == "" and html_text.main_text("<p") == "<p"


def test_page_text_inside_marked_frames_and_around_adverts():
    ad = "<div class='ad'>Buy two pairs of boots and pay one</div>"
    long = "The river rose in the night and by morning the lower fields lay under water."
    for frame in ("<body class='has-sidebar'>%s</body>", "<body><nav><a>Home</a></nav><div class='sidebar-right'>%s</div></body>", "<form>%s</form>"):
        assert html_text.main_text(frame % f"<article><h1>A</h1><p>{long}</p></article>") == f"A\n{long}"
    page = f"<article><h1>River rises</h1><p>It rained.</p>{ad}<p>{long}</p>{ad}<p>The end.</p></article>"
    assert html_text.main_text(page) == f"River rises\nIt rained.\n{long}\nThe end."
    comments = f"<div class='comments'>{f'<p>{long}</p>' * 5}</div>"
    assert html_text.main_text(f"<body><div><h1>A</h1><p>{long}</p></div>{comments}</body>") == f"A\n{long}"


def test_page_text_after_icons():
    for icon in ("<svg-icon name=home></svg-icon>", "<button-link>Go</button-link>", "<svg/>", "<svg class='i' />", "<svg><path d='M0'/>x</svg>"):
        page = f"<nav>{icon}<a>Home</a></nav><article><h1>A</h1><p>The river rose in the night.</p></article>"
        assert html_text.main_text(page) == "A\nThe river rose in the night."


def test_samples_stay_within_their_size_where_ids_repeat(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 2, f"text {i}", "en") for i in range(400)], "doc_id long, text string, lang string")
    sizes = []
    monkeypatch.setattr(language, "train", lambda texts, langs: sizes.append(len(texts)))
    language.fit_languages(docs, per_language=30)
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic, share: sizes.append((sum(toxic), len(toxic))))
    labels = spark.createDataFrame([(i % 2, i % 2) for i in range(50)], "doc_id long, toxic int")
    toxicity.fit_toxicity(docs, labels, toxic=7, clean=11)
    assert sizes == [30, (7, 18)]


def test_unknown_scripts_speak_for_no_language():
    model = language.train(["the river rose in the night"] * 3 + ["el rio subio de noche"] * 3, ["en"] * 3 + ["es"] * 3)
    (_, half), shares = language.identify(["Το ποτάμι ανέβηκε", "the river ποτάμι"], model)
    assert shares[0] == 0 and half == "en" and shares[1] == pytest.approx(8 / 14)


def test_word_ids_do_not_depend_on_the_texts_beside():
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(8)
    parts = ["<|endoftext|>", "<|STARTOFTEXT|>", "<|startoftext|>", "<|", "é", "River", "it's", "12", " ", "\u00a0", "\u2028", "\t", "\x85", "漢字", "İ", "!?", "ﬁ"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(9))) for _ in range(4_000)] + ["é<|endoftext|>", "a\u00a0b"]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    for size in (1, 7, len(texts)):  # in batches of different company
        own = packing._WordIds(path)
        got = [np.frombuffer(ids, dtype="<u4").tolist() for i in range(0, len(texts), size) for ids in own.of(texts[i : i + size])]
        assert got == expected


LONG = "The river rose in the night and by morning the lower fields lay under water."


def test_page_text_with_signs_in_attributes():
    for image in ("<img alt='a > b' src=x>", '<img alt="x > y > z">', "<img title=it's>", "<img alt = '>'/>"):
        assert html_text.main_text(f"<article><h1>A</h1><p>{LONG}{image}</p><p>{LONG}</p></article>") == f"A\n{LONG}\n{LONG}"


def test_page_text_with_end_tags_left_out():
    page = f"<article><h1>A</h1><p>{LONG}<p class='ad'>Buy now<p>{LONG}<ul><li>{LONG}<li class='ad'>Buy<li>{LONG}</ul>"
    assert html_text.main_text(page) == f"A\n{LONG}\n{LONG}\n{LONG}\n{LONG}"
    cells = f"<table><tr><td>{LONG}<td class='ad'>Buy<tr><td>{LONG}</table>"
    assert html_text.main_text(f"<article><p>{LONG}{cells}</article>") == f"{LONG}\n{LONG}\n{LONG}"
    nested = f"<ul><li class='ad'>Buy<ul><li>this</ul>now<li>{LONG}</ul>"
    assert html_text.main_text(f"<article><h1>A</h1>{nested}</article>") == f"A\n{LONG}"


def test_page_text_keeps_the_title_in_an_articles_header():
    header = "<header><h1>River <b>rises</b></h1><p class='byline'>By the editors</p></header>"
    assert html_text.main_text(f"<header><h1>Valley News</h1></header><article>{header}<p>{LONG}</p></article>") == f"River rises\n{LONG}"


def test_page_text_of_large_broken_pages_takes_seconds():
    many = 5_000_000
    began = time.monotonic()
    for part in ("<a ", "<div></span>", "<div class=ad>a b ", "<p>", "<a b='", "<!-", "<script", "</", "<li><p>", "<table><td>", "<svg ", "<"):
        html_text.main_text(part * (many // len(part) // 12))
        html_text.main_text(part * (many // len(part) // 12) + ">")
    assert time.monotonic() - began < 60


def test_licenses():
    found = licenses.find_licenses("Some code. Licensed under the Apache\nLicense, version 2.0! More. Released under the MIT License.")
    assert [f["license"] for f in found] == ["Apache-2.0", "MIT"]
    assert licenses.find_licenses("A driving license is needed under the bridge.") == []


def test_related_licenses_get_their_own_names():
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = licenses._BSD + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR 'AS IS'"
    notices = {
        gnu.format("program", "General Public License", "2"): "GPL-2.0",
        gnu.format("library", "Lesser General Public License", "2.1"): "LGPL-2.1",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-Share Alike 3.0 Unported License.": "CC-BY-SA-3.0",
        "Released under the MIT Licence.": "MIT",
        bsd: "BSD-2-Clause",
        bsd.replace("THIS", licenses._BSD_NAMES + "THIS"): "BSD-3-Clause",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "Made available under the terms of the Eclipse Public License 2.0": "EPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
    }
    assert {text: [f["license"] for f in licenses.find_licenses(f"Some code. {text} More.")] for text in notices} == {t: [n] for t, n in notices.items()}
    assert licenses.find_licenses("Released under the Old House License.") == []


def test_identifiers_and_headings_name_their_license():
    named = {f"// SPDX-License-Identifier: {key}\nint main() {{ return 1; }}": key for key, _ in licenses.TEMPLATES if " " not in key}
    assert len(named) > 40
    named |= {
        "License: Apache-2.0": "Apache-2.0",
        "License: GPLv3": "GPL-3.0",
        "## License\n\nMIT License": "MIT",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc.": "LGPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nCopyright (C) 1989, 1991 Free Software Foundation, Inc.": "GPL-2.0",
        "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/": "Apache-2.0",
    }
    assert {text: [f["license"] for f in licenses.find_licenses(text)] for text in named} == {text: [key] for text, key in named.items()}
    for text in ("Eine License mit Folgen.", "The GNU General Public License version 3 is long.", "SPDX-License-Identifier: none"):
        assert licenses.find_licenses(text) == []


def test_languages_and_spans():
    en, de = "the river was high and the road was closed", "der Fluss war hoch und die Straße war gesperrt"
    model = language.train([en, de], ["en", "de"])
    assert language.identify([en, de, "", "123"], model)[0] == ["en", "de", "und", "und"]
    assert [lang for *_, lang in language.language_spans(f"{en} {en} {de} {de}", model)] == ["en", "de"]


def test_many_languages(spark, monkeypatch):
    names = [f"l{i:03}" for i in range(230)]
    texts = [" ".join(chr(0x4E00 + 40 * i + k) * 3 for k in range(20)) for i in range(230)]
    table = spark.createDataFrame([(i, t, n, "s", None) for i, (t, n) in enumerate(zip(texts, names))], SCHEMA)
    model = language.fit_languages(table)
    assert model.languages == names
    assert language.identify(texts, model)[0] == names
    monkeypatch.setattr(language, "HELD_SCORES", 50_000)
    assert language.identify(texts, model)[0] == names


def test_toxicity_reaches_unseen_spellings():
    rng = random.Random(2)
    plain = ["".join(rng.choice(["ra", "to", "mi", "len", "sor"]) for _ in range(3)) for _ in range(300)]
    texts, labels = [], []
    for i in range(300):
        words = rng.choices(plain, k=30)
        if i % 3 == 0:
            words[rng.randrange(30)] = "blockhead" + rng.choice(["s", "ed", "y", ""])
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.train(texts, labels)
    clean = [" ".join(rng.choices(plain, k=30)) for _ in range(200)]
    seen, misspelt = toxicity.score_texts([f"{clean[0]} blockheads", f"{clean[1]} bl0ckheads!"], model)
    assert seen >= 0.3
    assert misspelt > np.quantile(toxicity.score_texts(clean, model), 0.99)


def test_odd_rows_and_empty_tables(spark, docs):
    model = language.train([], [])
    none = docs.limit(0)
    toxic = toxicity.train([], [])
    steps = [
        lambda d: language.identify_languages(d, model), lambda d: toxicity.score_toxicity(d, toxic), licenses.scan_licenses,
        exact_dedup.exact_duplicates, quality.judge, repeats.remove_repeats, simhash.near_duplicate_groups,
    ]
    for step in steps:
        assert step(none).count() == 0
        assert step(spark.createDataFrame(ODD, SCHEMA)).count() == len(ODD)
