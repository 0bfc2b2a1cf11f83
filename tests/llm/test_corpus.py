"""Corpus operators against plain Python versions, on small tables with odd rows."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm.automaton import compiled, scan
from vigil.llm.components import components
from vigil.llm.fingerprints import fingerprint_robustness
from vigil.llm.language import fit_languages, predicted_language
from vigil.llm.license_lookup import find_licenses, notices
from vigil.llm.nearest_vectors import nearest_vectors
from vigil.llm.repeated_passages import remove_repeated_passages
from vigil.llm.secret_scan import masked, secret_spans
from vigil.llm.sequence_packing import configurations, pack_documents
from vigil.llm.similar_documents import similar_documents
from vigil.llm.storage import shared_folder
from vigil.llm.subwords import SubwordModel, decoded, encoded
from vigil.llm.warc import archive_pages, read_records

rnd = random.Random(5)
WORDS = ["".join(rnd.choices("abcdefghilmnoprstu", k=rnd.randint(2, 8))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> dict:
    """Copies, a near copy, a shared passage, and odd rows: null, empty, blank, short, without blanks."""
    passage = prose(60, 99)
    rows = {i: prose(80 + i, i) for i in range(12)}
    rows |= {20: rows[3], 21: rows[3], 22: rows[5] + " extra", 23: prose(9, 1) + " " + passage + "\n" + prose(30, 2),
             24: passage.upper(), 25: prose(5, 3) + "\t" + passage, 30: None, 31: "", 32: " \n\t ", 33: "One two", 34: "one TWO",
             35: "é▁ñ " * 3, 36: "x" * 5000, 37: "a " * 3000}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, size string, component long").repartition(5)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_match_a_plain_search(docs, texts):
    first, want = {}, {}
    for i, t in sorted(texts.items()):
        w = split(t)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    for i, t in texts.items():
        w = split(t)
        gone = {x for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for x in range(k, k + 50)}
        want[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    out = remove_repeated_passages(docs)
    assert out.columns == [*docs.columns, "n_words", "n_removed"]
    got = {r.doc_id: (r.n_words, r.n_removed, split(r.text)) for r in out.collect()}
    assert got == want
    assert want[25][1] == 60 and want[20][1] == len(split(texts[3]))


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(docs, texts, n, percent):
    sets = {}
    for i, t in texts.items():
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in split(t)]
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, n, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(90, 80)], "a long, b long"))
    got = {r.node: r.component for r in components(edges, shared_folder(spark), "chain").collect()}
    assert got == {i: 0 for i in range(61)} | {80: 80, 90: 80}


def test_packing_gives_every_piece_one_place(docs, texts):
    from tokenizers import Tokenizer

    size = 64
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_documents(docs, size=size).collect()
    for i, t in texts.items():
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = [ids[k:k + size] for k in range(0, len(ids), size)]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in own] == [
            (k, k * size, len(x), zlib.crc32(x.tobytes())) for k, x in enumerate(pieces)]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= size
    assert len(filled) <= sum(filled.values()) / size * 1.1 + 1


def test_configurations_cover_the_histogram():
    histogram = np.array([0, 40, 30, 50, 20, 7, 9, 3, 2])
    used = np.zeros(9, int)
    for copies, config in configurations(histogram, 8, rounds=50):
        assert copies > 0 and sum(a * n for a, n in config.items()) <= 8
        for a, n in config.items():
            used[a] += copies * n
    assert (used == histogram).all()


def test_languages_of_unseen_texts(spark):
    # Made-up texts: two alphabets stand for two languages.
    def text(letters, seed):
        r = random.Random(seed)
        return " ".join("".join(r.choices(letters, k=r.randint(3, 7))) for _ in range(30))
    rows = [(text("abcde", i), "one") for i in range(40)] + [(text("vwxyzé", i), "two") for i in range(40)] + [(None, "one"), ("", None)]
    filters = spark.sparkContext.broadcast(fit_languages(spark.createDataFrame(rows, "text string, lang string")))
    asked = [text("abcde", 900), text("vwxyzé", 901), None, "", "12 !"]
    got = [r.p for r in spark.createDataFrame([(x,) for x in asked], "text string").coalesce(1).select(
        predicted_language(filters, "text").alias("p")).collect()]
    assert [p.lang for p in got] == ["one", "two", "und", "und", "und"]
    assert all(0 <= p.score <= 1 for p in got)


def test_every_labelled_language_is_learned(spark):
    # Made-up texts: each language has three letters of its own.
    def text(language, seed):
        letters = [chr(0x4E00 + 3 * language + k) for k in range(3)]
        return " ".join("".join(random.Random(seed + k).choices(letters, k=4)) for k in range(20))
    rows = [(text(i, 100 * k), f"l{i:02}") for i in range(40) for k in range(3)]
    filters = spark.sparkContext.broadcast(fit_languages(spark.createDataFrame(rows, "text string, lang string")))
    asked = spark.createDataFrame([(text(i, 999), f"l{i:02}") for i in range(40)], "text string, lang string").coalesce(1)
    assert asked.where(predicted_language(filters, "text")["lang"] != F.col("lang")).count() == 0


def test_automaton_finds_what_the_expressions_find():
    rules = ["ab+c", "(x|yz)[0-9]{2}", "q?r"]
    automaton = compiled(rules)
    r = random.Random(3)
    for _ in range(50):
        text = "".join(r.choices("abcxyz019qr .", k=200)).encode()
        found = 0
        for _, _, rule in scan(automaton, np.frombuffer(text, np.uint8), np.array([0, len(text)]), piece=16):
            found |= rule
        assert found == sum(1 << i for i, rule in enumerate(rules) if re.search(rule.encode(), text))


def test_secrets_are_found_and_masked(spark):
    # All credentials here are made up for the test.
    rows = [(0, 'é Password: "abcdef1" x'), (1, "token=abc secret=token: abcdefgh"), (2, "AKIA" + "A1" * 8 + " " + "0f" * 12),
            (3, None), (4, ""), (5, "no secret here")]
    df = spark.createDataFrame(rows, "id long, text string").withColumn("s", secret_spans("text"))
    got = {r.id: ([tuple(x) for x in r.s], r.m) for r in df.withColumn("m", masked("text", "s")).collect()}
    assert got[0] == ([("assign", 2, 20)], 'é [SECRET]" x')
    assert got[1] == ([], rows[1][1])
    assert got[2] == ([("access", 0, 20), ("hex", 21, 45)], "[SECRET] [SECRET]")
    assert got[3] == ([], None) and got[4] == ([], "") and got[5] == ([], "no secret here")


def test_whole_keys_and_longer_names_are_masked(spark):
    # All keys and credentials here are made up for the test.
    body = "\n".join(["MIIEé" + "Ab9+" * 15] * 40)
    key = f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"
    rows = [(f"é before\n{key}\nbetween {key}\nafter", "é before\n[SECRET]\nbetween [SECRET]\nafter"),
            (f"cut off\n{key[:900]}\n{key[:700]}", "cut off\n[SECRET]"), ("next text", "next text"),
            ("-----BEGIN PGP PRIVATE KEY BLOCK-----\nabc\n-----END PGP PRIVATE KEY BLOCK-----.", "[SECRET]."),
            ("-----BEGIN PUBLIC KEY-----\nabc\n-----END PUBLIC KEY-----",) * 2,
            ("aws_secret_access_key = wJal/Utn+EMI\nx", "aws_[SECRET]\nx"), ('{"secretKey": "abc123xyz"}', '{"[SECRET]"}'),
            ("the secretary: somebody",) * 2]
    df = spark.createDataFrame(rows, "text string, want string").coalesce(1).withColumn("s", secret_spans("text"))
    for r in df.withColumn("m", masked("text", "s")).collect():
        assert r.m == r.want


def test_secrets_of_random_and_long_texts(spark):
    # All credentials here are made up for the test.
    r = random.Random(5)
    parts = ["é", "漢", " ", "\n", "token=", "API_KEY: '", "abc123", "0f" * 13, "AKIA" + "B7" * 9, "password", '"', "x.y/"]
    texts = ["".join(r.choices(parts, k=r.randrange(60))) for _ in range(300)]
    texts += ["é token=abcdefg" * 20_000, "é" + "x. " * 200_000 + "secret=abcdef", ("é" * 30 + "\n" + "0f" * 12) * 20_000]
    name = r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
    plain = [("assign", name + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", secret_spans("text").alias("s"))
    for row in df.collect():
        got = [tuple(s) for s in row.s if s.kind in ("assign", "access", "hex")]
        want = sorted((m.start(), i, kind, m.end()) for i, (kind, rule, value, least) in enumerate(plain)
                      for m in re.finditer(rule, texts[row.id]) if len(m[value]) >= least)
        assert got == [(kind, a, b) for a, _, kind, b in want]


def test_nearest_vectors_match_all_products(spark):
    r = np.random.default_rng(1)
    rows = [(i, [float(x) for x in r.integers(-4, 5, 6)]) for i in range(300)] + [(i, [1.0] * 6) for i in range(300, 340)]
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {(x.query_id, x.rank): (x.vec_id, x.score) for x in nearest_vectors(df, df.where("vec_id % 20 = 0"), k=5).collect()}
    for i, v in rows:
        if i % 20 == 0:
            best = sorted((-int(np.dot(v, w)), j) for j, w in rows if j != i)[:5]
            assert [got[i, k + 1] for k in range(5)] == [(j, -s) for s, j in best]
    assert len(got) == 17 * 5


def test_licenses_ignore_how_they_are_typed(spark):
    from pathlib import Path

    import vigil.llm

    mit = (Path(vigil.llm.__file__).parent / "licenses" / "MIT.txt").read_text()
    rows = [(1, "Copyright (c) 2020 A. Author\n\n" + mit.upper().replace(",", " ,")), (2, "text\nreleased under the MIT licence\nmore"),
            (3, None), (4, "nothing")]
    got = {r.doc_id: (r.license, r.notices) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}


def test_licenses_in_full_and_by_short_names(spark):
    from pathlib import Path

    import vigil.llm

    folder = Path(vigil.llm.__file__).parent / "licenses"
    full = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    lines = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "CC BY-SA 3.0": "CC-BY-SA-3.0", "Released under the Apache License 2.0": "Apache-2.0",
             "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "CC-BY-NC-ND-4.0"}
    rows = [((folder / f"{x}.txt").read_text(), x, None) for x in full] + [(f"text\n{x}\nmore", None, y) for x, y in lines.items()]
    docs = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r for r in find_licenses(docs).collect()}
    for i, (_, whole, line) in enumerate(rows):
        assert got[i].license == whole
        assert whole or got[i].notices == [line]


def test_notices_within_and_over_lines(spark):
    gnu = ("{0} This program is free software; you can redistribute it and/or modify\n{0} it under the terms of the GNU General Public License as\n"
           "{0} published by the Free Software Foundation; either version {1} of the\n{0} License, or (at your option) any later version.\n{0}\n{0} More.")
    rows = {
        'Licensed under the Apache License, Version 2.0 (the "License");': ["Apache-2.0"],
        '/*\n * Copyright 2020 A. Holder\n *\n * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use': ["Apache-2.0"],
        "# Some tool.\n" + gnu.format("#", 2): ["GPL-2.0"], gnu.format("//", 3): ["GPL-3.0"],
        "A story. Licensed under CC BY 4.0. The end.": ["CC-BY-4.0"],
        "One. This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. Two.": ["MPL-2.0"],
        "This project is licensed under the terms of the MIT license.": ["MIT"],
        "Nobody was licensed under the old law. He had a license.": [], "": []}
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {r.doc_id: r.notices for r in find_licenses(docs).collect()} == dict(enumerate(rows.values()))


def test_every_known_notice_is_found(spark):
    known = notices()
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(known)], "doc_id long, text string")
    for r in find_licenses(docs).collect():
        assert known[r.doc_id][0] in r.notices, known[r.doc_id]


def test_licenses_are_known_however_they_are_wrapped_and_titled(spark):
    import textwrap
    from pathlib import Path

    import vigil.llm

    rows = []
    for path in sorted((Path(vigil.llm.__file__).parent / "licenses").glob("*.txt")):
        title, *body = path.read_text().split("\n\n")
        for width in (60, 70, 79):
            # Lines of a holder stand alone in every copy.
            text = "\n\n".join(x if "Copyright (" in x or "Copyright [" in x else textwrap.fill(x, width) for x in body)
            rows += [(path.stem, text), (path.stem, f"{title}\n\nCopyright (c) 2020, A. Author\nAll rights reserved.\n\n{text}"),
                     (path.stem, f"Copyright Example, Inc. and contributors\n\n{text}")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.license for r in find_licenses(docs).collect()}
    assert [(i, got[i]) for i in sorted(got)] == [(i, name) for i, (name, _) in enumerate(rows)]


def test_subwords_decode_to_the_same_text(docs, texts):
    import sentencepiece

    ids = docs.select("doc_id", encoded("text", "doc_id", dropout=0.3).alias("ids"))
    rows = {r.doc_id: r for r in ids.withColumn("back", decoded("ids")).collect()}
    assert {i: r.back for i, r in rows.items()} == texts
    assert rows[20].ids != rows[21].ids
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own, model = SubwordModel(path), sentencepiece.SentencePieceProcessor(model_file=path)
    assert all(own.encode(t) == model.encode(t) for t in texts.values() if t and "▁" not in t)


def test_subwords_of_a_text_do_not_depend_on_the_texts_beside_it(docs, texts):
    own = SubwordModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = docs.select("doc_id", encoded("text", "doc_id", dropout=0.3).alias("ids")).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: None if t is None else own.encode(t, i, dropout=0.3) for i, t in texts.items()}


def test_subwords_keep_no_words_in_memory():
    own = SubwordModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    own.encode("one two")
    tracemalloc.start()
    try:
        for i in range(10):
            own.encode(" ".join(f"w{i}x{k}" for k in range(3000)), dropout=0.1)
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_archives_return_every_page(spark):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "e", None)]
    folder = shared_folder(spark)
    archives = archive_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in read_records(archives).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}


def test_fingerprints_compare_neighbours(docs, texts):
    got = {r.doc_id: r for r in fingerprint_robustness(docs).collect()}
    order = sorted(texts, reverse=True)
    for i, j in zip(order, order[1:] + order[:1]):
        own, following = texts[i] or "", texts[j] or ""
        third = len(own) // 3
        assert got[i].edited == own[:len(own) - third] + following[:third]
    assert got[20].fingerprint == got[21].fingerprint == got[3].fingerprint
    assert got[21].near_next == 1.0 and got[7].near_edited > 0.4 > got[7].near_next


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert remove_repeated_passages(docs).count() == similar_documents(docs).count() == pack_documents(docs).count() == 0
    assert find_licenses(docs).count() == fingerprint_robustness(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest_vectors(vectors, vectors).count() == 0
    assert fit_languages(docs).languages == []
