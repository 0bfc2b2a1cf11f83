"""Every stage of the corpus pipeline on a small corpus with planted rows."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from vigil.llm.language import fit_languages, predicted_language
from vigil.llm.sequence_packing import pack_documents
from vigil.llm.token_ids import WordTokenizer

SYLLABLES = {"xa": "ba ke lo mi nu pa re so ti vu".split(), "xb": "schö grü wei tza pfe kno zwu dre fra ßen".split()}


def prose(lang, words, seed):
    r = random.Random(f"{lang} {seed}")
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, prose(lang, 120, i), lang) for i in range(40) for lang in [("xa", "xb")[i % 2]]]
    passage = prose("xa", 70, "passage")
    # Made-up rows: other scripts, copies, repeated and missing ids, a shared passage, a credential.
    rows += [(100, "你好世界这是一个测试文件" * 9, None), (101, "Привет мир это тест документа " * 9, "xa"), (102, None, "xa"), (103, "12 !", None),
             (104, rows[4][1], "xa"), (105, rows[5][1] + " und", None), (106, rows[6][1], "xa"), (106, rows[6][1], "xa"),
             (None, prose("xa", 90, "lost"), "xa"), (None, prose("xa", 90, "lost"), "xa"),
             (107, prose("xa", 60, 1007) + " " + passage, "xa"), (108, prose("xa", 60, 1008) + " " + passage, "xa"),
             (109, prose("xb", 60, 9) + " password = hunter2hunter2", "xb")]
    docs = [(i, t, lang, None if t is None else len(t), "x") for i, t, lang in rows]
    return spark.createDataFrame(docs, "doc_id long, text string, lang string, n_chars long, _found string").repartition(4)


def ids(docs):
    return sorted(-1 if r.doc_id is None else r.doc_id for r in docs.select("doc_id").collect())


def test_stages_in_order(spark, corpus):
    stage = dict(corpus_pipeline.STAGES)
    known = stage["language"](spark, corpus, "")
    assert ids(known) == sorted([*range(40), 104, 105, 106, 106, -1, -1, 107, 108, 109])
    assert {r.lang for r in known.where("doc_id = 105").collect()} == {"xb"}
    alone = stage["similar documents"](spark, known, "")
    assert ids(alone) == [-1, *range(40), 107, 108, 109]
    cut = stage["repeated passages"](spark, alone, "")
    text = {r.doc_id: r.text for r in cut.collect()}
    assert prose("xa", 70, "passage") in text[107] and prose("xa", 70, "passage")[:200] not in text[108]
    masked = stage["secrets"](spark, cut, "")
    assert masked.where("doc_id = 109 and text like '%hunter2%'").count() == 0 and masked.columns == corpus.columns
    packed = stage["packing"](spark, masked, "").collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in masked.collect()}


def test_texts_go_through_python_once(spark, corpus, capsys):
    for name in ("language", "secrets"):
        docs = dict(corpus_pipeline.STAGES)[name](spark, corpus, "")
        capsys.readouterr()
        docs.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1, name


def test_stages_of_an_empty_table(spark, corpus):
    docs = corpus.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").collect() == []


def test_a_language_of_one_repeated_text_is_learned(spark):
    rows = [(prose("xa", 40, i), "xa") for i in range(300)] + [(prose("xb", 40, 1), "xb")] * 9000
    docs = spark.createDataFrame(rows, "text string, lang string")
    filters = fit_languages(docs, per_language=100)
    found = docs.distinct().select("lang", predicted_language(spark.sparkContext.broadcast(filters), "text").alias("p")).collect()
    assert filters.languages == ["xa", "xb"] and all(r.p.lang == r.lang for r in found)


def test_packing_again_and_packing_copies(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    copies = spark.createDataFrame([(i, "one and the same text") for i in range(3000)], "doc_id long, text string").coalesce(1)
    for docs, rows in ((copies, 3000), (copies.limit(1), 1), (copies.limit(1), 1)):
        assert pack_documents(docs).count() == rows


def test_word_ids_equal_those_of_the_tokenizer():
    import pyarrow as pa

    own = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    r = random.Random(7)
    signs = [*"aBéÉßÿŸñ., \n\t-_#'漢😀ª×ÞİςΣ", "'s", "12", "é", "<|endoftext|>", " ", "\x85", "\x00"]
    texts = ["".join(r.choices(signs, k=r.randint(0, 14))) for _ in range(20000)] + [None, ""]
    found, first = own.encode(pa.array(texts))
    want = own._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert np.array_equal(first, np.cumsum([0, *[len(w.ids) for w in want]]))
    assert found.tolist() == [i for w in want for i in w.ids]
    with pytest.raises(ValueError):
        WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
