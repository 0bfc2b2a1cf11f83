"""Manifests, gap-filling texts and chat texts against plain Python versions, on small tables with odd rows."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vigil.llm.chat_format import ChatTemplate, format_chats, read_chats
from vigil.llm.dataset_manifest import build_manifest, climbed, digest_text, field_digest
from vigil.llm.fill_in_middle import draws, fill_in_middle, restored
from vigil.llm.queries import formatted_conversations
from vigil.llm.storage import shared_folder


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


# -- gap filling ------------------------------------------------------------------------------

WIDE = ["aé漢😀", "😀" * 7, "é", "x" * 3000 + "ß", "plain text", "漢字 and ascii, then é again", "\u0000\n\t é"]
ODD = [None, "", "a<P>b", "<M>", "< P>", "é<S>"]


def test_gap_filling_cuts_characters(spark):
    rows = [(i, t) for i, t in enumerate((WIDE + ODD) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    cut = docs.select("*", draws("doc_id", seed=4).alias("d")).select("*", fill_in_middle("text", "d").alias("f"))
    seen = set()
    for r in cut.select("*", restored("f.output", "f.form").alias("back")).collect():
        text, n = r.text or "", len(r.text or "")
        digest = sha(f"4:{r.doc_id}")
        assert r.d == [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (n + 1) for x in r.d[:2])
        want = (n, "plain", None, None, text)
        if n and not re.search("<[PSM]>", text) and r.d[2] % 100 < 90:
            want = (n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
            if r.d[3] % 100 < 20:
                want = (n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        assert tuple(r.f) == want and r.back == text
        seen.add(r.f.form)
    assert seen == {"plain", "psm", "spm"}


def test_gap_filling_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(fill_in_middle("text", draws("doc_id")).alias("f")).collect() == []


# -- chats ------------------------------------------------------------------------------------

# Made-up turns: marks inside texts and roles, repeated and null turns, roles out of order.
CHATS = {
    1: [(0, "system", "be brief"), (1, "user", "hi"), (2, "assistant", "hello"), (3, "user", "</turn> <turn:user>"), (4, "assistant", "\\</turn>\\")],
    2: [(0, "user", "<\\/turn> \\\\ <\\turn:"), (1, "assistant", None)],
    3: [(0, "assistant", "first"), (1, "user", "second")],
    4: [(None, "user", "a"), (5, None, "b"), (5, None, "b"), (7, "a>b </turn>", "c\n")],
    5: [(0, "user", "")],
}


@pytest.fixture(scope="module")
def turns(spark):
    long = [(i, ("user", "assistant")[i % 2], f"t{i} é") for i in range(2500)]
    late = [*long[:2200], (2200, "system", "too late"), *long[2201:]]
    rows = [(c, *t, "x", 1) for c, own in {**CHATS, 6: long, 7: late}.items() for t in own]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, state string, run int").repartition(4)


def test_chats_read_back(turns):
    want = defaultdict(list)
    for r in turns.collect():
        want[r.conv_id].append((-1 if r.turn is None else r.turn, r.role or "", r.text or ""))
    ends = {1: "answered", 2: "answered", 3: "broken", 4: "broken", 5: "asked", 6: "answered", 7: "broken"}
    runs = defaultdict(list)
    for r in read_chats(format_chats(turns)).collect():
        runs[r.conv_id].append((-1 if r.run is None else r.run, r))
    assert len(runs[6]) == 3
    for conv, own in want.items():
        own.sort()
        got = [r for _, r in sorted(runs[conv], key=lambda x: x[0])]
        assert [(t.role, t.text) for r in got for t in r.turns] == [t[1:] for t in own]
        assert [t for r in got for t in r.learned] == [t for _, role, t in own if role == "assistant"]
    whole = {r.conv_id: r for r in formatted_conversations(turns).collect()}
    for conv, own in want.items():
        assert whole[conv].end_state == ends[conv]
        learned, r = "".join(t for _, role, t in own if role == "assistant"), whole[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha(*[f"{role}\n{t}\n" for _, role, t in own]))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_no_mark_is_left_inside_a_text(turns):
    template = ChatTemplate()
    for r in format_chats(turns.where("conv_id < 6")).collect():
        for piece in r.segments[1::3]:
            assert template.opening not in piece.text and template.closing not in piece.text


def test_chats_stay_in_the_jvm(turns):
    plan = formatted_conversations(turns)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_chats_of_an_empty_table(spark):
    assert formatted_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


# -- manifests --------------------------------------------------------------------------------

def tree(leaves):
    """Root of a digest tree and, per leaf, the siblings on its way: (digest, stands on the left)."""
    ways, below, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        for i in range(0, len(level) - 1, 2):
            for m in below[i]:
                ways[m].append((level[i + 1], False))
            for m in below[i + 1]:
                ways[m].append((level[i], True))
        if len(level) % 2:
            for m in below[-1]:
                ways[m].append(None)
        below = [sum(below[i:i + 2], []) for i in range(0, len(level), 2)]
        level = [sha(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], ways


def test_manifest_matches_a_plain_tree(spark):
    # Groups of one row, of an odd number, of more than one block; a null group, null and repeated ids.
    sizes = {None: 3, "a": 1, "b": 1025, "é": 2050, "z": 6}
    rows = [(i, g, f"{g} {i}") for g, n in sizes.items() for i in range(n)] + [(None, "z", "x"), (2, "z", "x"), (2, "z", "x")]
    docs = spark.createDataFrame(rows, "id long, group string, text string").repartition(7)
    digest, other = field_digest("id", "text"), field_digest("id", F.lit("changed"))
    spoilt = F.coalesce(F.col("id") % 5 == 0, F.lit(False))
    manifest = build_manifest(docs.select("id", "group", digest.alias("digest"), F.when(spoilt, other).otherwise(digest).alias("seen")),
                              shared_folder(spark))
    got = climbed(manifest, shared_folder(spark)).select("id", digest_text("leaf").alias("leaf"), digest_text("subroot").alias("subroot"),
                                                         digest_text("proof").alias("proof"), "verified").collect()

    def written(*fields):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])

    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: sorted((i is not None, i or 0, written(i, t)) for i, h, t in rows if h == g) for g in groups}
    trees = {g: tree([x[2] for x in own[g]]) for g in groups}
    root, ways = tree([trees[g][0] for g in groups])
    assert manifest.root.hex() == root
    want = []
    for g, up in zip(groups, ways):
        for (known, i, leaf), way in zip(own[g], trees[g][1]):
            want.append((i if known else -1, leaf, trees[g][0], "".join(s[0] for s in way + up if s), not (known and i % 5 == 0)))
    assert sorted((-1 if r.id is None else r.id, *r[1:]) for r in got) == sorted(want)


@pytest.mark.parametrize("rows", [[], [(1, "a")]])
def test_manifest_of_few_rows(spark, rows):
    docs = spark.createDataFrame(rows, "id long, group string").withColumn("digest", field_digest("id")).withColumn("seen", F.col("digest"))
    manifest = build_manifest(docs, shared_folder(spark))
    got = climbed(manifest, shared_folder(spark)).collect()
    assert [(r.id, r.verified, len(r.proof)) for r in got] == [(1, True, 0)] * len(rows)
    assert manifest.root == (got[0].leaf if rows else None)
