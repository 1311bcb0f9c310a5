"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter, defaultdict

from shopworks.llm import collocations
from shopworks.llm.collocations import mine_collocations

SCHEMA = "text string, lang string, rank int, f long, phrase string"


def count_everything(rows, min_count, top):
    """The expected collocations, from a count of all phrases in memory."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(6):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - max(size, 1) + 1))
    expected = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {q[i:j] for q, b in phrases.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                   if j - i < len(q) and b >= f[q[i:j]]}
        scored = []
        for p in phrases.keys() - covered:
            score, k = min((1000 * f[p] * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        expected += [(lang, i, p.decode(), -a, left, right, f[()], -score)
                     for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(expected)


def made_up_rows():
    rng = random.Random(3)
    words = ["the", "The", "of", "New", "york", "é", "straße", "a b", "x\x1cy", "city", "in-the"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(rng.randint(0, 120)))
             for _ in range(60)]
    texts += ["so it goes"] * 9 + ["na na na na na na", "", " \t", None, "!?", "word " * 3000]
    return [(text, ["en", "de", None, "und"][i % 4]) for i, text in enumerate(texts)]


def test_collocations_against_full_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PART_BYTES", 100)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, 2, "clash") for r in rows], SCHEMA).repartition(5)
    for min_count, top in ((2, 2000), (5, 7)):
        found = sorted(map(tuple, mine_collocations(docs, min_count=min_count, top=top).collect()))
        assert found == count_everything(rows, min_count, top)


def test_counts_handed_on_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "COUNTED_BYTES", 1)
    monkeypatch.setattr(collocations, "HELD_BYTES", 2000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, 2, "clash") for r in rows], SCHEMA).repartition(30)
    assert sorted(map(tuple, mine_collocations(docs, min_count=3).collect())) == count_everything(rows, 3, 2000)


def test_common_phrases_are_not_reported_by_every_partition(spark):
    partitions = 10 * spark.sparkContext.defaultParallelism
    texts = spark.createDataFrame([("en", "so it goes on")] * 2 * partitions, "lang string, text string").repartition(partitions)
    all_frequent = b"\xff" * (collocations.WORD_BITS // 8), b"\xff" * (collocations.PHRASE_BITS // 8)
    prefixes = 6
    assert collocations.count_in_tasks(texts, all_frequent, 5).count() <= prefixes * spark.sparkContext.defaultParallelism
    assert {r.f for r in collocations.count_phrases(texts, all_frequent, 5).collect()} == {2 * partitions}


def test_scores_beyond_64_bits(spark):
    phrases = spark.createDataFrame([("en", "", 0, 98_765_432_109_876_543), ("en", "a", 1, 123_456_789_012_347),
                                     ("en", "b", 1, 234_567_890_123_456), ("en", "a b", 2, 123_456_789_012_345)],
                                    "lang string, phrase string, words int, f long")
    row = collocations.weakest_cuts(phrases).first()
    assert row.score == 1000 * row.a * row.n // (row.l * row.r)


def test_no_texts(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_collocations(spark.createDataFrame([(None, None, 1, 2, "")], SCHEMA)).count() == 0
