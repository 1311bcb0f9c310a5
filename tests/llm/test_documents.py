"""Operators on documents against plain Python over small made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from shopworks.llm import mixing, packing, quality, simhash, suffixes, toxicity
from shopworks.llm.common import word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, key string, epochs int, _cut int"


def made_up_texts():
    """Invented prose with copies, near copies, shared passages, odd white space and empty texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(60)
    texts = [prose(rng.randint(1, 300)) for _ in range(30)]
    texts += [texts[0], texts[1] + " end", texts[2].upper(), f"{prose(40)}\n{passage}\n{prose(9)}", f"{passage} {prose(50)}",
              "x" * 900, "ab" * 300, "one line\n" * 60, "", " \t\n ", None, None, "two words", prose(40_000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", [None, "a", "b"][i % 3], 0, 1, "k", 7, 8) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[5], rows[36]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_are_cut_to_the_byte(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, text in rows:
        covered = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                covered[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, c in zip(text, covered, strict=True) if not c)
        expected[doc_id, len(text), sum(covered), len(re.findall(b"\1+", covered)), kept] += 1
    found = suffixes.remove_repeats(docs, batches=3).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected


def test_index_levels_merge_geometrically(docs):
    index = suffixes.SuffixIndex()
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    ranks = []
    for _ in range(4):
        index.add(texts.filter("id < 5"))
        ranks.append(sorted(index.levels))
    assert ranks == [[0], [1], [0, 1], [2]]


def test_near_copies_against_all_pairs(docs):
    prints = {}
    for row in docs.collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[row.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    smallest = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    smallest[a] = min(smallest[a], smallest[b])
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == {
        i: (prints[i], smallest[i]) for i in prints}


@pytest.mark.parametrize("crowd", [0, 2, 6, 1000])
def test_fingerprint_links_within_two_bits(spark, crowd):
    """Whether halves are shared by few or many fingerprints, no link is lost."""
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = {v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in base for k in range(5)}
    values |= {base[0] ^ (1 << b) for b in range(32)} | {base[1] ^ (1 << 40) ^ (1 << b) for b in range(0, 64, 3)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.linked_fingerprints(rows, crowd).collect()
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        root[find(a)] = find(b)
    close = [(a, b) for a in signed for b in signed if ((a ^ b) % (1 << 64)).bit_count() <= 2]
    assert all(find(a) == find(b) for a, b in close)
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in links)


def test_mix_meets_every_target(docs):
    mixed = mixing.mix_sources(docs, word_count(F.col("text"))).collect()
    assert len(mixed) == docs.count() and mixed[0].epochs == 7
    sizes, targets, taken = Counter(), {}, Counter()
    for r in mixed:
        assert r.mix_size == len(WORD.findall(r.text or "")) and r.mix_size * r.mix_copies + r.mix_part <= 3 * r.mix_size
        sizes[r.source] += r.mix_size
        targets[r.source] = r.mix_target
        taken[r.source] += r.mix_size * r.mix_copies + r.mix_part
    weights = {"a": 1, "b": 2, None: 3}
    level, full = sum(sizes.values()), set()
    while True:
        share = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        over = {s for s in weights if s not in full and share * weights[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for s, w in weights.items():
        assert targets[s] == pytest.approx(3 * sizes[s] if s in full else share * w)
        assert abs(taken[s] - targets[s]) <= 2
    assert level == pytest.approx(sum(targets.values()))


def test_documents_are_taken_whole(spark):
    rows = [(1, " one  two\nthree ", 2, 2, 3), (2, "a b c", 0, 1, 3), (3, "d", 1, 0, 1)]
    mixed = spark.createDataFrame(rows, "doc_id long, text string, mix_copies int, mix_part long, mix_size long")
    taken = mixing.taken_documents(mixed, ["doc_id", "text"]).collect()
    assert Counter(map(tuple, taken)) == {rows[0][:2]: 3, rows[2][:2]: 1}


def test_packing_bounds_are_optimal():
    from itertools import combinations

    import numpy as np
    lengths, counts = np.array([1, 2, 5, 9, 10, 30]), np.array([5, 1, 8, 3, 1, 2])
    padding = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts, strict=True))
    for k in (1, 2, 3, 6, 9):
        found = packing.best_bounds(lengths, counts, lengths * counts, k)
        assert padding(found) == min(padding((*c, 30)) for c in combinations(lengths[:-1], min(k, 6) - 1))


def test_one_long_text_does_not_coarsen_the_other_buckets(spark):
    lengths = [*range(10, 410, 10)] * 5 + [1_000_000]
    table = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n long")
    rows = packing.pack(table, F.col("n"), buckets=41).collect()
    assert len(rows) == len(lengths) and all(r.padded_length == r.length for r in rows)


def test_packing_bounds_over_many_lengths():
    import numpy as np
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 64, 150):
        lengths, counts = np.sort(rng.choice(5_000, n, replace=False)), rng.integers(1, 50, n)
        least = [0] + [np.inf] * n
        for k in range(1, 7):
            least = [0] + [min(least[i] + int((counts[i:j] * (lengths[j - 1] - lengths[i:j])).sum()) for i in range(j))
                           for j in range(1, n + 1)]
            bounds = np.array(packing.best_bounds(lengths, counts, lengths * counts, k))
            assert len(bounds) <= k
            assert (counts * (bounds[np.searchsorted(bounds, lengths)] - lengths)).sum() == least[n]


def test_packing_fills_batches(docs):
    rows = packing.pack(docs, word_count(F.col("text")), buckets=4, token_budget=600).collect()
    assert len(rows) == docs.count()
    batches = defaultdict(list)
    for r in rows:
        assert r.length <= r.padded_length
        batches[r.bucket, r.batch].append(r)
    for batch in batches.values():
        assert sorted(r.slot for r in batch) == list(range(len(batch)))
        assert len(batch) == 1 or len(batch) * batch[0].padded_length <= 600


def test_quality_measures_and_frequent_lines(spark, docs):
    for r in quality.rate_documents(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        text = r.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    body = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    notice = " ".join(f"notice{k}" for k in range(70))
    rows = [(i, f"{body(i)}\n{notice if i < 4 else ''}", "a" if i < 6 else "b") for i in range(9)]
    # digits do not tell lines apart, so the bodies need letters of their own
    rows = [(i, re.sub(r"\d", lambda m: "abcdefghij"[int(m[0])], t), s) for i, t, s in rows]
    rated = quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=3)
    assert {r.doc_id: (r.n_frequent_words, r.kept) for r in rated.collect()} == {
        i: (70, False) if i < 4 else (0, True) for i in range(9)}


def test_frequent_lines_follow_the_size_of_the_host(spark):
    letters = lambda i: "".join("abcdefghij"[int(c)] for c in str(i))
    body = lambda i: " ".join(f"{letters(i)}x{letters(k)}" for k in range(60))
    notice = " ".join(f"notice{letters(k)}" for k in range(70))
    # the notice stands in 12 of 20 documents of one host and in 110 of 2,500 of the other
    rows = [(i, f"{body(i)}\n{notice if i < 12 or 20 <= i < 130 else ''}", "small" if i < 20 else "large") for i in range(2_520)]
    rated = quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in rated if r.n_frequent_words} == {r.doc_id for r in rated if not r.kept} == set(range(12))


def test_grammar_weighs_clauses():
    grammar = toxicity.Grammar()
    weight = lambda text: grammar.measures(text)[0]
    # made up for the test
    aimed, bare = weight("You are an idiot."), weight("Idiot.")
    assert aimed > bare > weight("They said: no. He wrote idiot.") > 0
    assert weight("You are not an idiot.") < bare
    assert weight("He said: you are an idiot.") == weight("He said you are an idiot.") < bare
    assert weight("You aren't an idiot.") == weight("You are not a complete idiot.") == weight("You are not an idiot.")
    assert weight("I will kill you.") > weight("The frost will kill grass.")
    assert weight("A quiet day") == weight("") == weight(None) == 0


def test_toxicity_learned_on_other_rows(spark):
    # made up for the test: "grumf" with any ending marks the texts labelled toxic
    rng = random.Random(1)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("aeioustrn", k=5)) for _ in range(20)]
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(20)] = "grumf" + rng.choice(["", "en", "ily", "ous"])
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "id long, text string, toxic int")
    grammar = toxicity.learn_grammar(table.select("id", "text"), table.filter("id < 300").select("id", "toxic"))
    scored = toxicity.score_toxicity(table.filter("id >= 300"), grammar).collect()
    assert sum((r.toxicity >= 0.5) == r.toxic for r in scored) >= 98


def test_copies_of_one_text_are_no_evidence(spark):
    # made up for the test: one toxic text was copied often, with small changes; "blork" says nothing by itself
    rng = random.Random(2)
    prose = lambda: ["".join(rng.choices("aeioustrn", k=5)) for _ in range(30)]
    copied = prose()
    rows = [(" ".join([*copied, "blork", str(i)]), 1) for i in range(40)] + [(" ".join([*prose(), "grumf"]), 1) for _ in range(40)]
    rows += [(" ".join(prose()), 0) for _ in range(300)]
    terms = toxicity.learned_terms(spark.createDataFrame(rows, "text string, toxic int"), 5_000)
    assert "grumf" in terms and "blork" not in terms


def test_words_before_a_target_are_threats(spark):
    # made up for the test
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choices("aeioustrn", k=6)) for _ in range(10))
    rows = [(f"{prose()} blork you {prose()}", 1) for _ in range(40)] + [(prose(), 0) for _ in range(200)]
    assert toxicity.learned_terms(spark.createDataFrame(rows, "text string, toxic int"), 5_000)["blork"][0] == "threat"


def test_empty_tables(nothing):
    size = word_count(F.col("text"))
    grammar = toxicity.learn_grammar(nothing.select("id", "text"), nothing.select("id", F.lit(1).alias("toxic")))
    for result in (suffixes.remove_repeats(nothing), simhash.near_duplicates(nothing), mixing.mix_sources(nothing, size),
                   packing.pack(nothing, size), quality.rate_documents(nothing), toxicity.score_toxicity(nothing, grammar)):
        assert result.collect() == []


def test_rows_without_ids(spark):
    long = " ".join(hashlib.sha256(bytes([i])).hexdigest() for i in range(9))
    rows = spark.createDataFrame([(None, long, None), (3, long, None), (None, None, "a")], "doc_id long, text string, source string")
    assert {(r.doc_id, r.component_id) for r in simhash.near_duplicates(rows).collect()} == {(None, 3), (3, 3), (None, None)}
    assert sorted(r.n_removed for r in suffixes.remove_repeats(rows).collect()) == [0, 0, len(long)]
    assert quality.rate_documents(rows).count() == 3
    assert mixing.mix_sources(rows, word_count(F.col("text"))).count() == 3
    assert packing.pack(rows, word_count(F.col("text"))).count() == 3
