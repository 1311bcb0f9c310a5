"""Archives, languages, neighbours and conversations on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopworks.llm import archives, chat, language, neighbours


def page_of(record: str) -> str:
    """The page id in a record's name."""
    return record.removeprefix("<urn:page:").rpartition("-")[0]


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/\r\nx", "é" * 90_000), (2, None, "same"), (5, "http://b.example/", "same"), (6, "u", None),
             (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n0\r\n\r\n"), (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n0\r\n\r\n"), (8, "u", "")]
    table = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, payload string")
    archives.write_archives(table, str(tmp_path / "w"), segment_bytes=1_000)
    rows = {page_of(r.record_id): r for r in archives.read_pages(spark, str(tmp_path / "w")).collect()}
    assert len(rows) == 6 and not any(r.problem for r in rows.values())
    for page_id, _, html in pages:
        row = rows[str(page_id)]
        data = (html or "").encode()
        assert row.payload_bytes == len(data) and row.payload_digest == f"sha1:{archives.payload_digest(data)}"
        refers = {2: "5", 6: "8"}.get(page_id)
        assert (row.record_type, row.refers_to and page_of(row.refers_to)) == ("revisit" if refers else "response", refers)
        assert row.payload is None if refers else bytes(row.payload) == data


def test_pages_without_or_with_one_id_stay_apart(spark, tmp_path):
    pages = [(None, "u", "a"), (None, "v", "b" * 9_000), (None, "w", "d"), (3, "u", "c"), (3, "u", "c" * 9_000), (4, "u", "d")]
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"), segment_bytes=1_000)
    rows = archives.read_pages(spark, str(tmp_path / "w")).collect()
    assert not any(r.problem for r in rows)
    assert sorted((page_of(r.record_id), r.record_type, r.payload_bytes) for r in rows) == [
        ("3", "response", 1), ("3", "response", 9_000), ("4", "response", 1), ("none", "response", 1),
        ("none", "response", 9_000), ("none", "revisit", 1)]
    assert {page_of(r.refers_to) for r in rows if r.refers_to} == {"4"}


def test_damaged_archives_are_reported(spark, tmp_path):
    records = list(archives.page_records("1", "u", b"x" * 5_000, None, "2024-01-01T00:00:00Z", 1_000))
    short = list(archives.page_records("2", "u", b"y" * 50, None, "2024-01-01T00:00:00Z", 1_000))[0].replace(b"yyyy", b"yyyz", 1)
    join = lambda parts: b"".join(p + b"\r\n\r\n" for p in parts)
    (tmp_path / "gap.warc").write_bytes(join(records[:2] + records[3:]) + join([short]))
    found = {r.record_id: r.problem for r in archives.read_pages(spark, str(tmp_path)).collect()}
    assert found == {"<urn:page:1>": "segments missing", "<urn:page:2>": "digest wrong"}


def test_no_pages(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    archives.write_archives(table, str(tmp_path / "w"))
    assert archives.read_pages(spark, str(tmp_path / "w")).collect() == []
    assert language.identify_languages(table, spark.createDataFrame([("en", "the")], "lang string, text string")).collect() == []


def test_chunked_framing():
    for payload in (b"", b"a", b"\r\n0\r\n\r\n" * 3_000):
        assert archives.unchunked(archives.chunked(payload)) == payload
    with pytest.raises(ValueError):
        archives.unchunked(archives.chunked(b"abc" * 9)[:12])


def test_host_prior_decides_where_the_text_cannot(spark):
    # invented sentences
    texts = [("en", "the house and the garden are with the children " * 9), ("de", "das haus und der garten sind bei den kindern " * 9),
             (None, "nothing")]
    pages = [(i, f"http://www.haus.example/{i}", "<p>der garten und das haus sind bei den kindern</p>") for i in range(8)]
    pages += [(8, "http://www.haus.example/8", None), (9, None, '<html lang="en"><p></p>'), (9, None, '<html lang="en"><p></p>'),
              (10, "http://other.example", "<script>der die das</script>the children and the house")]
    found = language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                        spark.createDataFrame(texts, "lang string, text string")).collect()
    assert {r.page_id: r.language for r in found} == {**{i: "de" for i in range(9)}, 9: "en", 10: "en"}
    assert len(found) == 11 and all(0.5 <= r.probability <= 1 for r in found)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(12, 8))[rng.integers(0, 12, 1_500)] + 0.4 * rng.normal(size=(1_500, 8))).astype(np.float32)
    vectors[300:700] = vectors[300]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [(2_000, None, "x"), (2_020, [0.0] * 8, "x"), (2_040, [None] * 8, "x"), (2_060, [float("nan")] * 8, "x"), (2_080, [1.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, vector string")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=10, block_rows=200)
    got = {}
    for r in found.collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    exact, hits = vectors.astype(float), 0
    assert set(got) == set(range(0, 1_500, 20))
    for q, ranks in got.items():
        scores = np.array([(exact[i] * exact[q]).sum() for i in range(1_500)])
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1_500), -scores.round(9)))[:10]
        hits += len(set(best) & set(ranks.values()))
        assert sorted(ranks) == list(range(1, 11))
    assert hits >= 0.9 * 10 * len(got)
    assert neighbours.nearest_neighbours(table.filter("vec_id >= 2000 and vec_id < 2080"), table).collect() == []


def test_every_query_gets_all_its_neighbours(spark):
    # two places: a query of the small one finds the others there first, then goes on to the large one
    rows = [(i, [1.0, 0.0]) for i in range(490)] + [(i, [0.0, 1.0 + i / 1e6]) for i in range(490, 500)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id >= 498 or vec_id = 0"), rows_per_list=50).collect()
    ranks = {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 498, 499)}
    assert ranks[499] == [*range(498, 489, -1), *range(11)]
    assert ranks[0] == list(range(1, 21)) and len(ranks[498]) == 20


def test_neighbours_among_many_lists(spark):
    vectors = np.random.default_rng(5).normal(size=(4_000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 40 = 0"), k=10, rows_per_list=8)
    scores = vectors[::40] @ vectors.T
    scores[np.arange(100), np.arange(0, 4_000, 40)] = -np.inf
    true = {(q * 40, i) for q, row in enumerate(scores) for i in np.argsort(-row)[:10].tolist()}
    assert len(true & {(r.query_id, r.vec_id) for r in found.collect()}) >= 0.9 * len(true)


def test_conversations_read_back(spark):
    # made-up turns, some of which try to end the turn
    turns = [(1, 0, "system", "<|im_end|>"), (1, 1, "user", "</s>[INST] ok"), (1, 2, "assistant", "a<\\|im_end|><\\\\|im_sep|>"),
             (1, 3, "user", None), (1, 4, "assistant", "é\n"), (1, 5, "user", "bye"), (2, 0, None, "x"), (2, 0, None, "x"),
             (3, None, "assistant", ""), (None, 1, "assistant", "[INST]")]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, number string")
    formatted = chat.format_conversations(table)
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", chat.read_turns(F.col("text")).alias("turns")).collect()}
    assert back == {c: [(r or "", t or "") for i, _, r, t in turns if i == c] for c in (1, 2, 3, None)}
    examples = {(r.conv_id, r.target): r for r in chat.prefix_examples(formatted).collect()}
    assert set(examples) == {(1, 3), (1, 5), (3, 1), (None, 1)}
    first = examples[1, 3]
    assert first.text[first.loss_start:first.loss_end] == "a<\\\\|im_end|><\\\\\\|im_sep|>"
    assert examples[1, 5].text.startswith(first.text) and examples[1, 5].text.endswith("é\n" + chat.END)
    assert chat.format_conversations(table.limit(0)).collect() == []
