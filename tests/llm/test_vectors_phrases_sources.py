"""Vector search, collocations and the source audit on small tables with odd rows, against brute-force versions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import collocations, queries, source_audit, vector_search

VECTORS = "vec_id long, embedding array<float>, label string, id string, cell int, best double"


def nearest(rows, asked, k=20):
    """The answer by comparing everything."""
    size = Counter(len(v) for _, v in rows if v).most_common(1)[0][0]
    usable = {
        i: np.array(v, np.float64)
        for i, v in rows
        if i is not None and v and len(v) == size and all(c is not None and np.isfinite(c) for c in v) and any(v)
    }
    out = {}
    for q in filter(asked, usable):
        scored = sorted((-(usable[q] * v).sum(), i) for i, v in usable.items() if i != q)[:k]
        out[q] = [(i, -s) for s, i in scored]
    return out


@pytest.fixture(scope="module")
def vector_rows():
    """Clustered vectors, a third of all rows being equal, and unusable ones."""
    random_ = np.random.default_rng(5)
    centres = random_.standard_normal((12, 16))
    points = (centres[random_.integers(0, 12, 1200)] + 0.4 * random_.standard_normal((1200, 16))).astype(np.float32)
    points[400:800] = points[400]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3]
    return rows + [(2000 + 20 * i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 16)]


def searched(spark, rows, **settings):
    table = spark.createDataFrame([(i, v, "x", "y", 1, 0.5) for i, v in rows], VECTORS).repartition(4)
    found = defaultdict(list)
    for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, **settings).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return dict(found)


def test_vector_search_is_exact_within_one_leaf(spark, vector_rows):
    found, want = searched(spark, vector_rows), nearest(vector_rows, lambda i: i % 20 == 0)
    assert found.keys() == want.keys()
    for q, answer in want.items():
        assert [i for i, _ in found[q]] == [i for i, _ in answer]
        assert np.allclose([s for _, s in found[q]], [s for _, s in answer], rtol=1e-13, atol=1e-13)


def test_vector_search_finds_most_neighbours_with_many_leaves(spark, vector_rows):
    found, want = searched(spark, vector_rows, leaf_rows=60), nearest(vector_rows, lambda i: i % 20 == 0)
    assert found.keys() == want.keys() and all(len(f) == 20 for f in found.values())
    # the scores decide, as equal vectors stand for each other
    hits = [s >= want[q][-1][1] - 1e-9 for q, f in found.items() for _, s in f]
    assert np.mean(hits) >= 0.9


def test_a_forest_skips_most_leaves_of_clustered_vectors():
    random_ = np.random.default_rng(6)
    points = 5 * random_.standard_normal((60, 24))[random_.integers(0, 60, 20000)] + random_.standard_normal((20000, 24))
    forest = vector_search.fit_forest(points[:8000], len(points), 10, leaf_rows=300)
    assert forest.opened < 0.3 * len(forest.rows)
    leaves = forest.leaves(points)
    recalls = []
    for q in range(0, len(points), 400):
        scores = points @ points[q]
        scores[q] = -np.inf
        opened = np.isin(leaves[:, np.argsort(-scores)[:10]], forest.search(points[q], 20)).any(0)
        recalls.append(opened.mean())
    assert np.mean(recalls) >= 0.9


def test_vector_search_with_few_or_no_vectors(spark):
    assert searched(spark, [(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [1.0, 2.0])]) == {0: [(2, 5.0), (1, 4.0)]}
    assert searched(spark, [(0, [1.0, 2.0])]) == {}
    assert searched(spark, []) == {} == searched(spark, [(0, None), (20, [0.0])])
    # rows that repeat an id: the pair counts once, and an id is no neighbour of itself
    assert searched(spark, [(0, [1.0]), (1, [3.0]), (1, [3.0]), (1, [2.0]), (0, [1.0])]) == {0: [(1, 3.0), (1, 2.0)]}


DOCS = "doc_id long, text string, lang string, source string, phrase string, times string, length int, term string, docs int, value int"


@pytest.fixture(scope="module")
def text_rows():
    """Made-up documents of few words, so that phrases repeat, with missing and odd values."""
    rng = random.Random(11)
    words = ["Red", "red", "fox", "jumps", "Ünder", "l'eau", "x1", "\x00b", "日本", "the", "of"] + [f"w{i}" for i in range(12)]
    rows = []
    for i in range(420):
        text = ""
        for _ in range(rng.randint(0, 30)):
            text += rng.choice(words[: 6 + 17 * (i % 2)]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " the red fox "])
        rows.append((i, text, rng.choice(["en", "en", "en", "de", None]), rng.choice(["a", "a", "b", "ü", None, ""])))
    rows += [(500, None, "en", "a"), (501, "", "fr", "only"), (502, None, None, "none"), (503, "big of " * 30000, "en", "big")]
    return rows + rows[:30]


@pytest.fixture(scope="module")
def text_docs(spark, text_rows):
    return spark.createDataFrame([(*r, "x", "y", 1, "z", 2, 3) for r in text_rows], DOCS).repartition(5).persist()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def strongest(rows, support, longest, top):
    """Collocations by counting every phrase."""
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, times in counts.items():
        frequent = {p: a for p, a in times.items() if len(p) > 1 and a >= support}
        inside = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * inside[p] < 50 * a:
                score, _, left, right = min((1000000 * a * a // (times[p[:k]] * times[p[k:]]), k, times[p[:k]], times[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.mark.parametrize(("longest", "shards", "top"), [(3, 4, 2000), (5, 7, 40)])
def test_collocations(text_docs, text_rows, longest, shards, top):
    found = collocations.collocations(text_docs, longest=longest, shards=shards, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    rows = [tuple(r) for r in found.collect()]
    want = strongest(text_rows, 10, longest, top)
    assert len(rows) == len(want) > 30 and set(rows) == want


def test_counts_are_packed_before_they_move():
    """Keys as dense as a million in 64 ranges take under 3 of their 8 bytes each, and come back as they were."""
    keys = np.unique(np.random.default_rng(5).integers(0, 2**32, 16384, dtype=np.uint32))
    times = np.where(np.arange(len(keys)) % 50, 1, 70_000).astype(np.uint32)
    data = collocations.packed(keys, times)
    assert len(data) < 3 * len(keys)
    assert all((a == b).all() for a, b in zip(collocations.unpacked(data, len(keys)), (keys, times), strict=True))


def test_scores_of_phrases_beyond_64_bits(spark, monkeypatch):
    counts = [("en", 0, "", 10**15), ("en", 1, "a", 4 * 10**13 + 1), ("en", 1, "b", 7 * 10**13), ("en", 2, "a b", 3 * 10**13)]
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: spark.createDataFrame(counts, "lang string, length int, phrase string, times long"))
    row = collocations.collocations(None).first()
    assert row.score == 10**6 * (3 * 10**13) ** 2 // ((4 * 10**13 + 1) * 7 * 10**13)


def divergences(rows, min_docs, top=50):
    """The audit by counting every term."""
    times, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall("[^\x00-@\\[-`{-\x7f]+", lower(text))
        groups.add((lang, source))
        times[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = {t for t, n in docs[lang].items() if n >= min_docs}
        sources = {s: {t: times[lang, s][t] for t in kept} for g, s in groups if g == lang}
        overall = {t: sum(c[t] for c in sources.values()) for t in kept}

        def shares(counts, kept=kept):
            return {t: 1 + 10**9 * (counts[t] + 5) // (sum(counts.values()) + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(overall)
        for s in sources:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("min_docs", [30, 3])
def test_source_divergence(text_docs, text_rows, min_docs, monkeypatch):
    found = [tuple(r) for r in source_audit.source_divergence(text_docs, min_docs, top=4).collect()]
    want = divergences(text_rows, min_docs, top=4)
    assert len(found) == len(want) > 20 and set(found) == want


def test_terms_are_counted_alike_in_small_parts(text_rows, monkeypatch):
    _, texts, langs, sources = zip(*text_rows, strict=True)
    batch = pa.record_batch([pa.array(x, pa.string()) for x in (texts, langs, sources)], ["text", "lang", "source"])

    def counted():
        found = Counter()
        for row in pa.Table.from_batches(source_audit._term_counts(iter([batch]))).to_pylist():
            found[row["lang"], row["source"], row["term"]] += row["times"]
        return found

    whole = counted()
    monkeypatch.setattr(source_audit, "TEXT_BYTES", 100)
    assert counted() == whole


def test_source_divergence_of_counts_beyond_64_bits():
    kind = pa.schema([("lang", pa.string()), ("shard", pa.int32()), ("name", pa.string()), ("total", pa.int64()), ("terms", pa.int64()),
                      ("counts", pa.list_(pa.struct([("source", pa.string()), ("times", pa.int64())])))])
    a, b = 3 * 10**12, 10**12 + 7
    rows = [("en", 0, "a", a, 1, None), ("en", 0, "b", b, 1, None), ("en", 0, "t", None, None, [{"source": "a", "times": a - 9}])]
    batch = pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), kind, strict=True)], schema=kind)
    found = pa.Table.from_batches(source_audit._compare(iter([batch]), 5)).to_pylist()
    share = 10**9 * (a - 4) // (a + 5) - 10**9 * 5 // (b + 5)
    assert [r["value"] for r in found if r["part"] == "pair"] == [share, share]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert collocations.collocations(empty).count() == 0 == source_audit.source_divergence(empty).count()


def test_queries_return_their_columns(spark, sf001):
    assert queries.nearest_vectors(spark, sf001).dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    found = queries.phrases(spark, sf001)
    assert found.dtypes == [(c, "string" if c in ("lang", "phrase") else "bigint") for c in ("lang", "rank", "phrase", "a", "l", "r", "n", "score")]
    assert queries.source_differences(spark, sf001).dtypes == [
        ("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
