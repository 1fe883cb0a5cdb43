"""The corpus operators on small tables with odd rows, against brute-force versions."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import (
    components, decontaminate, exact_dedup, html_text, line_dedup, mixing, ngram_join, passage_dedup, pii, quality, queries,
)
from strata.llm.tables import text_key, texts

SHAPE = "doc_id long, text string, source string, lang string, size long, mix string, copies long, score double, hits string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared lines, repetitive, empty, missing and long texts."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    out = []
    for i in range(160):
        text = rng.choice(base)
        if i % 3 == 0:
            text = text.replace(" ", "  " if i % 2 else " \t", 2)
        if i % 5 == 0:
            text += " " + rng.choice(words)
        if i % 4 == 0:
            text += "\n  This LINE stands in many documents. \n" + rng.choice(words)
        out.append((i, text))
    out += [(200, None), (201, ""), (202, " \n "), (203, "ab " * 400), (204, " ".join(rng.choices(words, k=9000)))]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    table = [(i, t, [None, "b", "a", "a"][i % 4], "en", 1, "x", 2, 0.5, "y") for i, t in rows]
    return spark.createDataFrame(table, SHAPE).repartition(5).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[ \t-\r]+", " ", t or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.mark_exact_duplicates(docs).collect()} == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_exact_duplicates_with_repeated_and_missing_ids(spark):
    rows = [(1, "same"), (2, "same"), (2, "only here"), (None, "same"), (None, "no id"), (None, "no  id"), (3, "twice"), (3, "twice"), (4, None), (5, "")]
    kept = exact_dedup.drop_exact_duplicates(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string"))
    assert kept.columns == ["doc_id", "text", "id"]
    found = [(r.doc_id, (r.text or "").replace("  ", " ")) for r in kept.collect()]
    assert sorted(found, key=repr) == sorted([(1, "same"), (2, "only here"), (None, "no id"), (3, "twice"), (4, "")], key=repr)


def test_repeated_lines(docs, rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    common = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    want = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if common.get(key(x), i) == i]
        want[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    assert {r[0]: tuple(r[1:]) for r in line_dedup.drop_repeated_lines(docs).collect()} == want


@pytest.mark.parametrize("most", [4096, 3])
def test_repeated_passages(docs, rows, most):
    window = 40
    places = Counter()
    raw = {i: (t or "").encode() for i, t in rows}
    for t in raw.values():
        places.update(t[a : a + window] for a in range(len(t) - window + 1))
    changed, keys = passage_dedup.remove_repeated_passages(docs, window, 12, most)
    got = {r.doc_id: bytes(r.kept) for r in changed.collect()}
    others = passage_dedup.other_rows(texts(docs).withColumn("text_key", text_key()), keys)
    got |= {r.doc_id: r.text.encode() for r in others.collect()}
    assert len(got) == len(rows)
    for i, t in raw.items():
        gone = {b for a in range(len(t) - window + 1) if places[t[a : a + window]] > 1 for b in range(a, a + window)}
        assert got[i] == bytes(c for b, c in enumerate(t) if b not in gone)


def test_repeated_passages_write_down_no_texts(spark):
    """Only lists of anchors are kept between steps, so the folder for them stays far smaller than the corpus."""
    def written():
        folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    draw = random.Random(3)
    texts_ = ["".join(draw.choices("abcdefghijklmnop ", k=4000)) for _ in range(100)]
    before = written()
    passage_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts_ * 2)), "doc_id long, text string"))
    assert written() - before < 800_000 / 2


@pytest.mark.parametrize("block_rows", [256, 4])
def test_near_duplicates(docs, rows, block_rows):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^ \t-\r]+", (t or "").lower())
        sets[i] = {tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    links, group = Counter(), {i: i for i in sets}
    alike = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for a, b in alike:
        links.update([a, b])
        low, high = sorted((group[a], group[b]))
        group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.join_near_duplicates(docs, block_rows=block_rows).collect()}
    assert got == {i: (group[i], links[i]) for i in sets}


def test_long_chains_of_near_duplicates(spark):
    # Each text shares most words with the next ones only, so all hang together but few are alike.
    words = [f"w{i}" for i in range(700)]
    table = [(i, " ".join(words[2 * i : 2 * i + 60])) for i in range(300)]
    sets = [{tuple(t.split()[a : a + 5]) for a in range(56)} for _, t in table]
    links = [sum(a != b and len(a & b) >= 0.8 * len(a | b) for b in sets) for a in sets]
    docs = spark.createDataFrame(table, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.join_near_duplicates(docs, block_rows=20).collect()}
    assert got == {i: (0, n) for i, n in enumerate(links)}


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abcd")
    table = [(1, a), (2, a + " x"), (2, b), (2, b), (3, b + " x"), (3, c), (None, c + " x"), (None, d), (None, d + " x"), (4, None)]
    docs = spark.createDataFrame(table, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in ngram_join.drop_near_duplicates(docs).collect()]
    assert len(kept) == 5 and {(1, a), (2, b), (3, c), (4, None)} < set(kept)
    assert {(None, d), (None, d + " x")} & set(kept)
    got = {(r.doc_id, r.class_id, r.n_links) for r in ngram_join.join_near_duplicates(docs).collect()}
    assert got == {(1, 1, 1), (2, 1, 1), (2, 2, 2), (3, 2, 2), (3, 3, 1), (None, 3, 1), (None, None, 1), (4, 4, 0)}


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(200, 100), (150, 100), (150, 300), (5, 5)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in (100, 150, 200, 300)}}


def test_mix_meets_its_targets(spark):
    # One source holds most of the words; another is too small for its share.
    table = [(i, "w " * (1 + i % 7), "hot" if i % 10 else "small" if i % 20 else None) for i in range(6000)]
    docs = spark.createDataFrame([*table, (7000, None, "none")], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, docs_per_slice=200).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert r.copies <= 3
    for source, size in sizes.items():
        assert target[source] <= 3 * size and abs(taken[source] - target[source]) <= 7
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(7), docs_per_slice=200).collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)


@pytest.mark.parametrize(("sizes", "target", "taken"), [
    ([50] * 20 + [900] + [50] * 20, 1000, 1000), ([700], 400, 700), ([700], 300, 0), ([5, 900, 7], 13, 12), ([], 10, 0)])
def test_a_mix_passes_over_documents_too_large_for_what_is_left(spark, sizes, target, taken):
    docs = spark.createDataFrame([([((i / 100, i, 0), s) for i, s in enumerate(sizes)], 0, target)],
                                 "docs array<struct<place: struct<key: double, doc_id: long, text_key: long>, size: long>>, before long, rest long")
    drawn = docs.select(mixing._filled("docs", "before", "rest", "struct<key:double,doc_id:bigint,text_key:bigint>").alias("d")).first().d
    others = {p.doc_id for p in drawn.others}
    assert sum(s for i, s in enumerate(sizes) if i in others or (drawn.last and i <= drawn.last.doc_id)) == taken


def test_small_sources_come_near_their_targets(spark, sf01):
    rows = queries.source_mix(spark, sf01).groupBy("source", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert len(rows) > 10 and all(abs(r.taken - r.target) <= 0.01 * r.target for r in rows)


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    from strata.llm.token_files import read_token_files, write_token_files

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, start = tokenizers.Tokenizer.from_file(file), 0
    write_token_files(docs, str(tmp_path / "tokens"), file, 2)
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in read_token_files(spark, str(tmp_path / "tokens")).collect()}
    for i, t in sorted(rows):
        ids = np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert got.pop(i) == (start, ids.tobytes())
        start += len(ids)
    assert not got


@pytest.mark.parametrize("block_words", [200_000, 30])
def test_benchmark_text_goes(spark, docs, rows, block_words):
    items = [(n, " ".join(t.split()[2:30])) for n, t in rows if t and len(t.split()) > 40][:5] + [(90, None), (91, "!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    hits = decontaminate.benchmark_hits(docs, benchmark, block_words=block_words, keep=["doc_id"])
    got = {r[0]: (r[1], sum(h.end - h.first for h in r[2]), r[3]) for r in hits.collect()}
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for n, t in items:
        w = split.findall((t or "").lower())
        for a in range(len(w) - 9):
            windows[tuple(w[a : a + 10])].add(str(n))
    for i, t in rows:
        w, hit, names = split.findall((t or "").lower()), set(), set()
        for a in range(len(w) - 9):
            if found := windows.get(tuple(w[a : a + 10])):
                hit |= set(range(a, a + 10))
                names |= found
        assert got[i] == (len(w), len(hit), sorted(names))
    clean = decontaminate.remove_benchmark_text(docs, benchmark)
    assert clean.columns == docs.columns
    assert decontaminate.benchmark_hits(clean, benchmark).where(F.size("items") > 0).count() == 0


def test_quality_on_held_out_documents(spark):
    # Made-up texts: bad ones repeat a word or shout.
    rng = random.Random(2)
    table = []
    for i in range(600):
        words = ["".join(rng.choices("abcdef", k=5)) for _ in range(30)]
        bad = i % 3 == 0
        table.append((i, " ".join([words[0]] * 30 if bad and i % 2 else words).upper() if bad else " ".join(words), int(not bad)))
    docs = spark.createDataFrame([(a, b) for a, b, _ in table] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(a, c) for a, _, c in table] + [(5000, None)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels.where(~quality.held_out()))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    rest = [(a, c) for a, _, c in table if zlib.crc32(str(a).encode()) % 5 == 0]
    assert len(rest) > 80 and sum((scores[a] >= 0.5) == bool(c) for a, c in rest) > 0.97 * len(rest)
    assert 0 <= scores[900] <= 1


def test_empty_tables(spark, empty):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train_quality_model(empty, labels)
    for result in (
        exact_dedup.mark_exact_duplicates(empty), line_dedup.drop_repeated_lines(empty), mixing.mixed_documents(empty),
        passage_dedup.remove_repeated_passages(empty)[0], ngram_join.join_near_duplicates(empty), pii.personal_data(empty),
        decontaminate.remove_benchmark_text(empty, benchmark), html_text.extract_main_text(pages),
        quality.score_quality(empty, model),
    ):
        assert result.count() == 0


def test_repeated_rows_and_missing_values(docs):
    doubled = docs.unionByName(docs).withColumn("source", F.lit(None).cast("string"))
    n = doubled.count()
    assert exact_dedup.mark_exact_duplicates(doubled).count() == n
    assert line_dedup.drop_repeated_lines(doubled).count() == n
    assert ngram_join.join_near_duplicates(doubled).count() == n
    assert mixing.mix_sources(doubled).count() == n
    assert passage_dedup.remove_repeated_passages(doubled)[0].count() == 2 * docs.where(F.octet_length("text") >= 400).count()
