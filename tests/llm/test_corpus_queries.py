"""The corpus queries and the pipeline over a small folder of tables with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from strata.llm import queries

COLUMNS = {
    queries.passages_removed: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.exact_duplicates: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.token_positions: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.personal_data: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    queries.near_duplicates: "doc_id bigint, class_id bigint, n_links bigint",
    queries.benchmark_overlap: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    queries.lines_dropped: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
}


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: shared passages and lines, copies, missing, empty and repeated rows."""
    rng = random.Random(21)
    words = ["".join(rng.choices("abcdefghié", k=rng.randint(2, 8))) for _ in range(400)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    shared, line = text(110), "A line that stands in many documents"
    out = []
    for i in range(120):
        parts = [text(rng.randint(5, 80))]
        if i % 7 == 0:
            parts.append(shared)
        if i % 5 == 0:
            parts.append(f"\n {line}\n")
        out.append((i, " ".join([*parts, text(9)]), "en", f"s{i % 3}"))
    out += [(200, out[0][1], "en", "s0"), (201, None, None, None), (202, "", "de", "s1"), (203, "ab " * 300, "en", "s1")]
    return out


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": ([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, i % 2, 0) for i in range(100)] + [(150, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": ([("q1", " ".join(rows[3][1].split()[:12])), ("q2", None), (None, "x y")], "item_id string, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).repartition(3).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_every_document_has_a_row_with_the_columns(spark, folder, rows, query):
    found = query(spark, folder)
    names = [c.split()[0] for c in COLUMNS[query].split(", ")]
    assert ", ".join(f"{n} {t}" for n, t in found.select(names).dtypes) == COLUMNS[query]
    assert Counter(r.doc_id for r in found.collect()) == Counter(r[0] for r in rows)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_removed_passages(spark, folder, rows):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    places = defaultdict(list)
    for i, text in texts.items():
        for at in range(len(text) - 399):
            places[text[at : at + 400]].append((i, at))
    covered = defaultdict(set)
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                covered[i].update(range(at, at + 400))
    want = {}
    for i, text in texts.items():
        spans = sum(b not in covered[i] for b in (at - 1 for at in covered[i]))
        want[i] = len(text), len(covered[i]), spans, sha(bytes(c for at, c in enumerate(text) if at not in covered[i]))
    assert {r[0]: tuple(r[1:5]) for r in queries.passages_removed(spark, folder).collect()} == want
    assert sum(w[1] > 0 for w in want.values()) > 15


def test_dropped_lines(spark, folder, rows):
    keys = defaultdict(set)
    lines = {r[0]: (r[1] or "").split("\n") for r in rows}

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    for i, own in lines.items():
        for line in own:
            keys[key(line)].add(i)
    want = {}
    for i, own in lines.items():
        kept = [x for x in own if len(key(x)) < 20 or len(keys[key(x)]) < 3 or max(keys[key(x)]) == i]
        want[i] = len(own), len(own) - len(kept), sha("\n".join(kept).encode())
    assert {r[0]: tuple(r[1:4]) for r in queries.lines_dropped(spark, folder).collect()} == want


def test_every_stage_keeps_the_columns_and_its_rows(spark, folder, rows):
    docs = queries.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        docs = after
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert {r.doc_id for r in tokens.collect()} <= {r[0] for r in rows}
