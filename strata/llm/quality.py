"""Text quality by a generalised additive model with pairwise interactions.

Boosting visits the features in turn, over and over.  At each visit a shallow tree
over the bins of one feature (or of one pair) fits what is still unexplained, and its
leaf values are added to that feature's lookup table.  The result is one table per
feature and pair, which can be read and plotted; a score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.bytetext import Words, byte_set, byte_values, pack, slices
from strata.llm.tables import texts, unused

LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
#: Counted bytes, each given as its share of all bytes of the text.
BYTE_KINDS = {
    "upper_case": bytes(range(65, 91)),
    "digits": bytes(range(48, 58)),
    "stops": b".,;:?'\"()-",
    "signs": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
    "line_feeds": b"\n",
    "white_space": b" \t\x0b\f\r",
}
FEATURES = (
    *BYTE_KINDS, "log_words", "word_bytes", "signs_per_word", "repeats_last", "repeats_second_last", "different_words",
    "most_frequent_word", "words_without_letters",
)
_CLASS = np.full(256, len(BYTE_KINDS), np.uint8)
for _i, _kind in enumerate(BYTE_KINDS.values()):
    _CLASS[list(_kind)] = _i
_INSIDE, _VALUES, _IS_LETTER = byte_set(b" \t\n\x0b\f\r", negate=True), byte_values(fold_case=True), byte_set(LETTERS)


def text_features(column: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text."""
    data, offsets = pack(column)
    words = Words(data, offsets, _INSIDE, _VALUES)
    n = len(column)
    out = np.zeros((n, len(FEATURES)), np.float32)
    kinds, letters = _CLASS[data], np.concatenate([[0], np.cumsum(_IS_LETTER[data])])
    lettered = letters[words.ends] > letters[words.starts]
    same = [words.hashes[k:] == words.hashes[:-k] for k in (1, 2)]
    for i in range(n):
        size = offsets[i + 1] - offsets[i]
        a, b = words.first[i], words.first[i + 1]
        if a == b:
            continue
        row, count = out[i], b - a
        counts = np.bincount(kinds[offsets[i] : offsets[i + 1]], minlength=len(BYTE_KINDS) + 1)
        row[: len(BYTE_KINDS)] = counts[:-1] / size
        ordered = np.sort(words.hashes[a:b])
        edges = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
        runs = np.diff(np.concatenate([[0], edges, [count]]))
        row[len(BYTE_KINDS) :] = (
            np.log1p(count),
            (words.ends[a:b] - words.starts[a:b]).sum() / count,
            counts[3] / count,
            same[0][a : b - 1].sum() / count,
            same[1][a : max(a, b - 2)].sum() / count,
            len(runs) / count,
            runs.max() / count,
            1 - lettered[a:b].sum() / count,
        )
    return out


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``score`` gives the chance of label 1."""

    base: float
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for i, (cuts, table) in enumerate(zip(self.cuts, self.tables, strict=True)):
            total += table[np.searchsorted(cuts, x[:, i], "right")]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[
                np.searchsorted(self.coarse[a], x[:, a], "right"), np.searchsorted(self.coarse[b], x[:, b], "right")
            ]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The gain of the best split of bins and the first bin to its right."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    if not len(gains):
        return 0.0, 0
    at = int(np.argmax(gains))
    return float(gains[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray, leaves: int = 4) -> np.ndarray:
    """The leaf value of each bin in a tree grown by best splits."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        gain, at, part = max((*_best_cut(g[a:b], h[a:b]), (a, b)) for a, b in parts)
        if gain <= 1e-9:
            break
        parts.remove(part)
        parts += [(part[0], part[0] + at), (part[0] + at, part[1])]
    values = np.zeros(len(g))
    for a, b in parts:
        values[a:b] = g[a:b].sum() / (h[a:b].sum() + 1.0)
    return values


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and cell values of the best tree that splits on the first feature, then each side on the second."""
    best, values = 0.0, np.zeros_like(g)
    for at in range(1, len(g)):
        sides = [(slice(None, at), *_best_cut(g[:at].sum(0), h[:at].sum(0))), (slice(at, None), *_best_cut(g[at:].sum(0), h[at:].sum(0)))]
        gain = sum(s[1] for s in sides) + _best_cut_value(g, h, at)
        if gain > best:
            best, values = gain, np.zeros_like(g)
            for rows, _, cut in sides:
                for columns in (slice(None, cut), slice(cut, None)):
                    values[rows, columns] = g[rows, columns].sum() / (h[rows, columns].sum() + 1.0)
    return best, values


def _best_cut_value(g: np.ndarray, h: np.ndarray, at: int) -> float:
    return float(_gain(g[:at].sum(), h[:at].sum()) + _gain(g[at:].sum(), h[at:].sum()) - _gain(g.sum(), h.sum()))


def _quantiles(x: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])).astype(x.dtype)


def fit_additive_model(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.2, bins: int = 64, n_pairs: int = 6, pair_bins: int = 8
) -> AdditiveModel:
    """Boosts the feature tables for ``rounds`` rounds, then those of the pairs that explain most of the rest.

    Without both labels in ``y`` the model is constant: the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    n = x.shape[1]
    model.cuts = [_quantiles(x[:, i], bins) for i in range(n)]
    model.coarse = [_quantiles(x[:, i], pair_bins) for i in range(n)]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    fine = [np.searchsorted(c, x[:, i], "right") for i, c in enumerate(model.cuts)]
    rough = [np.searchsorted(c, x[:, i], "right") for i, c in enumerate(model.coarse)]
    total = np.full(len(y), model.base)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    def cells(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = len(model.coarse[a]) + 1, len(model.coarse[b]) + 1
        at = rough[a] * shape[1] + rough[b]
        g, h = unexplained()
        return at, *(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (g, h))

    for _ in range(rounds):
        for i in range(n):
            g, h = unexplained()
            size = len(model.tables[i])
            step = rate * _tree(np.bincount(fine[i], g, size), np.bincount(fine[i], h, size))
            model.tables[i] += step
            total += step[fine[i]]
    ranked = sorted(((_pair_tree(*cells(a, b)[1:])[0], (a, b)) for a in range(n) for b in range(a + 1, n)), reverse=True)
    model.pairs = [pair for gain, pair in ranked[:n_pairs] if gain > 0]
    model.pair_tables = [np.zeros((len(model.coarse[a]) + 1, len(model.coarse[b]) + 1)) for a, b in model.pairs]
    for _ in range(rounds // 3):
        for (a, b), table in zip(model.pairs, model.pair_tables, strict=True):
            at, g, h = cells(a, b)
            step = rate * _pair_tree(g, h)[1]
            table += step
            total += step.ravel()[at]
    return model


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        x = text_features(batch.column("text"))
        found = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32()))
        yield pa.record_batch([batch.column("label"), found], ["label", "features"])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> AdditiveModel:
    """A model of ``label_col`` (0 or 1) learned from the texts of labelled documents.

    At most ``max_rows`` labels are used, chosen by a hash of their id; only these
    documents' features, some sixty bytes each, reach the driver.  Labels that are
    NULL or have no document count for nothing.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled", "label")
        .limit(max_rows)
    )
    rows = (
        texts(docs, id_col, text_col)
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
        .select("label", "text")
        .mapInArrow(_feature_rows, "label int, features array<float>")
        .toArrow()
    )
    y = rows["label"].to_numpy().astype(float)
    x = np.array(rows["features"].to_pylist(), np.float32).reshape(len(y), len(FEATURES))
    order = np.lexsort((*x.T, y))  # the order of arrival must not change sums
    return fit_additive_model(x[order], y[order])


def score_quality(
    docs: DataFrame, model: AdditiveModel, keep: Sequence[str] | None = None, text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that a text is good; ``keep`` limits the columns returned.

    Every text, the NULL and empty ones too, gets a score from its own bytes alone.
    """
    columns = list(docs.columns if keep is None else keep)
    score = unused("score", docs)
    text = unused("scored_text", docs)
    rows = docs.select(*[F.col(f"`{c}`") for c in columns], F.col(text_col).alias(text))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = pa.array(model.score(text_features(batch.column(text))), pa.float64())
            yield pa.record_batch([*(batch.column(c) for c in columns), found], [*columns, score])

    schema = docs.select(*[F.col(f"`{c}`") for c in columns]).withColumn(score, F.lit(0.0)).schema
    return rows.mapInArrow(scores, schema)


def held_out(id_col: str = "doc_id", parts: int = 5) -> Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == 0
