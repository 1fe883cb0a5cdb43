"""Token files: documents as one array of token ids with Elias-Fano coded boundaries.

A token folder is a Parquet table of blocks, written and committed by Spark, so it
lies on any storage that Spark reaches and a lost task leaves nothing behind.  The
blocks, in the order of ``part`` and ``block``, hold the documents in ascending
``doc_id``:

* ``doc_ids``: the documents of the block;
* ``ends``: where each ends in the block's ids, coded by ``elias_fano``;
* ``ids``: all token ids end to end, little-endian unsigned integers of ``width`` bytes;
* ``part_start``: the number of ids in the earlier blocks of the part; ``n_ids``: those of this one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.bytetext import Words, byte_set, byte_values, pack, slices
from strata.llm.elias_fano import EliasFano, encode
from strata.llm.tables import texts

LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
#: Signs that tokenizers splitting letters from signs never join to a letter or digit.
SIGNS = b'!"#$%&()*+,-./:;=?@'


class WordTokens:
    """Token ids of whole texts, each different word being tokenized once.

    For tokenizers that split texts at white space and between letters and signs
    before they merge, the ids of a text are those of its words end to end.  Words
    already seen are found by hash; ``limit`` bounds how many are remembered, and
    words over ``LONG`` bytes always go to the tokenizer.
    """

    LONG = 64

    def __init__(self, tokenizer: Tokenizer, limit: int = 1_000_000):
        self.tokenizer, self.limit = tokenizer, limit
        self.inside = byte_set(b" \t\n\x0b\f\r", negate=True)
        self.values = byte_values()
        self.joints = byte_set(LETTERS), byte_set(SIGNS)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Adds the ids of ``words`` to ``ids``; where each begins and its size."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        total = int(sizes.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + total] = np.fromiter((i for x in found for i in x), np.uint32, total)
        at = self.used + np.cumsum(sizes) - sizes
        self.used += total
        return at, sizes

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and where each text ends."""
        data, offsets = pack(column)
        words = Words(data, offsets, self.inside, self.values, self.joints)
        if len(self.known) > self.limit:
            self.forget()
        raw = data.tobytes()
        different, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        at, sizes = np.zeros(len(different), np.int64), np.zeros(len(different), np.int64)
        place = np.searchsorted(self.known, different)
        seen = place < len(self.known)
        seen[seen] = self.known[place[seen]] == different[seen]
        at[seen], sizes[seen] = self.at[place[seen]], self.sizes[place[seen]]
        new = ~seen & (words.ends[first] - words.starts[first] <= self.LONG)
        if new.any():
            at[new], sizes[new] = self._tokenize([raw[words.starts[i] : words.ends[i]].decode() for i in first[new]])
            self.known = np.insert(self.known, place[new], different[new])
            self.at = np.insert(self.at, place[new], at[new])
            self.sizes = np.insert(self.sizes, place[new], sizes[new])
        remembered = self.used
        at, sizes = at[which], sizes[which]
        long = np.flatnonzero(words.ends - words.starts > self.LONG)
        if len(long):
            at[long], sizes[long] = self._tokenize([raw[words.starts[i] : words.ends[i]].decode() for i in long])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(at - ends[:-1], sizes) + np.arange(ends[-1])]
        self.used = remembered
        return ids, ends[words.first[1:]]


_ENCODERS: dict[str, WordTokens] = {}

BLOCKS = (
    "part int, block int, part_start bigint, n_ids bigint, width int, doc_ids array<{id}>, ends binary, ids binary"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Writes the token ids of every document, each followed by ``end_id``, to the folder ``path``.

    ``tokenizer_file`` is a file of the tokenizers library whose pre-tokenizer splits at
    white space and between letters and signs (see ``WordTokens``).  The driver reads it and sends its few megabytes
    to the executors.  Documents are dealt out by ranges of ``doc_id`` and sorted
    within them, so a hot source or a large table only means more ranges.

    A NULL or empty text is just ``end_id``; NULL ids come first; rows that repeat an
    id follow each other, ordered by text.  An empty table gives an empty folder.
    """
    rows = texts(docs, id_col, text_col)
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    vocabulary, key = docs.sparkSession.sparkContext.broadcast(content), hashlib.sha256(content.encode()).hexdigest()
    kind = rows.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _ENCODERS:  # workers live on between tasks, and so do the words they know
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
            _ENCODERS.clear()
            _ENCODERS[key] = WordTokens(Tokenizer.from_str(vocabulary.value))
        encoder = _ENCODERS[key]
        part, start = TaskContext.get().partitionId(), 0
        for number, batch in enumerate(slices(batches, "text")):
            ids, ends = encoder.encode(batch.column("text"))
            ids = np.insert(ids, ends, end_id)
            ends = ends + np.arange(1, len(ends) + 1)
            width = 2 if ids.max() < 1 << 16 else 4
            yield pa.record_batch(
                [
                    pa.array([part], pa.int32()),
                    pa.array([number], pa.int32()),
                    pa.array([start], pa.int64()),
                    pa.array([len(ids)], pa.int64()),
                    pa.array([width], pa.int32()),
                    pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id")),
                    pa.array([encode(ends)], pa.binary()),
                    pa.array([ids.astype(f"<u{width}").tobytes()], pa.binary()),
                ],
                ["part", "block", "part_start", "n_ids", "width", "doc_ids", "ends", "ids"],
            )
            start += len(ids)

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS.format(id=kind)).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in a token folder.

    ``start`` counts the ids of all documents before it; ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        blocks.groupBy("part")
        .agg(F.sum("n_ids").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    )
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                width = row["width"].as_py()
                ids = np.frombuffer(row["ids"].as_buffer(), f"<u{width}").astype("<u4")
                ends = EliasFano(row["ends"].as_py()).all()
                starts = np.concatenate([[0], ends[:-1]])
                found = pa.Array.from_buffers(
                    pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(starts, ends[-1:]) * 4), pa.py_buffer(ids)]
                )
                yield pa.record_batch(
                    [row["doc_ids"].values, pa.array(starts + row["start"].as_py()), found.cast(pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    return (
        blocks.join(parts, "part")
        .select("width", "doc_ids", "ends", "ids", (F.col("earlier") + F.col("part_start")).alias("start"))
        .mapInArrow(documents, f"doc_id {kind}, start bigint, ids binary")
    )
