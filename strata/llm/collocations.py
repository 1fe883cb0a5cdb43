"""Phrases whose words stand together more often than their parts would suggest.

Frequent phrases are mined in shards.  A phrase that is frequent in the whole corpus is
frequent, in proportion, in one shard at least, so what the shards find holds every such
phrase.  A last pass then counts exactly what was found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.bytetext import Words, byte_set, byte_values, mix, pack, slices
from strata.llm.tables import cut

SUPPORT, LONGEST, SHARDS = 10, 3, 2
#: Text read at a time, and how many keys or counted phrases are gathered before they leave a task.
TEXT_BYTES, HELD_KEYS, HELD_PHRASES = 1 << 20, 1 << 20, 1 << 19
#: Text for each range of keys that is merged at a time.
RANGE_BYTES = 8 << 20
#: The filter of found phrases has two to the power of this many bits.
FILTER_BITS = 27
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_INSIDE, _BREAK, _VALUES = byte_set(b" \t" + _BREAKS, negate=True), byte_set(_BREAKS), byte_values(fold_case=True)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Found:
    """A filter of the phrases found so far: it knows all of them, and takes a few others for found."""

    def __init__(self) -> None:
        self.bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - FILTER_BITS)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def add(self, sections: DataFrame) -> None:
        """Marks what ``_merged`` found in each range of keys; all ranges together have the filter's size."""
        for batch in sections.toArrow().to_batches():
            for number, section in zip(batch.column("range").to_pylist(), batch.column("found").to_pylist(), strict=True):
                self.bits[number * len(section) : (number + 1) * len(section)] |= np.frombuffer(section, np.uint8)


class Phrases:
    """The words of some texts and the pieces they stand in; phrases are named by their first word's number."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = pack(batch.column("text"))
        self.words = Words(data, offsets, _INSIDE, _VALUES)
        breaks = np.cumsum(_BREAK[data], dtype=np.int32)
        self.text = np.repeat(np.arange(batch.num_rows), np.diff(self.words.first))
        self.piece = breaks[self.words.starts] + self.text if len(data) else np.zeros(0, np.int64)
        self.salt = batch.column("lang_key").to_numpy().view(np.uint64)
        self.data = data

    def candidates(self, longest: int, found: Found) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``length, firsts, keys`` for each length: phrases whose shorter parts are all found."""
        n = len(self.words.hashes)
        keys = mix(self.words.hashes + self.salt[self.text])
        firsts = np.arange(n)
        for length in range(1, longest + 1):
            yield length, firsts, keys[firsts]
            known = np.zeros(n + 1, bool)
            known[firsts[found.has(keys[firsts])]] = True
            firsts = np.flatnonzero(known[:-1] & known[1:])
            firsts = firsts[firsts + length < n]
            firsts = firsts[self.piece[firsts] == self.piece[firsts + length]]
            keys[firsts] = mix(keys[firsts] * _ODD + self.words.hashes[firsts + length])

    def spelled(self) -> pa.DictionaryArray:
        """The words with A-Z in lower case, equal ones sharing a code."""
        sizes = self.words.ends - self.words.starts
        letters = _LOWER[self.data[_INSIDE[self.data]]]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        words = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(letters))
        return words.dictionary_encode()


def _planes(numbers: np.ndarray) -> bytes:
    """``numbers`` compressed, with the bytes of one place value together, as the high ones are nearly all alike."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), "zstd", asbytes=True)


def _from_planes(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data, width * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(width, -1).T).view(kind).ravel()


def packed(keys: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending ``keys`` and how often each occurs, compressed: steps between keys are small, and most times are 1."""
    return _planes(np.concatenate([np.diff(keys, prepend=keys.dtype.type(0)), times]))


def unpacked(data: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` keys and times that ``packed`` made ``data`` from."""
    steps, times = _from_planes(data, 2 * size, np.uint32).reshape(2, -1)
    return np.cumsum(steps, dtype=np.uint32), times


def _mined(batches: Iterator[pa.RecordBatch], length: int, found: Found, ranges: int) -> Iterator[pa.RecordBatch]:
    """Counts of the candidate phrases of ``length`` words by shard, as sorted arrays for each range of keys.

    Within its range a key goes by its next 32 bits.
    """
    held: dict[int, list[np.ndarray]] = {}
    dropped = np.uint64(32 - (ranges.bit_length() - 1))

    def release() -> Iterator[pa.RecordBatch]:
        for shard, keys in held.items():
            key, times = np.unique(np.concatenate(keys), return_counts=True)
            edges = np.searchsorted(key >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))
            some = np.flatnonzero(np.diff(edges))
            key, times = key.astype(np.uint32), times.astype(np.uint32)
            columns = [
                pa.array(some),
                pa.array(np.full(len(some), shard, np.int32)),
                pa.array(np.diff(edges)[some]),
                pa.array([packed(key[edges[i] : edges[i + 1]], times[edges[i] : edges[i + 1]]) for i in some], pa.binary()),
            ]
            yield pa.record_batch(columns, ["range", "shard", "size", "counts"])
        held.clear()

    for batch in slices(batches, "text", TEXT_BYTES):
        phrases = Phrases(batch)
        *_, (_, firsts, keys) = phrases.candidates(length, found)
        shards = batch.column("shard").to_numpy()[phrases.text[firsts]]
        for shard in np.unique(shards).tolist():
            held.setdefault(shard, []).append(keys[shards == shard] >> dropped)
        if sum(len(k) for keys in held.values() for k in keys) >= HELD_KEYS:
            yield from release()
    yield from release()


def _sums(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with its times summed."""
    key, time = np.concatenate(keys), np.concatenate(times).astype(np.int64)
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return key[starts], np.add.reduceat(time[order], starts)


def _merged(batches: Iterator[pa.RecordBatch], support: int, shards: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """For each range of keys, its section of the filter with what the shards found.

    Rows arrive sorted by range and shard.  A shard finds what it has ``support / shards``
    times, rounded up.  What others found can be less frequent there by one time at least,
    so some finds are known to be too rare in all.
    """
    least = -(-support // shards)
    bits = FILTER_BITS - (ranges.bit_length() - 1)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    finds: list[tuple[np.ndarray, np.ndarray]] = []
    place: tuple[int, int] | None = None

    def end_shard() -> None:
        key, times = _sums(*zip(*held, strict=True))
        finds.append((key[times >= least], times[times >= least] - (least - 1)))
        held.clear()

    def end_range() -> pa.RecordBatch:
        end_shard()
        section = np.zeros(1 << bits, bool)
        if sum(len(k) for k, _ in finds):
            key, above = _sums(*zip(*finds, strict=True))
            section[key[above + shards * (least - 1) >= support] >> np.uint32(32 - bits)] = True
        finds.clear()
        packed = np.packbits(section, bitorder="little").tobytes()
        return pa.record_batch([pa.array([place[0]]), pa.array([packed], pa.binary())], ["range", "found"])

    for batch in batches:
        for number, shard, size, counts in zip(*(batch.column(c).to_pylist() for c in ("range", "shard", "size", "counts")), strict=True):
            if held and number != place[0]:
                yield end_range()
            elif held and shard != place[1]:
                end_shard()
            place = number, shard
            held.append(unpacked(counts, size))
    if held:
        yield end_range()


def _counted(batches: Iterator[pa.RecordBatch], longest: int, found: Found, ranges: int) -> Iterator[pa.RecordBatch]:
    """Exact counts of the found phrases for each range of keys, language and length, as compressed texts and times.

    A phrase has no line end, so its phrases are one text with a line for each.  Length 0 has the number of all words.
    """
    held: list[pa.RecordBatch] = []
    for part in _slice_counts(batches, longest, found, ranges):
        held.append(part)
        if sum(h.num_rows for h in held) >= HELD_PHRASES:
            yield _phrase_lists(_summed(held))
            held.clear()
    if held:
        yield _phrase_lists(_summed(held))


def _summed(parts: list[pa.RecordBatch]) -> pa.Table:
    keys = ["range", "lang", "length", "phrase"]
    summed = pa.Table.from_batches(parts).group_by(keys).aggregate([("times", "sum")])
    return summed.select([*keys, "times_sum"]).rename_columns([*keys, "times"]).combine_chunks()


def _phrase_lists(counts: pa.Table) -> pa.RecordBatch:
    lang = counts["lang"].combine_chunks().dictionary_encode()
    length, number = counts["length"].to_numpy().astype(np.int64), counts["range"].to_numpy().astype(np.int64)
    group = (number * len(lang.dictionary) + lang.indices.to_numpy()) * (length.max() + 1) + length
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    ends = np.append(starts[1:], len(order)).astype(np.int64)
    phrases = counts["phrase"].combine_chunks().cast(pa.large_string()).take(pa.array(order))
    lists = pa.LargeListArray.from_arrays(pa.array(np.append(starts, len(order))), phrases)
    lines = [x.as_buffer() for x in pc.binary_join(lists, pa.scalar("\n", pa.large_string())).cast(pa.large_binary())]
    times = counts["times"].to_numpy()[order]
    first = pa.array(order[starts])
    columns = {c: counts[c].combine_chunks().take(first) for c in ("range", "lang", "length")}
    columns |= {
        "bytes": pa.array([len(x) for x in lines], pa.int64()),
        "phrases": pa.array([pa.compress(x, "zstd", asbytes=True) for x in lines], pa.binary()),
        "size": pa.array(ends - starts),
        "times": pa.array([_planes(times[a:b]) for a, b in zip(starts, ends, strict=True)], pa.binary()),
    }
    return pa.record_batch(columns)


def _totals(batches: Iterator[pa.RecordBatch], support: int) -> Iterator[pa.RecordBatch]:
    """The phrases that occur ``support`` times, and the numbers of all words; rows arrive sorted by range."""
    held: list[pa.RecordBatch] = []
    place = None

    def frequent() -> Iterator[pa.RecordBatch]:
        summed = _summed(held)
        kept = summed.filter(pc.or_(pc.greater_equal(summed["times"], support), pc.equal(summed["length"], 0)))
        held.clear()
        yield from kept.drop_columns("range").to_batches()

    for batch in batches:
        for row in batch.to_pylist():
            if held and row["range"] != place:
                yield from frequent()
            place = row["range"]
            lines = pa.decompress(row["phrases"], row["bytes"], "zstd", asbytes=True)
            phrases = pc.split_pattern(pa.array([lines.decode()], pa.large_string()), "\n").values.cast(pa.string())
            same = [pa.repeat(pa.scalar(row[c], batch.schema.field(c).type), row["size"]) for c in ("range", "lang", "length")]
            times = pa.array(_from_planes(row["times"], row["size"], np.int64))
            held.append(pa.record_batch([*same, phrases, times], ["range", "lang", "length", "phrase", "times"]))
    if held:
        yield from frequent()


def _slice_counts(batches: Iterator[pa.RecordBatch], longest: int, found: Found, ranges: int) -> Iterator[pa.RecordBatch]:
    dropped = np.uint64(64 - (ranges.bit_length() - 1))

    def rows(keys: np.ndarray, lang: pa.Array, length: int, phrase: pa.Array, times: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array((keys >> dropped).astype(np.int64)), lang, pa.array(np.full(len(lang), length, np.int32))]
        return pa.record_batch([*columns, phrase.cast(pa.string()), pa.array(times)], ["range", "lang", "length", "phrase", "times"])

    for batch in slices(batches, "text", TEXT_BYTES):
        phrases = Phrases(batch)
        if not len(phrases.text):
            continue
        langs = batch.column("lang").dictionary_encode()
        lang = langs.indices.to_numpy()[phrases.text].astype(np.int64)
        totals = np.bincount(lang, minlength=len(langs.dictionary))
        yield rows(np.zeros(len(totals), np.uint64), langs.dictionary, 0, pa.array([""] * len(totals)), totals)
        words = phrases.spelled()
        word = words.indices.to_numpy().astype(np.int64)
        code = lang  # a number for each phrase of the current length, with its language
        for length, firsts, keys in phrases.candidates(longest, found):
            known = found.has(keys)
            firsts, keys = firsts[known], keys[known]
            # the code of the phrase without its last word, and that word, fit in one number
            pairs = code[firsts] * len(words.dictionary) + word[firsts + length - 1]
            _, example, which = np.unique(pairs, return_index=True, return_inverse=True)
            code = np.zeros(len(word), np.int64)
            code[firsts] = which
            at = firsts[example]
            parts = [words.dictionary.take(pa.array(word[at + i])) for i in range(length)]
            phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if length > 1 else parts[0]
            yield rows(keys[example], langs.dictionary.take(pa.array(lang[at])), length, phrase, np.bincount(which, minlength=len(at)))


def frequent_phrases(
    docs: DataFrame,
    support: int = SUPPORT,
    longest: int = LONGEST,
    shards: int = SHARDS,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """``lang, length, phrase, times`` for all phrases of up to ``longest`` words that occur ``support`` times.

    A row of length 0 has the number of all words of the language.  Documents are dealt
    over ``shards`` by their text.  Each shard is mined completely for phrases that occur
    ``support / shards`` times in it, first words, then longer phrases whose parts were
    found; these passes move hashes only, sorted and counted in arrays.  What any shard found is then counted over all
    documents, by its words.  Hashes that meet by chance cost time but change no count.
    """
    rows = docs.select(
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
    ).select("text", "lang", F.xxhash64("lang").alias("lang_key"), F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int").alias("shard"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = 1 << min(FILTER_BITS - 3, max(6, (size // RANGE_BYTES).bit_length()))
    found = Found()
    for length in range(1, longest + 1):
        found.add(
            rows.select("text", "lang_key", "shard")
            .mapInArrow(partial(_mined, length=length, found=found, ranges=ranges), "range bigint, shard int, size bigint, counts binary")
            .repartition("range")
            .sortWithinPartitions("range", "shard")
            .mapInArrow(partial(_merged, support=support, shards=shards, ranges=ranges), "range bigint, found binary")
        )
    return (
        rows.select("text", "lang", "lang_key")
        .mapInArrow(
            partial(_counted, longest=longest, found=found, ranges=ranges),
            "range bigint, lang string, length int, bytes bigint, phrases binary, size bigint, times binary",
        )
        .repartition("range")
        .sortWithinPartitions("range")
        .mapInArrow(partial(_totals, support=support), "lang string, length int, phrase string, times bigint")
    )


def _joined(words: str, first: str, length: str) -> str:
    return f"array_join(slice({words}, {first}, {length}), ' ')"


def collocations(
    docs: DataFrame,
    support: int = SUPPORT,
    longest: int = LONGEST,
    covered_pct: int = 50,
    top: int = 2000,
    shards: int = SHARDS,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do where it
    is cut, and ``n`` the number of all words of the language.  The cut is the one with the
    lowest ``score``, the floor of ``1000000 * a * a / (l * r)``; of equal ones the first.
    Phrases inside a longer frequent one that has at least ``covered_pct`` percent of their
    occurrences are left out.

    Texts break at ``.,;:!?`` and line ends, words at spaces and tabs; A-Z count as a-z.
    A missing language is ``und``; missing and empty texts have no words.  Repeated rows
    count each time.  Scores are computed in decimals, so no count is too large for them.
    """
    counts = cut(frequent_phrases(docs, support, longest, shards, text_col, lang_col))
    single = counts.where("length > 0").select("lang", "phrase", "times")
    phrases = counts.where("length > 1").withColumn("words", F.split("phrase", " "))
    places = (
        phrases.where("length > 2")
        .select("lang", "times", "words", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("part"))
        .select("lang", "times", "words", "part", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("part") + 1)).alias("first"))
    )
    longer = places.groupBy("lang", F.expr(_joined("words", "first", "part")).alias("phrase")).agg(F.max("times").alias("longer"))
    standing = phrases.drop("words").join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("times") * covered_pct)
    )
    # The two parts spell the phrase, which needn't move with them
    cuts = (
        standing.select("lang", F.col("times").alias("a"), F.split("phrase", " ").alias("words"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
        .select(
            "lang",
            "a",
            "k",
            F.expr(_joined("words", "1", "k")).alias("left_part"),
            F.expr(_joined("words", "k + 1", "size(words) - k")).alias("right_part"),
        )
    )
    lefts = single.select("lang", F.col("phrase").alias("left_part"), F.col("times").alias("l"))
    rights = single.select("lang", F.col("phrase").alias("right_part"), F.col("times").alias("r"))
    product = "1000000 * cast(a as decimal(16, 0)) * cast(a as decimal(16, 0))"
    scored = (
        cuts.join(lefts, ["lang", "left_part"])
        .join(rights, ["lang", "right_part"])
        .withColumn("score", F.expr(f"({product}) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
        .groupBy("lang", F.concat_ws(" ", "left_part", "right_part").alias("phrase"), "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .join(counts.where("length = 0").select("lang", F.col("times").alias("n")), "lang")
        .select("lang", "rank", "phrase", "a", F.col("best.l").alias("l"), F.col("best.r").alias("r"), "n", F.col("best.score").alias("score"))
    )
