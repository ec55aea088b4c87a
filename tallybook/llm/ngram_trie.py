"""A word-pair language model in Elias-Fano levels.

The first level holds every word of the training texts, sorted by hash, with its
count; a word's place there is its number. The second level holds word pairs sorted
by (first word, second word), so the successors of a context are one range of places,
which also tells their number. Keys are stored the Elias-Fano way: their low bits as
they are, their high bits as a monotone bitmap. Discounted pair counts are quantised to
16 bits.

Spark counts and sorts; every range of keys is one file in a folder that all machines
share. Scoring tasks map the files into memory, so they hold only the pages they
touch, whatever the size of the model.

Every pair of the training texts is kept. Pairs use absolute discounting and fall back
on single words.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.words import hashed_words
from tallybook.session import shared_dir

DISCOUNT = 0.75
STEP = 16 / 65535  # of a quantised log10 count; code 0 stands for a tenth
END = np.uint64(0x5851F42D4C957F2D)  # the token after each text's last word
SIGN = np.uint64(1 << 63)  # turns unsigned order into signed order
CHUNK_ROWS = 2_000_000
MOST_WORDS = 2**32 - 2  # a pair's key holds two word numbers of 32 bits


class SortedKeys:
    """Elias-Fano coded ascending keys with vectorised search."""

    def __init__(self, low: np.ndarray, high: np.ndarray, zeros: np.ndarray, base: int, width: int):
        self.low, self.high, self.zeros, self.base, self.width = low, high, zeros, base, width

    @classmethod
    def encode(cls, keys: np.ndarray) -> SortedKeys:
        base = int(keys[0])
        own = keys - keys[0]
        width = next(w for w in (8, 16, 32, 56) if (int(own[-1]) >> w) <= 4 * len(keys) or w == 56)
        upper = (own >> np.uint64(width)).astype(np.int64)
        bits = np.zeros((int(upper[-1]) + len(keys)) // 64 * 64 + 64, np.uint8)
        bits[upper + np.arange(len(keys))] = 1  # a one per key, a zero per step upwards
        high = np.packbits(bits, bitorder="little").view("<u8")
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(high).astype(np.int64))])
        kind = {8: "<u1", 16: "<u2", 32: "<u4", 56: "<u8"}[width]
        return cls((own & np.uint64((1 << width) - 1)).astype(kind), high, zeros, base, width)

    def _after_zero(self, k: np.ndarray) -> np.ndarray:
        """Number of keys before the k-th zero of the bitmap (k from 1; 0 gives 0)."""
        word = np.clip(np.searchsorted(self.zeros, k, side="left") - 1, 0, len(self.high) - 1)
        left = k - self.zeros[word]
        free = ~self.high[word]
        at = np.zeros(len(k), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            part = free >> at.astype(np.uint64) & np.uint64((1 << half) - 1)
            count = np.bitwise_count(part).astype(np.int64)
            step = left > count
            left, at = np.where(step, left - count, left), np.where(step, at + half, at)
        return np.where(k > 0, word * 64 + at - (k - 1), 0)

    def search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many stored keys are smaller than each key, and whether it is stored."""
        own = keys - np.uint64(self.base)
        upper = (own >> np.uint64(self.width)).astype(np.int64)
        inside = (keys >= np.uint64(self.base)) & (upper >= 0) & (upper < self.zeros[-1])
        upper = np.where(inside, upper, 0)
        lo, hi = self._after_zero(upper), np.minimum(self._after_zero(upper + 1), len(self.low))
        end = hi.copy()
        want = own & np.uint64((1 << self.width) - 1)
        while (lo < hi).any():
            mid = (lo + hi) // 2
            less = (lo < hi) & (self.low[np.minimum(mid, len(self.low) - 1)] < want)
            lo, hi = np.where(less, mid + 1, lo), np.where(less | (lo >= hi), hi, mid)
        hit = inside & (lo < end) & (self.low[np.minimum(lo, len(self.low) - 1)] == want)
        return np.where(inside, lo, np.where(keys < np.uint64(self.base), 0, len(self.low))), hit

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        place, hit = self.search(keys)
        return np.where(hit, place, -1)


def _save(path: str, keys: np.ndarray, values: np.ndarray) -> None:
    coded = SortedKeys.encode(keys)
    system, local = fs.FileSystem.from_uri(path)
    system.create_dir(local.rsplit("/", 1)[0], recursive=True)
    head = np.array([coded.base, coded.width, len(coded.high), len(keys), values.dtype.itemsize],
                    "<u8")
    with system.open_output_stream(local, compression=None) as out:
        for part in (head, coded.high, coded.zeros, coded.low, values):
            raw = part.tobytes()
            out.write(raw + bytes(-len(raw) % 8))


def _load(path: str) -> tuple[SortedKeys, np.ndarray]:
    system, local = fs.FileSystem.from_uri(path)
    if isinstance(system, fs.LocalFileSystem):
        raw = np.memmap(local, np.uint8, "r")
    else:
        with system.open_input_file(local) as stream:
            raw = np.frombuffer(stream.read(), np.uint8)
    base, width, words, n, size = (int(x) for x in raw[:40].view("<u8"))
    at = 40

    def take(count: int, kind: str) -> np.ndarray:
        nonlocal at
        end = at + count * np.dtype(kind).itemsize
        out, at = raw[at:end].view(kind), end + -end % 8
        return out

    high, zeros = take(words, "<u8"), take(words + 1, "<i8")
    low = take(n, {8: "<u1", 16: "<u2", 32: "<u4", 56: "<u8"}[width])
    return SortedKeys(low, high, zeros, base, width), take(n, f"<u{size}")


@dataclass(frozen=True)
class Level:
    """The files of one level with their first keys and the entries before them."""

    paths: tuple[str, ...]
    first: tuple[int, ...]
    before: tuple[int, ...]
    entries: int

    def reader(self):
        """A function from keys to (entries with smaller keys, whether the key is stored,
        its value or 0) that opens files on first use."""
        firsts, opened = np.array(self.first, np.uint64), {}

        def look_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            places, values = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
            hits = np.zeros(len(keys), bool)
            shard = np.searchsorted(firsts, keys, side="right") - 1
            for i in np.unique(shard[shard >= 0]):
                if i not in opened:
                    opened[i] = _load(self.paths[i])
                table, stored = opened[i]
                at = np.flatnonzero(shard == i)
                place, hit = table.search(keys[at])
                places[at], hits[at] = place + self.before[i], hit
                values[at[hit]] = stored[place[hit]]
            return places, hits, values
        return look_up


def write_level(table: DataFrame, folder: str, kind: str,
                code: Callable[[np.ndarray], np.ndarray] = lambda counts: counts) -> Level:
    """Stores rows of (key, value) in signed order as sorted files. The values of equal
    keys are added up, and `code` turns the sums into what is stored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            keys, values = (np.concatenate(x) for x in zip(*parts, strict=True))
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            return keys[new], np.add.reduceat(values, new)

        def save(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}"
            _save(path, keys.view(np.uint64) ^ SIGN, code(values).astype(kind))
            return pa.RecordBatch.from_pydict({
                "path": [path], "first": pa.array(keys[:1]),
                "rows": pa.array([len(keys)], pa.int64())})

        held, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append((batch.column("key").to_numpy(), batch.column("value").to_numpy()))
                rows += batch.num_rows
            if rows >= CHUNK_ROWS:
                keys, values = merged(held)
                if len(keys) > 1:  # more rows of the last key may follow
                    yield save(keys[:-1], values[:-1])
                held, rows = [(keys[-1:], values[-1:])], 1
        if held:
            yield save(*merged(held))

    files = (table.repartitionByRange("key").sortWithinPartitions("key")
             .mapInArrow(run, "path string, first bigint, rows bigint").collect())
    files.sort(key=lambda f: f.first)  # one entry per file of up to two million rows
    before = np.cumsum([0, *(f.rows for f in files)]).tolist()
    return Level(tuple(f.path for f in files), tuple((f.first + 2**63) for f in files),
                 tuple(before[:-1]), before[-1])


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For groups of texts: first row, tokens with an END after each text, and bounds."""
    for first, hashes, firsts in hashed_words(column):
        yield (first, np.insert(hashes, firsts[1:], END), firsts + np.arange(len(firsts)))


@dataclass(frozen=True)
class Model:
    words: Level
    pairs: Level
    tokens: int

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probability of a word by its count; words never seen share that of one."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.words.entries + 1))


def _pair_keys(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of neighbouring tokens, and the places of their second words. Pairs do not
    cross texts."""
    second = np.ones(len(ids), bool)
    second[bounds[:-1]] = False
    at = np.flatnonzero(second)
    return ids[at - 1].astype(np.uint64) << np.uint64(32) | ids[at].astype(np.uint64), at


def _quantised(counts: np.ndarray) -> np.ndarray:
    return np.round((np.log10(counts - DISCOUNT) + 1) / STEP)


def train(texts: DataFrame, folder: str) -> Model:
    """Learns from every whole text in column `text`; null texts count as empty, and repeated
    rows each time. Without any rows, every word is as likely as every other."""
    shared_dir(texts.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [tokens for _, tokens, _ in _tokens(batch.column("text"))]
            if parts:
                found, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((found ^ SIGN).view(np.int64)), pa.array(n)], names=["key", "value"])

    own = texts.select("text")
    counts = (own.mapInArrow(count_words, "key bigint, value bigint")
              .groupBy("key").agg(F.sum("value").alias("value"))).checkpoint()
    total = int(counts.agg(F.sum("value")).first()[0] or 0)
    words = write_level(counts, f"{folder}/words", "<u8")
    if words.entries > MOST_WORDS:
        raise ValueError(f"{words.entries} distinct words, but pairs can number only {MOST_WORDS}")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = words.reader()
        for batch in batches:
            parts = []
            for _, tokens, bounds in _tokens(batch.column("text")):
                distinct, back = np.unique(tokens, return_inverse=True)
                parts.append(_pair_keys(look_up(distinct)[0][back], bounds)[0])
            if parts:
                found, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((found ^ SIGN).view(np.int64)), pa.array(n)], names=["key", "value"])

    # Stored once, since the ranges of keys are found by a first look at the rows.
    own.mapInArrow(count_pairs, "key bigint, value bigint").write.parquet(f"{folder}/counted")
    counted = texts.sparkSession.read.parquet(f"{folder}/counted")
    return Model(words, write_level(counted, f"{folder}/pairs", "<u2", _quantised), total)


def score(docs: DataFrame, model: Model, id_column: str = "doc_id") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) of every whole text.

    Tokens are the words, A-Z in lower case, and one end. base_score is the log10
    probability by single words and score that by pairs. Null texts are empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = model.words.reader(), model.pairs.reader()
        for batch in batches:
            out = np.zeros((4, batch.num_rows))
            for first, tokens, bounds in _tokens(batch.column("text")):
                distinct, back = np.unique(tokens, return_inverse=True)
                ids, known, seen = words(distinct)
                single = model.single(seen)
                # The successors of a context lie between its own first key and the next one's.
                context = ids.astype(np.uint64) << np.uint64(32)
                followers = pairs(context + np.uint64(1 << 32))[0] - pairs(context)[0]
                often = np.maximum(seen, 1)
                rest = np.where(known & (followers > 0), DISCOUNT * followers / often, 1)
                chance, known = single[back], known[back]
                keys, at = _pair_keys(ids[back], bounds)
                wanted, where = np.unique(keys, return_inverse=True)
                _, hit, code = pairs(wanted)
                direct = np.where(hit, 10.0 ** (STEP * code - 1), 0)[where] / often[back[at - 1]]
                chance[at] = (np.where(known[at] & known[at - 1], direct, 0)
                              + rest[back[at - 1]] * chance[at])
                rows = slice(first, first + len(bounds) - 1)
                for k, values in enumerate((np.ones(len(back)), known, np.log10(single)[back],
                                            np.log10(chance))):
                    out[k, rows] = np.add.reduceat(values.astype(float), bounds[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), *(pa.array(x.astype(np.int64)) for x in out[:2]),
                 *(pa.array(x) for x in out[2:])],
                names=[id_column, "n_tokens", "n_known", "base_score", "score"])

    own = docs.select(id_column, "text")
    return own.mapInArrow(run, f"{id_column} {own.schema[0].dataType.simpleString()}, "
                               "n_tokens bigint, n_known bigint, base_score double, score double")
