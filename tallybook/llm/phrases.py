"""Phrases whose words stand together more often than their parts explain.

Mining works on relations, length by length. The occurrence relation holds every word in
the order of document, piece and position. It is stored in blocks of bounded size, each
with its own small vocabulary, so one row is a sorted stretch of the relation. To extend
phrases by a word, a block merges the relation with itself at adjacent positions of a
piece. Equal phrases are counted inside a block before they leave it, so a very common
phrase sends one row per block. Only occurrences of frequent phrases, which each block gets
back as a semi-join, are extended to the next length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.words import mix, span_hashes, text_buffers, text_groups
from tallybook.operators.iterative import cut_lineage
from tallybook.session import run_dir

LEAST = 10  # occurrences of a phrase
ABSORBED = 50  # percent of a phrase's occurrences inside a longer one that make it redundant
TOP = 2000
BLOCK_WORDS = 2_000_000
BROADCAST_WORDS = 1_000_000  # 16 bytes each; more are joined by a shuffle
NO_LANGUAGE = "und"

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True  # bytes that end a piece
_GAPS = _BREAKS.copy()
_GAPS[list(b" \t")] = True  # bytes that end a word

# `items` are the compressed places of the words in the vocabulary, with -1 before each piece.
_RELATION = ("block bigint, items binary, "
             "vocabulary array<struct<word: bigint, lang: string, text: string, n: bigint>>")


def _edges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the texts that `bounds` marks, and whether it is the
    first of its piece."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_GAPS[data]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = bounds[(bounds > 0) & (bounds < len(data))]
    starts[cut] = inside[cut + 1]  # words end where texts end
    ends[cut] = inside[cut]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[data])])
    text = np.searchsorted(bounds, starts, side="right")
    first = np.ones(len(starts), dtype=bool)
    first[1:] = (breaks[starts[1:]] != breaks[ends[:-1]]) | (text[1:] != text[:-1])
    return starts, ends, first


class _Block:
    """A stretch of the occurrence relation that is still growing."""

    def __init__(self) -> None:
        self.words: list[np.ndarray] = []
        self.firsts: list[np.ndarray] = []
        self.texts: dict[int, tuple[str, str]] = {}
        self.size = 0

    def add(self, words: np.ndarray, first: np.ndarray, spell) -> None:
        self.words.append(words)
        self.firsts.append(first)
        self.size += len(words)
        new, at = np.unique(words, return_index=True)
        for word, place in zip(new.tolist(), at.tolist(), strict=True):
            if word not in self.texts:
                self.texts[word] = spell(place)

    def as_batch(self, number: int) -> pa.RecordBatch:
        words, first = np.concatenate(self.words), np.concatenate(self.firsts)
        found, local, n = np.unique(words, return_inverse=True, return_counts=True)
        items = np.full(len(words) + int(first.sum()), -1, np.int32)
        items[np.arange(len(words)) + np.cumsum(first)] = local
        langs, texts = zip(*(self.texts[word] for word in found.tolist()), strict=True)
        vocabulary = pa.StructArray.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(langs, pa.string()),
             pa.array(texts, pa.string()), pa.array(n.astype(np.int64))],
            names=["word", "lang", "text", "n"])
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([zstandard.compress(items.tobytes())]),
             pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), vocabulary)],
            names=["block", "items", "vocabulary"])


def _occurrences(block_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 33, _Block()
        for batch in batches:
            data, bounds = text_buffers(batch.column("text"))
            langs = batch.column("lang").to_pylist()
            seeds = np.array([xxhash.xxh64_intdigest(lang) for lang in langs], np.uint64)
            for low, high in text_groups(bounds):
                part = data[bounds[low]:bounds[high]]
                own = bounds[low:high + 1] - bounds[low]
                starts, ends, first = _edges(part, own)
                text = low + np.searchsorted(own, starts, side="right") - 1
                words = mix(span_hashes(part, starts, ends, lower=True) ^ seeds[text])
                raw = part.tobytes()

                def spell(i: int, raw=raw, starts=starts, ends=ends, text=text) -> tuple[str, str]:
                    return langs[text[i]], raw[starts[i]:ends[i]].lower().decode()
                # A block may end before any piece, as phrases lie inside pieces.
                at = 0
                while at < len(words):
                    room = at + block_words - block.size
                    ahead = np.flatnonzero(first[room:]) if room < len(words) else []
                    stop = room + int(ahead[0]) if len(ahead) else len(words)
                    block.add(words[at:stop], first[at:stop], lambda i, at=at: spell(at + i))
                    at = stop
                    if block.size >= block_words:
                        yield block.as_batch(number)
                        number, block = number + 1, _Block()
        if block.size:
            yield block.as_batch(number)
    return run


def _pairs(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a word is followed by another of its piece, and each such pair as one
    number."""
    at = np.flatnonzero((items[:-1] >= 0) & (items[1:] >= 0))
    return at, items[at].astype(np.int64) << 32 | items[at + 1]


def _pair_keys(pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One key per pair that is the same in all blocks."""
    return (mix(words[pairs >> 32], 1) + mix(words[pairs & 0xFFFFFFFF], 2)).view(np.int64)


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(block, items, words) of every stretch of the relation."""
    for block, items, words in zip(*map(batch.column, ("block", "items", "words")), strict=True):
        yield (block.as_py(), np.frombuffer(zstandard.decompress(items.as_py()), np.int32),
               words.values.to_numpy())


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, pair, n): how often each pair stands in a block."""
    for batch in batches:
        for block, items, words in _stretches(batch):
            found, n = np.unique(_pairs(items)[1], return_counts=True)
            keys = _pair_keys(found, words.view(np.uint64))
            order = np.lexsort((keys, n))  # like rows side by side compress better in the shuffle
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), block)), pa.array(keys[order]),
                 pa.array(n[order].astype(np.int32))],
                names=["block", "pair", "n"])


def _extend(left: pa.Table, right: pa.Table) -> pa.Table:
    """(a, b, c, n): how often each phrase of three words that consists of two frequent pairs
    stands in a block. Frequent pairs whose total the block was given come with c null."""
    out = []
    frequent, total = (right.column(c).to_numpy() for c in ("pair", "total"))
    order = np.argsort(frequent)
    frequent, total = np.append(frequent[order], 0), np.append(total[order], -1)
    for batch in left.to_batches():
        for _, items, words in _stretches(batch):
            at, pairs = _pairs(items)
            found, place = np.unique(pairs, return_inverse=True)
            keys = _pair_keys(found, words.view(np.uint64))
            row = np.searchsorted(frequent[:-1], keys)
            keep = (frequent[row] == keys) & (total[row] >= 0)
            named = keep & (total[row] > 0)
            out.append((words[found[named] >> 32], words[found[named] & 0xFFFFFFFF],
                        np.zeros(named.sum(), np.int64), total[row[named]], np.ones(named.sum(), bool)))
            stays = keep[place]
            joined = np.flatnonzero(stays[:-1] & stays[1:] & (at[1:] == at[:-1] + 1))
            number = np.cumsum(keep) - 1  # frequent pairs by their order in the block
            longer, n = np.unique(number[place[joined]] << 32 | items[at[joined] + 2],
                                  return_counts=True)
            first = found[keep][longer >> 32] if len(longer) else longer
            out.append((words[first >> 32], words[first & 0xFFFFFFFF],
                        words[longer & 0xFFFFFFFF], n, np.zeros(len(longer), bool)))
    a, b, c, n, pair = (np.concatenate(x) for x in zip(*out, strict=True))
    return pa.table({"a": a, "b": b, "c": pa.array(c, mask=pair), "n": n.astype(np.int64)})


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases (a, b, c, f) with l, r and score of the cut that scores lowest."""
    def part(frame: DataFrame, count: str, **names: str) -> DataFrame:
        return frame.select(F.col("f").alias(count), *[F.col(k).alias(v) for k, v in names.items()])

    score = ("cast(1000000 AS decimal(38,0)) * cast(f AS decimal(38,0)) * cast(f AS decimal(38,0))"
             " div (cast({} AS decimal(38,0)) * cast({} AS decimal(38,0)))")
    pairs, triples = phrases.filter("c IS NULL"), phrases.filter("c IS NOT NULL")
    two = (pairs.join(part(words, "l", word="a"), "a").join(part(words, "r", word="b"), "b")
           .withColumn("score", F.expr(score.format("l", "r"))))
    three = (triples.join(part(words, "l1", word="a"), "a").join(part(words, "r2", word="c"), "c")
             .join(part(pairs, "r1", a="b", b="c"), ["b", "c"])
             .join(part(pairs, "l2", a="a", b="b"), ["a", "b"])
             .withColumn("cut", F.least(*[
                 F.struct(F.expr(score.format(f"l{k}", f"r{k}")).alias("score"), F.lit(k).alias("k"),
                          F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)])))
    columns = ["a", "b", "c", "f", "l", "r", "score"]
    return two.select(columns).unionByName(three.select("a", "b", "c", "f", "cut.l", "cut.r",
                                                        "cut.score"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST,
                 absorbed: int = ABSORBED, top: int = TOP, block_words: int = BLOCK_WORDS
                 ) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best phrases of two or three words of
    each language (a null one is `und`).

    Words are in lower case (A-Z only) and lie in pieces between punctuation marks or line
    ends; phrases never leave a piece. `n` counts a language's words and `a` the phrase's
    occurrences, at least `least`. A phrase can be cut into two parts, which occur `l` and
    `r` times; the cut with the lowest score, 1000000 * a * a / (l * r) rounded down, counts.
    A pair goes if a phrase of three words around it holds `absorbed` percent of its
    occurrences or more. Repeated rows count each time. Null and empty texts have no words,
    and a table without words gives no rows. Words and pairs are told apart by
    64-bit hashes.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "phrases")
    (docs.select(F.col(text).alias("text"), F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"))
     .mapInArrow(_occurrences(block_words), _RELATION).write.parquet(folder))
    stored = spark.read.schema(_RELATION).parquet(folder)
    vocabulary = stored.select(F.inline("vocabulary"))
    sizes = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    # A frequent phrase has only frequent words, so only those are spelt out.
    common = cut_lineage(vocabulary.groupBy("word").agg(F.sum("n").alias("f")).filter(F.col("f") >= least))
    if common.count() <= BROADCAST_WORDS:
        common = F.broadcast(common)
    words = cut_lineage(vocabulary.join(common, "word").select("word", "lang", "text", "f").distinct())
    relation = stored.select("block", "items", F.col("vocabulary.word").alias("words"))

    counted = relation.mapInArrow(_count_pairs, "block bigint, pair bigint, n int")
    same = Window.partitionBy("pair")
    # One block of each pair is given its total and names it.
    one = F.col("block") == F.min("block").over(same)
    frequent = (counted.select("block", "pair", F.sum("n").over(same).alias("f"), one.alias("one"))
                .filter(F.col("f") >= least)
                .select("block", "pair", F.when(F.col("one"), F.col("f")).otherwise(0).alias("total")))
    phrases = cut_lineage(
        relation.groupBy("block").cogroup(frequent.groupBy("block"))
        .applyInArrow(_extend, "a bigint, b bigint, c bigint, n bigint")
        .groupBy("a", "b", "c").agg(F.sum("n").alias("f")).filter(F.col("f") >= least))

    triples = phrases.filter("c IS NOT NULL")
    longest = (triples.select("a", "b", "f").unionByName(triples.select(
        F.col("b").alias("a"), F.col("c").alias("b"), "f")).groupBy("a", "b")
        .agg(F.max("f").alias("longer")).withColumn("pair", F.lit(True)))
    kept = (_scored(phrases, words.select("word", "f"))
            .withColumn("pair", F.col("c").isNull()).join(longest, ["a", "b", "pair"], "left")
            .filter(F.coalesce(100 * F.col("longer") < absorbed * F.col("f"), F.lit(True))))

    def spelt(word: str) -> DataFrame:
        return words.select(F.col("word").alias(word), F.col("text").alias(f"{word}_text"))
    named = (kept.join(words.select(F.col("word").alias("a"), "lang", F.col("text").alias("a_text")),
                       "a").join(spelt("b"), "b").join(spelt("c"), "c", "left")
             .withColumn("phrase", F.concat_ws(" ", "a_text", "b_text", "c_text")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    return (named.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .join(sizes, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", F.col("f").alias("a"), "l", "r",
                    "n", "score"))
