"""Removal of lines that repeat across documents.

Each line is reduced to a key; keys found in enough documents keep their lines
only in the document with the largest id. Only key hashes travel: they are
range-partitioned on (key, document) and streamed in that order, so each task
sees a key's documents one after another and needs to remember only the current
key. A key that a third of all documents share spans many partitions; a summary
of the first and last key of every partition joins its pieces. The verdicts
return as one compressed bitmap of kept lines per document, and each text is
then rewritten where it lies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.words import WHITESPACE
from tallybook.session import shared_dir

MIN_KEY_CHARS = 20
MIN_DOCUMENTS = 3

_NO_ID = -(2**63)  # stands for a null document id, which sorts below all others
_KEYS = "k1 bigint, k2 bigint, doc bigint, tag int, line int"
_DROPS = "doc bigint, tag int, line int"
_EDGES = "part int, k1 bigint, k2 bigint, docs bigint"


def _identified(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Adds the keys that name a row: its id, and a hash of the text that tells
    apart rows which share an id."""
    return (docs.withColumn("_doc", F.coalesce(F.col(id_column), F.lit(_NO_ID)).cast("long"))
            .withColumn("_tag", F.hash(text)))


def _line_keys(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text").cast(pa.large_string()).fill_null("")
            lines = pc.split_pattern(text, "\n")
            row = pc.list_parent_indices(lines).to_numpy()
            flat = pc.ascii_lower(pc.utf8_trim(lines.flatten(), characters=WHITESPACE))
            number = np.arange(len(row)) - lines.offsets.to_numpy()[row]
            long = np.flatnonzero(pc.greater_equal(pc.utf8_length(flat), min_chars)
                                  .to_numpy(zero_copy_only=False))
            digests = b"".join(map(xxhash.xxh3_128_digest, flat.take(pa.array(long)).to_pylist()))
            halves = np.frombuffer(digests, dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                 batch.column("_doc").take(pa.array(row[long])),
                 batch.column("_tag").take(pa.array(row[long])),
                 pa.array(number[long].astype(np.int32))],
                names=["k1", "k2", "doc", "tag", "line"])
    return run


def _starts(a: np.ndarray, previous) -> np.ndarray:
    """Where a value differs from the one before it."""
    out = np.empty(len(a), dtype=bool)
    out[1:] = a[1:] != a[:-1]
    out[0] = previous is None or a[0] != previous
    return out


def _edge_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last key of a partition with their numbers of documents."""
    found: list[list[int]] = []
    key, doc = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        k1, k2, docs = (batch.column(c).to_numpy() for c in ("k1", "k2", "doc"))
        new_key = _starts(k1, key and key[0]) | _starts(k2, key and key[1])
        new_doc = new_key | _starts(docs, doc)
        runs = np.union1d([0], np.flatnonzero(new_key))
        counts = np.add.reduceat(new_doc.astype(np.int64), runs)
        if not new_key[0]:
            found[-1][2] += int(counts[0])
        for run in sorted({0, len(runs) - 1}):
            if new_key[runs[run]]:
                found[1:] = []
                found.append([int(k1[runs[run]]), int(k2[runs[run]]), int(counts[run])])
        key, doc = (k1[-1], k2[-1]), docs[-1]
    part = TaskContext.get().partitionId()
    yield pa.RecordBatch.from_pylist(
        [{"part": part, "k1": a, "k2": b, "docs": n} for a, b, n in found],
        schema=pa.schema([("part", pa.int32()), ("k1", pa.int64()), ("k2", pa.int64()),
                          ("docs", pa.int64())]))


def _neighbours(edges: list) -> dict[int, dict[tuple[int, int], tuple[int, int]]]:
    """Per partition and edge key: documents of that key in earlier and in later
    partitions. `edges` has at most two rows per partition."""
    totals: dict[tuple[int, int], int] = {}
    out: dict[int, dict[tuple[int, int], tuple[int, int]]] = {}
    for e in edges:
        totals[e.k1, e.k2] = totals.get((e.k1, e.k2), 0) + e.docs
    before: dict[tuple[int, int], int] = {}
    for e in sorted(edges, key=lambda e: e.part):
        key = (e.k1, e.k2)
        earlier = before.get(key, 0)
        before[key] = earlier + e.docs
        if totals[key] > e.docs:
            out.setdefault(e.part, {})[key] = (earlier, totals[key] - earlier - e.docs)
    return out


def _repeats(neighbours, min_documents: int):
    """Streams sorted keys and returns the lines to drop: those of every document
    but a key's first, once the key is known to have `min_documents`. Until then
    at most the lines of that many documents wait."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        beside = neighbours.value.get(TaskContext.get().partitionId(), {})
        key, doc, seen, waiting = None, None, 0, []
        for batch in batches:
            if not batch.num_rows:
                continue
            k1, k2, docs = (batch.column(c).to_numpy() for c in ("k1", "k2", "doc"))
            new_key = _starts(k1, key and key[0]) | _starts(k2, key and key[1])
            new_doc = new_key | _starts(docs, doc)
            group = np.cumsum(new_key)  # 0: the key that the last batch ended with
            starts = np.flatnonzero(new_key)
            bases = np.concatenate([[seen], np.zeros(len(starts), np.int64)])
            later = np.zeros(len(starts) + 1, np.int64)
            if key is not None:
                later[0] = beside.get(key, (0, 0))[1]
            if beside:
                for g, at in enumerate(starts):
                    if found := beside.get((int(k1[at]), int(k2[at]))):
                        bases[g + 1], later[g + 1] = found
            count = np.cumsum(new_doc)
            offset = np.concatenate([[0], count[starts] - 1])
            place = count - offset[group] + bases[group]  # 1: the key's first document
            total = np.zeros(len(starts) + 1, np.int64)
            total[0] = seen
            np.maximum.at(total, group, place)
            repeated = total + later >= min_documents
            drop = repeated[group] & (place > 1)
            rows = batch.select(["doc", "tag", "line"])
            if waiting and repeated[0]:
                yield from waiting
            if len(starts) or repeated[0]:
                waiting = []
            undecided = (group == len(starts)) & (place > 1) & ~repeated[-1]
            if undecided.any():
                waiting.append(rows.filter(pa.array(undecided)))
            yield rows.filter(pa.array(drop))
            key, doc, seen = (int(k1[-1]), int(k2[-1])), docs[-1], int(total[-1])
    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for drops in batch.column("drops"):
            lines = drops.values.to_numpy()
            keep = np.ones((int(lines.max()) // 8 + 1) * 8, dtype=bool)
            keep[lines] = False
            maps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("tag"),
                                          pa.array(maps, pa.binary())],
                                         names=["doc", "tag", "keep"])


def keep_bitmaps(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                 min_chars: int = MIN_KEY_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc, tag, keep) for each document that loses lines.

    `keep` is a zlib-compressed little-endian bitmap with a bit per line, set for
    lines that stay; lines beyond its end stay too. `tag` is the hash of the text.
    A line's key is the line without the white space at its ends and with A-Z in
    lower case, compared by a 128-bit hash. A key of at least `min_chars`
    characters in at least `min_documents` documents loses all lines outside the
    largest document id that holds it.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    named = _identified(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")),
                        "id", "text")
    keys = named.select("text", "_doc", "_tag").mapInArrow(_line_keys(min_chars), _KEYS)
    order = ["k1", "k2", F.desc("doc")]
    # Written out once: both passes below must see the same partitions.
    ranged = (keys.repartitionByRange(*order)
              .sortWithinPartitions(*order, "tag", "line").checkpoint())
    edges = ranged.mapInArrow(_edge_keys, _EDGES).collect()
    neighbours = spark.sparkContext.broadcast(_neighbours(edges))
    drops = ranged.mapInArrow(_repeats(neighbours, min_documents), _DROPS)
    return (drops.groupBy("doc", "tag").agg(F.collect_set("line").alias("drops"))
            .mapInArrow(_bitmaps, "doc bigint, tag int, keep binary"))


def kept_lines(bitmap: bytes, count: int) -> np.ndarray:
    """For each of `count` lines whether it stays."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little")
    keep = np.ones(count, dtype=bool)
    keep[:min(count, len(bits))] = bits[:count]
    return keep


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("_text").to_pylist()
        totals = [1 if x is None else x.count("\n") + 1 for x in texts]
        dropped = [0] * len(texts)
        for i, bitmap in enumerate(batch.column("keep").to_pylist()):
            if bitmap is not None:
                keep = kept_lines(bitmap, totals[i])
                texts[i] = "\n".join(compress(texts[i].split("\n"), keep))
                dropped[i] = totals[i] - int(keep.sum())
        yield pa.RecordBatch.from_arrays(
            [batch.column("_row"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
             pa.array(dropped, pa.int64())], names=["_row", "_text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                        min_chars: int = MIN_KEY_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """`docs` with repeated lines removed from `text`, plus n_lines (before) and
    n_dropped.

    A null or empty text is one empty line and stays as it is. Rows sharing an
    id count as one document; repeated rows all get the same result. A null id
    counts as one document below all others. A document whose lines all go keeps
    an empty text. Other columns pass through unchanged.
    """
    bitmaps = keep_bitmaps(docs, id_column, text, min_chars, min_documents)
    others = [c for c in docs.columns if c != text]
    rows = _identified(docs, id_column, text).select(
        F.struct(F.lit(True).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("_row"),
        F.col(text).alias("_text"), "_doc", "_tag")
    marked = rows.join(bitmaps, (F.col("_doc") == F.col("doc")) & (F.col("_tag") == F.col("tag")),
                       "left").select("_row", "_text", "keep")
    row_type = rows.schema["_row"].dataType.simpleString()
    rewritten = marked.mapInArrow(
        _rewrite, f"_row {row_type}, _text string, n_lines bigint, n_dropped bigint")
    return rewritten.select(*[F.col("_text").alias(c) if c == text else F.col("_row")[c].alias(c)
                              for c in docs.columns], "n_lines", "n_dropped")
