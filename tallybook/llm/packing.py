"""Packing documents into training sequences of bounded length, in order.

The documents of a task form one stream of token ids. Sequences are windows of
that stream; a dynamic program chooses their cuts among document ends, sentence
ends and, inside long sentences, a grid of other places. It minimises padding plus
a penalty for text that a cut takes apart. The best earlier cut for each place is
the minimum of a sliding window, kept in a monotone queue, so the time is linear.
No row leaves its task, and nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 1024
END_ID = 0  # follows every document
SENTENCE_COST = 8  # padding that is worth a cut between sentences of a document
INSIDE_COST = 64  # and one inside a sentence
GRID = 32

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# The pattern looks ahead from every character of a run of white space, which takes a stack
# as deep as the run is long. Longer runs than this are cut out before.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")

_PIECE = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def rank_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Tokenizer:
    """Byte-level BPE from a rank file. The end-of-text marker is one id."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                           special_tokens={END_OF_TEXT: len(ranks)})
        self.ends_sentence = np.zeros(len(ranks) + 1, dtype=bool)
        for token, rank in ranks.items():
            self.ends_sentence[rank] = token.rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n"))

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text):
            # The last space belongs to what follows, if anything does.
            follows = space.end() < len(text) and not text.startswith(END_OF_TEXT, space.end())
            end = space.end() - follows
            ids += self._encode(text[at:space.start()])
            ids += self._encoding._encode_single_piece(text[space.start():end])
            at = end
        return ids + self._encode(text[at:])

    def _encode(self, text: str) -> list[int]:
        if END_OF_TEXT in text:
            return self._encoding.encode(text, allowed_special="all")
        return self._encoding.encode_ordinary(text)


def choose_cuts(places: np.ndarray, costs: np.ndarray, length: int = LENGTH) -> list[int]:
    """The cheapest cuts of a stream into windows of at most `length`.

    `places` are the allowed cuts in order, the stream's end last, no two further
    apart than `length`; `costs` are their penalties. Returns the chosen places.
    The last window is not charged for padding.
    """
    best: deque[tuple[float, int, int]] = deque([(0.0, 0, -1)])  # value, place, index
    before = [0] * len(places)
    end = len(places) - 1
    for i, (place, cost) in enumerate(zip(places.tolist(), costs.tolist(), strict=True)):
        while place - best[0][1] > length:
            best.popleft()
        value, _, before[i] = best[0]
        if i == end:
            # Only the earlier costs count: each value holds its own place once more.
            before[i] = min(best, key=lambda entry: entry[0] - entry[1])[2]
            break
        value += cost + length
        while best and best[-1][0] >= value:
            best.pop()
        best.append((value, place, i))
    cuts, i = [], end
    while i >= 0:
        cuts.append(int(places[i]))
        i = before[i]
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cuts of a stream with their costs."""
    cost = np.full(len(ids) + 1, np.inf)
    cost[GRID::GRID] = INSIDE_COST
    cost[1:][ends_sentence[ids]] = SENTENCE_COST
    cost[doc_ends] = 0
    places = np.flatnonzero(cost < np.inf)
    return places, cost[places]


def sequence_bounds(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray,
                    length: int = LENGTH) -> np.ndarray:
    """Starts of all sequences, with the stream's end last. What is left over at the
    end is cut into sequences of a power of two tokens, which need no padding."""
    cuts = choose_cuts(*cut_places(ids, doc_ends, ends_sentence), length)
    bounds = [0, *cuts[:-1]]
    while bounds[-1] < cuts[-1]:
        bounds.append(bounds[-1] + min(length, 1 << (cuts[-1] - bounds[-1]).bit_length() - 1))
    return np.array(bounds)


def _pack(path: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(path)
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = []
            for text in batch.column("text"):
                parts.append(np.array([*tokenizer.encode(text.as_py() or ""), END_ID], np.uint32))
            ids = np.concatenate(parts)
            ends = np.cumsum([len(p) for p in parts])
            bounds = sequence_bounds(ids, ends, tokenizer.ends_sentence, length)
            cuts = np.union1d(bounds, ends)
            starts, stops = cuts[:-1], cuts[1:]
            doc = np.searchsorted(ends, starts, side="right")
            place = np.searchsorted(bounds, starts, side="right") - 1
            sizes = np.diff(ends, prepend=0)
            raw = pa.py_buffer(ids.astype("<u4").tobytes())
            pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [
                None, pa.py_buffer((cuts * 4).astype(np.int64).tobytes()), raw])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(doc)),
                 pa.array(starts - (ends - sizes)[doc]), pa.array(stops - starts),
                 pieces.cast(pa.binary()), pa.array(sizes[doc]), pa.array(place + sequence),
                 pa.array(starts - bounds[place])],
                names=["row", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(bounds) - 1
    return run


def pack(docs: DataFrame, ranks: str | None = None, id_column: str = "doc_id",
         text: str = "text", length: int = LENGTH) -> DataFrame:
    """Pieces of documents with their places in sequences of at most `length` ids.

    A row per piece: the document's id, `start` (ids of the document before it),
    `length`, `ids` (little-endian unsigned 32-bit), `doc_tokens` (of the whole
    document with the closing id 0), `sequence_id` and `offset` there. Pieces follow
    each other in the order of the input. A null or empty text is the closing id
    alone. Repeated rows are packed each. Other columns are not read.
    """
    own = docs.select(F.col(id_column).alias("row"), F.col(text).alias("text"))
    kind = own.schema["row"].dataType.simpleString()
    return (own.mapInArrow(_pack(ranks or rank_file(), length), f"row {kind}, {_PIECE}")
            .withColumnRenamed("row", id_column))
