"""Pack tokenised documents into sequences of fixed capacity by minimum bin slack.

Only the number of pieces of each length matters for the packing, so the driver works on a
histogram with at most ``capacity`` entries. For each bin a subset-sum over the available lengths,
held as bits of an integer, finds the fullest combination that contains the longest piece left;
the combination is then taken as often as the pieces allow. Spark ranks the pieces of each length
and looks up the place of each rank.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygeo.llm.words import Texts, range_hashes, text_blocks, words_of
from hygeo.operators.ranks import grouped_row_number
from hygeo.session import checkpoint, ship_package
from hygeo.sources.tables import read_table

CAPACITY = 1024
#: Id that closes each document.
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
#: Words encoded in one call; the tokenizer's result objects take about a kilobyte a word.
ENCODED_WORDS = 4096
#: Words joined by line breaks into one text for the tokenizer, which costs less than a text a word.
LINE_WORDS = 64
BLOCK = 2 << 20

#: Words that a line break parts from their neighbours without changing their ids.
_SINGLE = re.compile(r" ?\S+")
_LETTER, _MARK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK[[ord(c) for c in ".,;:!?#*$%&|)"]] = True


class Encoder:
    """Token ids of whole texts, encoding each distinct word once.

    The tokenizer splits a text before the last white space in front of a word, so a word with the
    white space before it has the same ids wherever it stands.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        special = {token.content.encode(): number for number, token in self.tokenizer.get_added_tokens_decoder().items() if token.special}
        self.special = special, re.compile(b"|".join(map(re.escape, sorted(special, key=len, reverse=True))) or b"(?!)")
        self.newline = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1 << 16, dtype=np.int64)  # of word k; it starts where word k - 1 ends
        self.used = 0

    def _learn(self, keys: list[int], words: list[str]) -> None:
        single = [_SINGLE.fullmatch(word) is not None for word in words]
        for low in range(0, len(words), ENCODED_WORDS):
            part = range(low, min(low + ENCODED_WORDS, len(words)))
            alone = [i for i in part if not single[i]]
            found = [e.ids for e in self._encode([words[i] for i in alone])]
            self._remember([keys[i] for i in alone], np.fromiter(chain.from_iterable(found), dtype=np.uint32),
                           np.fromiter(map(len, found), dtype=np.int64))
            lined = [i for i in part if single[i]]
            lines = ["\n".join([words[i] for i in lined[a : a + LINE_WORDS]]) + "\n" for a in range(0, len(lined), LINE_WORDS)]
            ids = np.fromiter(chain.from_iterable(e.ids for e in self._encode(lines)), dtype=np.uint32)
            breaks = np.flatnonzero(ids == self.newline)
            self._remember([keys[i] for i in lined], ids[ids != self.newline], np.diff(breaks, prepend=-1) - 1)

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _remember(self, keys: list[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        first, total = len(self.known) + 1, self.used + len(ids)
        while total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while first + len(keys) > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[self.used : total] = ids
        self.ends[first : first + len(keys)] = self.used + np.cumsum(sizes)
        self.known.update(zip(keys, range(first, first + len(keys))))
        self.used = total

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block back to back, and where each text starts; without closing ids.

        A special token written out in a text has its own id, and parts the text around it.
        """
        numbers, pattern = self.special
        found = [(m.start(), m.end(), numbers[m.group()]) for m in pattern.finditer(texts.data.tobytes())]
        begin, end, number = np.array(found, dtype=np.int64).reshape(-1, 3).T
        whole = np.searchsorted(texts.ends, begin, side="right") == np.searchsorted(texts.ends, end - 1, side="right")
        if not whole.any():
            return self._encode_words(texts)
        begin, end, number = begin[whole], end[whole], number[whole]
        edges = np.unique(np.concatenate([texts.starts, texts.ends, begin, end]))
        ids, starts = self._encode_words(Texts(0, texts.data, edges[:-1], edges[1:]))
        # One id stands for the whole piece that holds a special token.
        piece = np.searchsorted(edges, begin)
        spelled = np.zeros(len(ids) + 1, dtype=np.int64)
        np.add.at(spelled, starts[piece] + 1, 1)
        np.add.at(spelled, starts[piece + 1], -1)
        ids = ids.copy()
        ids[starts[piece]] = number
        keep = np.cumsum(spelled[:-1]) == 0
        place = np.concatenate([[0], np.cumsum(keep)])
        return ids[keep], place[starts[np.searchsorted(edges, np.append(texts.starts, texts.ends[-1]))]]

    def _encode_words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """``encode`` for texts without special tokens."""
        words = words_of(texts)
        last = np.ones(len(words.row), dtype=bool)
        last[:-1] = words.row[1:] != words.row[:-1]
        # A longer run of white space joins with white space of other scripts before it.
        gap = np.append(words.start[1:], 0) - words.end
        joined = ~last & (gap > 1) & ((texts.data[words.end - 1] >= 0x80) | (texts.data[words.end - 1] < 0x20))
        # Letters and a mark after them are tokens apart, so "word" and "word," share their ids.
        marked = np.flatnonzero(_LETTER[texts.data[:-1]] & _MARK[texts.data[1:]]) + 1
        cut = np.zeros(len(texts.data) + 1, dtype=bool)
        for ends in (np.where(last, texts.ends[words.row], words.end)[~joined], texts.ends[texts.ends > texts.starts], marked):
            cut[ends] = True
        end = np.flatnonzero(cut)
        row = np.searchsorted(texts.ends, end - 1, side="right")
        start = np.append(0, end[:-1])
        if not len(end):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
        key, first, place = np.unique(range_hashes(texts.data, start, end), return_index=True, return_inverse=True)
        if len(self.known) + len(key) > REMEMBERED_WORDS:
            self.forget()
        keys = key.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        if new:
            raw = texts.data.tobytes()
            self._learn([keys[i] for i in new], [raw[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
        at = np.fromiter((self.known[k] for k in keys), dtype=np.int64, count=len(keys))[place]
        begin, size = self.ends[at - 1], self.ends[at] - self.ends[at - 1]
        done = np.cumsum(size)
        ids = self.ids[np.arange(done[-1]) + np.repeat(begin - (done - size), size)]
        return ids, np.concatenate([[0], done])[np.searchsorted(row, np.arange(len(texts) + 1))]


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _cut(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for texts in text_blocks(batch.column("text"), BLOCK):
                ids, starts = encoder.encode(texts)
                size = np.diff(starts) + 1
                pieces = -(-size // capacity)
                text = np.repeat(np.arange(len(texts)), pieces)
                number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = size - (pieces - 1) * capacity
                start = np.where(number == 0, 0, head[text] + (number - 1) * capacity)
                length = np.where(number == 0, head[text], capacity)
                closing = np.array([END_ID], dtype="<u4").tobytes()
                raw = ids.astype("<u4").tobytes()
                sums = []
                for a, n, closes in zip((starts[text] + start).tolist(), length.tolist(), (number == pieces[text] - 1).tolist()):
                    part = zlib.crc32(memoryview(raw)[4 * a : 4 * (a + n - closes)])
                    sums.append(zlib.crc32(closing, part) if closes else part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)).take(pa.array(text)), pa.array(number.astype(np.int32)),
                     pa.array(start), pa.array(length), pa.array(sums, type=pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def fullest_combination(available: dict[int, int], capacity: int) -> list[int]:
    """The longest available length and those that fill the rest of a bin best, longer ones first.

    ``available`` holds the number of pieces of each length.
    """
    longest = max(available)
    room = capacity - longest
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(available, reverse=True):
        left = min(available[length] - (length == longest), room // length)
        before, many = reach, 1
        while left > 0:
            many = min(many, left)
            reach |= (reach << (length * many)) & mask
            left, many = left - many, many * 2
        steps.append((length, before))
        if reach >> room & 1:
            break
    rest, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        while not before >> rest & 1:
            chosen.append(length)
            rest -= length
    return [longest, *reversed(chosen)]


def plan_bins(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int]], int]:
    """Places for all pieces: (length, first rank, first bin, offset) for runs of equal bins, and
    the number of bins."""
    left, ranks, places, bins = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        chosen = fullest_combination(left, capacity)
        times = min(left[n] // chosen.count(n) for n in set(chosen))
        offset = 0
        for length in chosen:
            places.append((length, ranks[length], bins, offset))
            ranks[length] += times
            offset += length
            left[length] -= times
            if not left[length]:
                del left[length]
        bins += times
    return places, bins


def _place(places: list[tuple[int, int, int, int]]):
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)
    key = (table[:, 0] << 44) + table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy() - 1
            at = np.searchsorted(key, (batch.column("length").to_numpy() << 44) + rank, side="right") - 1
            columns = {n: batch.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")}
            columns |= {"sequence_id": pa.array(table[at, 2] + rank - table[at, 1]), "offset": pa.array(table[at, 3])}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def pack_documents(documents: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every row of documents (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns per piece doc_id, piece (from 0), start (tokens of its document before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), sequence_id and offset. Only documents
    longer than a sequence are cut, and only their first piece is shorter than one. A null or
    empty text is the closing id alone.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = checkpoint(rows.mapInArrow(
        _cut(os.path.join(tokenizer_dir, TOKENIZER_FILE), capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long"))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, _ = plan_bins(counts, capacity)
    ranked = grouped_row_number(pieces, ["length"], [F.col("doc_id").asc(), F.col("piece").asc()], "rank")
    return ranked.mapInArrow(_place(places), "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                             "sequence_id long, offset long")


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, with the tokenizer in ``$TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
