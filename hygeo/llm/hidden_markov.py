"""Hidden Markov language model over words.

Latent states emit word classes: each of the most frequent words is a class of its own, all other
words fall into classes by their last characters, and within such a class a word has its smoothed
share of the class's count. So the model's matrices have a fixed size while the vocabulary, which
grows with the corpus, stays in a table that is joined to the texts.

Training is Baum-Welch: tasks run forward and backward over segments of the texts, Spark adds up
the expected counts, and the driver turns them into probabilities. The first rounds take small,
growing parts of the training texts to find a good start; the last rounds take all of them, so every
training text counts alike in the model. Scores come from the scaled forward recursion over the
whole text, which gives its exact likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hygeo.llm.words import LOWER_CODES, Texts, Words, range_hashes, text_blocks, words_of
from hygeo.session import checkpoint, ship_package
from hygeo.sources.tables import read_table

STATES = 12
#: Most frequent words with a class of their own, and classes of the other words.
OWN_CLASS = 4096
REST_CLASSES = 256
CLASSES = OWN_CLASS + REST_CLASSES + 1
END = CLASSES - 1
#: Most frequent words whose counts travel to the tasks; the counts of others are joined.
HEAD_WORDS = 1 << 17
#: Words in a training segment.
SEGMENT = 128
#: Upper ends of the shares of the training texts that the first rounds take.
FIRST_ROUNDS = [0.01, 0.02, 0.04, 0.07, 0.12, 0.2]
#: Rounds over all training texts after them.
FULL_ROUNDS = 2
#: Distinct words that a task gathers before it passes their counts on.
GATHERED_WORDS = 2_000_000
SCORE_BLOCK = 4 << 20


def _rest_class(texts: Texts, words: Words) -> np.ndarray:
    tail = range_hashes(texts.data, np.maximum(words.end - 2, words.start), words.end, LOWER_CODES)
    return (tail % np.uint64(REST_CLASSES)).astype(np.int64)


def _merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    word, rest, count = (np.concatenate(p) for p in zip(*parts))
    word, first, place = np.unique(word, return_index=True, return_inverse=True)
    return word, rest[first], np.bincount(place, weights=count, minlength=len(word)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0

    def batch_of(found):
        word, rest, count = found
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(rest.astype(np.int32)), pa.array(count)],
                                          names=["word", "rest", "count"])
    for batch in batches:
        for texts in text_blocks(batch.column("text")):
            words = words_of(texts, lower=True)
            parts.append(_merged([(words.hash, _rest_class(texts, words), np.ones(len(words.hash)))]))
            held += len(parts[-1][0])
            if held > GATHERED_WORDS:
                parts = [_merged(parts)]
                held = len(parts[0][0])
                if held > GATHERED_WORDS // 2:
                    yield batch_of(parts[0])
                    parts, held = [], 0
    if parts:
        yield batch_of(_merged(parts))


@dataclass
class Vocabulary:
    """What tasks need of the counts: the head words, sorted by hash, and totals by rest class."""

    word: np.ndarray
    count: np.ndarray
    rank: np.ndarray
    rest_log: np.ndarray

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is a head word, and its place among them."""
        if not len(self.word):
            return np.zeros(len(words.hash), dtype=bool), np.zeros(len(words.hash), dtype=np.int64)
        place = np.minimum(np.searchsorted(self.word, words.hash), len(self.word) - 1)
        return self.word[place] == words.hash, place

    def classes(self, texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        head, place = self.find(words)
        own = head & (self.rank[place] < OWN_CLASS) if len(self.word) else head
        kind = np.where(own, self.rank[place] if len(self.word) else 0, OWN_CLASS + _rest_class(texts, words))
        return kind, head, place


def _with_ends(words: Words, kind: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Class sequences of a block back to back, each closed by the end token, and their starts."""
    size = np.bincount(words.row, minlength=count) + 1
    start = np.concatenate([[0], np.cumsum(size)])
    sequence = np.full(start[-1], END, dtype=np.int64)
    sequence[np.arange(len(kind)) + words.row] = kind
    return sequence, start


@dataclass
class Model:
    start: np.ndarray   # state of the first token
    move: np.ndarray    # state to state
    emit: np.ndarray    # (class, state)


def _expected_counts(model: Model, sequence: np.ndarray, start: np.ndarray, into: np.ndarray) -> None:
    """Add the expected counts of a block: first CLASSES rows emissions, then moves, then starts."""
    length = np.diff(start)
    pieces = -(-length // SEGMENT)
    text = np.repeat(np.arange(len(length)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = start[text] + number * SEGMENT
    size = np.minimum(start[text + 1] - begin, SEGMENT)
    order = np.argsort(-size, kind="stable")
    begin, size, opening = begin[order], size[order], number[order] == 0
    active = np.searchsorted(-size, -np.arange(size[0]), side="left")
    state = np.where(opening[:, None], model.start, model.start @ model.move)
    forward, scale = [], []
    for t, n in enumerate(active):
        state = (state[:n] if t == 0 else state[:n] @ model.move) * model.emit[sequence[begin[:n] + t]]
        scale.append(state.sum(axis=1, keepdims=True))
        state = state / scale[-1]
        forward.append(state)
    back = np.ones((len(begin), STATES))
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        share = forward[t] * back[:n]
        share /= share.sum(axis=1, keepdims=True)
        at = sequence[begin[:n] + t]
        for k in range(STATES):
            into[:CLASSES, k] += np.bincount(at, weights=share[:, k], minlength=CLASSES) if n > 512 else 0
        if n <= 512:
            np.add.at(into, at, share)
        if t == 0:
            into[-1] += share[opening].sum(axis=0)
        else:
            ahead = model.emit[at] * back[:n] / scale[t]
            into[CLASSES : CLASSES + STATES] += model.move * (forward[t - 1][:n].T @ ahead)
            back = back.copy()
            back[:n] = ahead @ model.move.T


def _expect(model: Model, vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES + STATES + 1, STATES))
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                words = words_of(texts, lower=True)
                sequence, start = _with_ends(words, vocabulary.classes(texts, words)[0], len(texts))
                _expected_counts(model, sequence, start, total)
        flat = total.reshape(-1)
        at = np.flatnonzero(flat > 1e-6)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], names=["place", "amount"])
    return run


def _maximise(total: np.ndarray, common: np.ndarray) -> Model:
    """Probabilities from expected counts; a little of the common distribution keeps all above 0."""
    emit = total[:CLASSES] + 5.0 * common[:, None]
    move = total[CLASSES : CLASSES + STATES] + 0.1
    start = total[-1] + 0.1
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _log_likelihood(model: Model, sequence: np.ndarray, start: np.ndarray) -> np.ndarray:
    """log10 likelihood of each whole sequence by the scaled forward recursion."""
    length = np.diff(start)
    order = np.argsort(-length, kind="stable")
    begin = start[:-1][order]
    active = np.searchsorted(-length[order], -np.arange(length.max()), side="left")
    total = np.zeros(len(length))
    state = np.tile(model.start, (len(length), 1))
    for t, n in enumerate(active):
        state = (state[:n] if t == 0 else state[:n] @ model.move) * model.emit[sequence[begin[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(length))
    out[order] = total
    return out


def _score(model: Model, vocabulary: Vocabulary, end_count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text"), SCORE_BLOCK):
                words, n = words_of(texts, lower=True), len(texts)
                kind, head, place = vocabulary.classes(texts, words)
                sequence, start = _with_ends(words, kind, n)
                shares = np.log10(vocabulary.count[place] + 1.0) if len(vocabulary.word) else np.zeros(len(kind))
                known = np.where(head, shares, 0.0)
                rest = kind >= OWN_CLASS
                inner = np.where(rest, known - vocabulary.rest_log[np.maximum(kind - OWN_CLASS, 0)], 0.0)
                row, word = words.row[~head], words.hash[~head]
                order = np.lexsort((word, row))
                row, word = row[order], word[order]
                new = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (row[1:] != row[:-1])])[: len(row)])
                ends = np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=n))]).astype(np.int32)
                others = pa.StructArray.from_arrays(
                    [pa.array(word[new].view(np.int64)), pa.array(np.diff(np.append(new, len(row))).astype(np.int32))],
                    names=["word", "times"])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(texts.first, n),
                    pa.array(np.diff(start)),
                    pa.array(np.bincount(words.row[head], minlength=n) + int(end_count > 0)),
                    pa.array(np.bincount(words.row, weights=known, minlength=n) + np.log10(end_count + 1.0)),
                    pa.array(_log_likelihood(model, sequence, start) + np.bincount(words.row, weights=inner, minlength=n)),
                    pa.ListArray.from_arrays(pa.array(ends), others),
                ], names=["doc_id", "n_tokens", "head_known", "head_log", "head_score", "others"])
    return run


def hidden_markov_scores(documents: DataFrame, training: Column) -> DataFrame:
    """Learn from the rows of documents (doc_id, text) that satisfy ``training``; score all rows.

    Words are read with A-Z as a-z; each text ends with an end token. Returns per row doc_id,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability under
    add-one word frequencies) and score (log10 probability under the model). A null text is empty:
    its only token is the end.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    learn = rows.filter(F.coalesce(training, F.lit(False)))
    counts = checkpoint(learn.select("text").mapInArrow(_count_words, "word long, rest int, count long")
                        .groupBy("word").agg(F.min("rest").alias("rest"), F.sum("count").alias("count")))
    end_count = learn.count()
    head = counts.orderBy(F.desc("count"), "word").limit(HEAD_WORDS).toArrow()
    by_rest = counts.groupBy("rest").agg(F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("words")).collect()
    train_tokens = sum(r.tokens for r in by_rest) + end_count
    distinct = sum(r.words for r in by_rest) + int(end_count > 0)

    word, rest, count = (head.column(c).to_numpy() for c in ("word", "rest", "count"))
    rest_tokens, rest_words = np.zeros(REST_CLASSES), np.zeros(REST_CLASSES)
    for r in by_rest:
        rest_tokens[r.rest], rest_words[r.rest] = r.tokens, r.words
    rest_tokens -= np.bincount(rest[:OWN_CLASS], weights=count[:OWN_CLASS], minlength=REST_CLASSES)
    rest_words -= np.bincount(rest[:OWN_CLASS], minlength=REST_CLASSES)
    order = np.argsort(word.view(np.uint64))
    vocabulary = Vocabulary(word.view(np.uint64)[order], count[order], order, np.log10(rest_tokens + rest_words + 1))

    common = np.zeros(CLASSES)
    common[: min(len(count), OWN_CLASS)] = count[:OWN_CLASS]
    common[OWN_CLASS:END], common[END] = rest_tokens, end_count
    common = (common + 0.5) / (common + 0.5).sum()
    random = np.random.default_rng(3)
    model = Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / (STATES - 1)), common[:, None] * random.gamma(2.0, 0.5, (CLASSES, STATES)))
    np.fill_diagonal(model.move, 0.9)
    model.emit /= model.emit.sum(axis=0)
    spread = F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(1_000_000)) / 1_000_000
    kept, low = np.zeros((CLASSES + STATES + 1, STATES)), 0.0
    for high in [*FIRST_ROUNDS, *[None] * FULL_ROUNDS]:
        part = learn.filter((spread >= low) & (spread < high)) if high else learn
        found = (part.select("text").mapInArrow(_expect(model, vocabulary), "place long, amount double")
                 .groupBy("place").agg(F.sum("amount").alias("amount")).toArrow())
        total = np.zeros(kept.size)
        total[found.column("place").to_numpy()] = found.column("amount").to_numpy()
        # Small parts lean on the counts before them; all texts together need no others.
        kept = total.reshape(kept.shape) + (0.3 * kept if high else 0.0)
        model, low = _maximise(kept, common), high

    scored = checkpoint(rows.mapInArrow(
        _score(model, vocabulary, end_count),
        "doc_id long, n_tokens long, head_known long, head_log double, head_score double, "
        "others array<struct<word: long, times: int>>").withColumn("row", F.monotonically_increasing_id()))
    others = (scored.select("row", F.explode("others").alias("o")).select("row", "o.word", "o.times")
              .join(counts.select("word", "count"), "word").groupBy("row")
              .agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("count") + 1.0)).alias("log")))
    tail = F.coalesce("log", F.lit(0.0))
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("head_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("head_log") + tail - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        (F.col("head_score") + tail).alias("score"))


def language_model_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of the ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = hidden_markov_scores(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
