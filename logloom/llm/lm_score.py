"""Scoring texts by the probability of all their segmentations into subwords.

A unigram model gives each piece of an existing subword vocabulary a probability. A word's probability
is the sum over all ways to build it from pieces, which a forward recursion over the word's positions
adds up in log space. Piece probabilities start from the vocabulary's order of scores and are fitted to
the training texts by expectation maximisation.

All of this happens once for each different word: the corpus is first reduced to a word table. The most
frequent words' scores are then sent to all tasks, which add them up while they read the texts again.
The rest of the words meet their scores in a shuffle join, in which no key is frequent.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logloom.llm.common import bucket_of, read_corpus, slices, stored, utf8
from logloom.llm.packing import tokenizer_file

FOLDS = 5
HELD_OUT_FOLD = 1
#: The token after each text's last word. No word contains a line break.
END = b"\n"
#: The most frequent words, whose scores each Python worker holds (about 50 MB).
FREQUENT_WORDS = 250_000
FITTING_STEPS = 2

_COUNTED_AT_ONCE = 300_000
_SHORT = 48
_HASH = np.uint64(0x9E3779B97F4A7C15)
_PARTS = ("row bigint, key bigint, n int, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
          "base double, lm double")


class Pieces:
    """A subword vocabulary with natural log probabilities; bytes stand in for missing characters."""

    def __init__(self, pieces: list[str], logp: np.ndarray):
        # The last entry of logp belongs to one byte, the one before it to the end of a text.
        self.pieces, self.logp = {piece: i for i, piece in enumerate(pieces)}, logp
        self.byte, self.end, self.longest = len(pieces) + 1, len(pieces), max(map(len, pieces))
        prefixes = {piece[:n] for piece in pieces for n in range(1, len(piece) + 1)}
        hashed = sorted((self._hash(p), self.pieces.get(p, -1)) for p in prefixes)
        self.hashes = np.array([h for h, _ in hashed], np.uint64)
        self.index = np.array([i for _, i in hashed])

    @staticmethod
    def _hash(text: str) -> int:
        found = 0
        for c in text:
            found = (found * int(_HASH) + ord(c) + 1) % (1 << 64)
        return found

    def _edges(self, codes: np.ndarray):
        """All pieces within words of one length: rows, start, end, entry of logp and how often it counts."""
        n, length = codes.shape
        for start in range(length):
            rows, hashes = np.arange(n), np.zeros(n, np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                hashes = hashes * _HASH + codes[rows, end - 1] + np.uint64(1)
                at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                alive = self.hashes[at] == hashes
                piece = np.where(alive, self.index[at], -1)
                if end == start + 1 and (missing := piece < 0).any():
                    code = codes[missing, start]
                    size = 1 + (code > 0x7F).astype(int) + (code > 0x7FF) + (code > 0xFFFF)
                    yield rows[missing], start, end, np.full(len(size), self.byte), size
                found = piece >= 0
                if found.any():
                    yield rows[found], start, end, piece[found], 1
                rows, hashes = rows[alive], hashes[alive]
                if not len(rows):
                    break

    def _long_edges(self, word: str):
        """The same for one word of any length, with a dictionary."""
        row = np.zeros(1, int)
        for start, c in enumerate(word):
            if c not in self.pieces:
                yield row, start, start + 1, np.array([self.byte]), len(c.encode("utf-8"))
            for end in range(start + 1, min(len(word), start + self.longest) + 1):
                if (piece := self.pieces.get(word[start:end])) is not None:
                    yield row, start, end, np.array([piece]), 1

    def score(self, words: list[str], weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each word and, for ``weights``, the expected count of each entry."""
        scores, counts = np.empty(len(words)), np.zeros(len(self.logp))
        lengths = np.fromiter(map(len, words), int, len(words))
        for length in np.unique(lengths):
            group = np.flatnonzero(lengths == length)
            if length <= _SHORT:
                text = "".join(words[i] for i in group).encode("utf-32-le", "surrogatepass")
                codes = np.frombuffer(text, np.uint32).reshape(-1, length).astype(np.uint64)
                self._recur(group, length, self._edges(codes), scores, weights, counts)
            else:
                for i in group:
                    self._recur(np.array([i]), length, self._long_edges(words[i]), scores, weights, counts)
        return scores, counts

    def _recur(self, group, length, edges, scores, weights, counts) -> None:
        forward = np.full((len(group), length + 1), -np.inf)
        forward[:, 0] = 0
        kept = []
        for rows, start, end, piece, times in edges:
            logp = self.logp[piece] * times
            forward[rows, end] = np.logaddexp(forward[rows, end], forward[rows, start] + logp)
            if weights is not None:
                kept.append((rows, start, end, piece, times, logp))
        scores[group] = forward[:, length]
        if weights is None:
            return
        backward = np.full((len(group), length + 1), -np.inf)
        backward[:, length] = 0
        for rows, start, end, piece, times, logp in reversed(kept):
            rest = logp + backward[rows, end]
            backward[rows, start] = np.logaddexp(backward[rows, start], rest)
            share = np.exp(forward[rows, start] + rest - forward[rows, length])
            np.add.at(counts, piece, share * weights[group[rows]] * times)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, trained, total`` over rows of ``text, held_out``: how often each token occurs."""
    def count(batches):
        trained, other = Counter(), Counter()

        def flush():
            words = [*trained, *(w for w in other if w not in trained)]
            yield pa.RecordBatch.from_arrays([
                pa.array(words, pa.binary()), pa.array([trained[w] for w in words], pa.int64()),
                pa.array([trained[w] + other[w] for w in words], pa.int64())], names=["word", "trained", "total"])
            trained.clear()
            other.clear()

        for batch in slices(batches, 200):
            for text, held_out in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                into = other if held_out else trained
                into.update(text.lower().split())
                into[END] += 1
            if len(trained) + len(other) > _COUNTED_AT_ONCE:
                yield from flush()
        yield from flush()

    counts = docs.select("text", "held_out").mapInArrow(count, "word binary, trained bigint, total bigint")
    return counts.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total"))


def _lattice_words(words: list[bytes]) -> list[str]:
    return ["▁" + word.decode("utf-8", "replace") for word in words]


def fit_pieces(words: DataFrame, model: str, steps: int = FITTING_STEPS) -> Pieces:
    """The vocabulary of a SentencePiece model file with probabilities fitted to the trained words."""
    vocabulary = SentencePieceProcessor(model_file=model)
    ids = [i for i in range(vocabulary.get_piece_size())
           if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    ids.sort(key=vocabulary.get_score, reverse=True)
    names = [vocabulary.id_to_piece(i) for i in ids]
    weights = 1 / np.arange(10, len(names) + 12)  # the usual fall of frequency with rank
    trained = words.where("trained > 0")
    ends = trained.where(F.col("word") == F.lit(END)).agg(F.sum("trained")).first()[0] or 0
    for _ in range(steps):
        pieces = Pieces(names, np.log(weights / weights.sum()))

        def expect(batches, pieces=pieces):
            counts = np.zeros(len(pieces.logp))
            for batch in slices(batches, 20_000):
                counts += pieces.score(_lattice_words(batch.column(0).to_pylist()),
                                       np.asarray(batch.column(1), float))[1]
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["piece", "n"])

        found = (trained.where(F.col("word") != F.lit(END)).select("word", "trained")
                 .mapInArrow(expect, "piece bigint, n double").groupBy("piece").agg(F.sum("n")))
        weights = np.full(len(names) + 2, 0.1)
        for piece, n in found.collect():  # at most one row for each piece of the vocabulary
            weights[piece] += n
        weights[pieces.end] += ends
    logp = np.log(weights / weights.sum())
    logp[-1] -= np.log(256)  # any of the bytes
    return Pieces(names, logp)


def _level() -> Column:
    """A word's frequency on a logarithmic scale of a few hundred levels."""
    return F.floor(8 * F.log2("total"))


def _frequent_level(words: DataFrame, most: int) -> int:
    """The level above which there are at most ``most`` words."""
    for level, n in words.groupBy(_level().alias("level")).count().orderBy(F.desc("level")).collect():
        most -= n
        if most < 0:
            return level
    return -1


def score_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text",
                frequent_words: int = FREQUENT_WORDS, steps: int = FITTING_STEPS) -> DataFrame:
    """For each row: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Texts in the held-out fold of their id aren't learned from. Tokens are words, A-Z lower-cased, and
    one end for each text. ``base_score`` is the log10 probability by smoothed word counts, ``score`` that
    by subwords. Null texts count as empty and consist of their end alone. Rows with a null id are learned
    from, and repeated rows count as often as they occur. An empty table gives an empty result. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       (bucket_of(F.col(id_col), FOLDS) == HELD_OUT_FOLD).alias("held_out"))
    words = stored(count_words(rows), "words")
    total, different = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.expr("count_if(trained > 0)")).first()
    pieces = fit_pieces(words, model, steps)

    def score_words(batches):
        for batch in slices(batches, 20_000):
            names = batch.column(0).to_pylist()
            scores = pieces.score(_lattice_words(names))[0]
            scores[[i for i, name in enumerate(names) if name == END]] = pieces.logp[pieces.end]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores / np.log(10))], names=["word", "trained", "total", "lm"])

    scored = stored(words.mapInArrow(score_words, "word binary, trained bigint, total bigint, lm double")
                    .select(F.xxhash64("word").alias("key"), "*"), "scored-words")
    frequent = scored.where(_level() > _frequent_level(scored, frequent_words)).select("word", "trained", "lm").toPandas()
    trained = frequent["trained"].to_numpy()
    sent = spark.sparkContext.broadcast((
        [bytes(word) for word in frequent["word"]], np.log10(trained + 0.5), trained > 0, frequent["lm"].to_numpy()))

    def add_up(batches):
        names, base, known, lm = sent.value
        index = {name: i for i, name in enumerate(names)}.get
        first = TaskContext.get().partitionId() << 40
        for batch in slices(batches, 200):
            keys, times, owners, sums = [], [], [], []
            for i, text in enumerate(utf8(batch.column(1))):
                tokens = text.lower().split()
                tokens.append(END)
                at = np.fromiter((index(token, -1) for token in tokens), np.int64, len(tokens))
                here = at[at >= 0]
                sums.append((len(tokens), int(known[here].sum()), float(base[here].sum()), float(lm[here].sum())))
                rest = Counter(tokens[j] for j in np.flatnonzero(at < 0))
                keys += [xxhash.xxh64_intdigest(word, 42) for word in rest]
                times += rest.values()
                owners.append(len(rest))
            n = batch.num_rows
            row = np.arange(first, first + n)
            first += n
            yield pa.RecordBatch.from_arrays([
                pa.array(row), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), batch.column(0), batch.column(2),
                *(pa.array(column, kind) for column, kind in zip(
                    zip(*sums), (pa.int64(), pa.int64(), pa.float64(), pa.float64())))], names=_names)
            if keys:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(row, owners)), pa.array(np.array(keys, np.uint64).view(np.int64)),
                    pa.array(times, pa.int32()), *(pa.nulls(len(keys), kind) for kind in (
                        pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names=_names)

    _names = [column.split()[0] for column in _PARTS.split(", ")]
    parts = stored(rows.select("doc_id", "text", "held_out").mapInArrow(add_up, _PARTS), "text-scores")
    rare = parts.where("key is not null").select("row", "key", "n").join(scored.select("key", "trained", "lm"), "key")
    sums = rare.groupBy("row").agg(
        F.sum(F.expr("if(trained > 0, n, 0)")).alias("n_known"),
        F.sum(F.expr("n * log10(trained + 0.5)")).alias("base"), F.sum(F.expr("n * lm")).alias("lm"))
    both = parts.where("key is null").drop("key", "n").unionByName(sums, allowMissingColumns=True)
    # The smoothed probabilities of the words and of one unseen word add up to one.
    whole = float(np.log10(total + 0.5 * (different + 1)))
    return both.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        F.sum("n_known").cast("bigint").alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.sum("base") - F.max("n_tokens") * whole).alias("base_score"), F.sum("lm").alias("score")).drop("row")


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log10 probability by words and by subwords."""
    return score_texts(read_corpus(spark, base_dir, "documents", "doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))
