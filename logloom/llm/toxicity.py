"""Toxicity scores from a learned lexicon, matched despite misspellings and read in context.

The lexicon holds word beginnings that labelled toxic texts use and clean ones don't. A Levenshtein
automaton walks the lexicon's trie along with each word, so one pass finds the entries within the
allowed number of edits. Each match counts by its context: inside quotation marks or next to a reporting
verb it is likely cited, next to other matches or an address it is likely meant. A logistic model
weighs the sums.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.common import bucket_of, read_corpus, slices, stored

FOLDS = 4
HELD_OUT_FOLD = 2
THRESHOLD = 0.3
#: The model is fitted on at most so many labelled texts, those with the smallest hashes of their ids.
TRAINING_TEXTS = 20_000
#: An entry occurs in toxic texts at least so many times as often as in clean ones, and there after at
#: least so many different words. That leaves out words that only a few copied texts have.
MIN_RATIO = 20
MIN_CONTEXTS = 5
#: Beginnings of words have so many letters; shorter and longer words are entries as a whole.
MIN_LETTERS, MAX_LETTERS = 4, 32
#: Letters from which on an entry also matches with one edit.
EDIT_LETTERS = 5
MAX_STATES = 50_000

WINDOW = 8
QUOTES = frozenset("\"“”„«»‹›")
REPORTING = frozenset("said says wrote writes called calls quoted quote quotes reported claimed word term".split())
ADDRESS = frozenset("you your you're u ur yourself".split())

FEATURES = ("exact", "misspelt", "cited", "dense")
_TOKEN = re.compile(r"\w[\w'’*@$!-]*|[\"“”„«»‹›]")
_KNOWN = 300_000


class Lexicon:
    """Entries as a trie. Each is a word's beginning, or a whole word if it ends with ``$``.

    The automaton's states are the trie's nodes that a word so far may stand for, each with the fewest
    edits. They are worked out when a word first leads to them.
    """

    def __init__(self, entries: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.entry: list[str | None] = [None]
        self.edits = [0]  # 1 if an entry below the node is long enough to be misspelt
        for entry in entries:
            letters, node = entry.rstrip("$"), 0
            path = [0]
            for c in letters:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.entry.append(None)
                    self.edits.append(0)
                path.append(node := self.children[node][c])
            if self.entry[node] is None or entry == letters:
                self.entry[node] = entry
            for node in path if len(letters) >= EDIT_LETTERS else ():
                self.edits[node] = 1
        self.known: dict[str, int | None] = {}
        self._restart()

    def _restart(self) -> None:
        self.ids: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.begun: list[bool] = []
        self.ended: list[int | None] = []
        self.nodes: list[frozenset] = []
        self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        """The number of the state that holds these nodes and all that left-out letters lead to."""
        best: dict[int, int] = {}
        todo = list(reached)
        while todo:
            node, edits = todo.pop()
            if edits <= self.edits[node] and edits < best.get(node, 9):
                best[node] = edits
                todo += [(child, edits + 1) for child in self.children[node].values()]
        nodes = frozenset(best.items())
        if not nodes:
            return -1
        if nodes not in self.ids:
            self.ids[nodes] = len(self.nodes)
            self.nodes.append(nodes)
            self.moves.append({})
            entries = [(edits, entry) for node, edits in nodes if (entry := self.entry[node])
                       and (edits == 0 or len(entry.rstrip("$")) >= EDIT_LETTERS)]
            self.begun.append(any(edits == 0 and entry[-1] != "$" for edits, entry in entries))
            self.ended.append(min((edits for edits, _ in entries), default=None))
        return self.ids[nodes]

    def match(self, word: str) -> int | None:
        """The fewest edits between the word and an entry, None without a match.

        The beginnings among the entries match longer words as well, but only as they are written.
        """
        if len(self.nodes) > MAX_STATES:
            self._restart()
        state = 0
        for c in word:
            to = self.moves[state].get(c)
            if to is None:
                reached = {(node, edits + 1) for node, edits in self.nodes[state]}
                reached.update((child, edits + (c != letter)) for node, edits in self.nodes[state]
                               for letter, child in self.children[node].items())
                to = self.moves[state][c] = self._state(reached)
            if to < 0:
                return None
            if self.begun[to]:
                return 0
            state = to
        return self.ended[state]

    def features(self, text: str) -> list[float]:
        """The sums of ``FEATURES`` over a text's matches."""
        known, words = self.known, text.lower().split()
        if len(known) > _KNOWN:
            known.clear()
        suspect = False
        for word in set(words):
            if word not in known:
                known[word] = min((m for t in _TOKEN.findall(word) if (m := self.match(t)) is not None), default=None)
            suspect = suspect or known[word] is not None
        return self._in_context(text) if suspect else [0.0] * len(FEATURES)

    def _in_context(self, text: str) -> list[float]:
        tokens = _TOKEN.findall(text.lower())
        hits = [(i, edits) for i, token in enumerate(tokens) if (edits := self.match(token)) is not None]
        exact = misspelt = cited = dense = 0.0
        for n, (i, edits) in enumerate(hits):
            before, after = tokens[max(0, i - WINDOW):i], tokens[i + 1:i + 1 + WINDOW]
            quoted = not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)
            meant = not ADDRESS.isdisjoint(before + after)
            if quoted and not meant or not REPORTING.isdisjoint(before[-2:]):
                cited += 1
            elif edits:
                misspelt += 1
            else:
                exact += 1
            dense += meant + (n > 0 and i - hits[n - 1][0] <= WINDOW)
        return [min(x, 3.0) for x in (exact, misspelt, cited, dense)]


def _beginnings(texts: DataFrame) -> DataFrame:
    """``entry, toxic, clean, contexts``: in how many texts words begin with it, or are it if it ends with
    ``$``, and after how many different words (up to 64) in toxic ones."""
    def count(batches):
        for batch in slices(batches, 500):
            toxic, clean, contexts = Counter(), Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found: dict[str, int] = {}
                before = ""
                for word in _TOKEN.findall((text or "").lower()):
                    place = 1 << zlib.crc32(before.encode()) % 63
                    before = word
                    for entry in (*(word[:n] for n in range(MIN_LETTERS, min(len(word), MAX_LETTERS) + 1)), word + "$"):
                        found[entry] = found.get(entry, 0) | place
                (toxic if label else clean).update(found.keys())
                if label:
                    for entry, places in found.items():
                        contexts[entry] |= places
            entries = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *(
                pa.array([counts[e] for e in entries], pa.int64()) for counts in (toxic, clean, contexts))],
                names=["entry", "toxic", "clean", "places"])

    counted = texts.select("text", "toxic").mapInArrow(
        count, "entry string, toxic bigint, clean bigint, places bigint")
    return counted.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                        F.bit_count(F.bit_or("places")).alias("contexts"))


def learn_lexicon(texts: DataFrame) -> list[str]:
    """The entries that tell toxic from clean among rows of ``text, toxic``.

    Of beginnings of each other, the longest that nearly all of their texts share stands for them. The number of
    entries is only bounded by that of the labelled texts.
    """
    sizes = texts.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = sizes[0] or 0, sizes[1] - (sizes[0] or 0)
    ratio = F.col("toxic") * (clean + 1) / ((F.col("clean") + 0.5) * (toxic + 1))
    rows = (_beginnings(texts).where((F.col("contexts") >= MIN_CONTEXTS) & (ratio >= MIN_RATIO))
            .select("entry", "toxic").collect())
    found = {r.entry: r.toxic for r in rows}
    longer_by_one: dict[str, list[str]] = {}
    for entry in sorted(found):
        longer_by_one.setdefault(entry[:-1], []).append(entry)
    chosen: dict[str, None] = {}
    for entry in sorted(found, key=len):
        if any(entry[:n] in chosen for n in range(MIN_LETTERS, len(entry))):
            continue
        longer = entry
        while longer:
            entry, longer = longer, next((e for e in longer_by_one.get(longer, []) if found[e] >= 0.9 * found[longer]), None)
        chosen[entry] = None
    return sorted(chosen, key=lambda e: (-found[e], e))


def measure(texts: DataFrame, lexicon: list[str]) -> DataFrame:
    """``texts`` (the text first) with its column replaced by ``features``."""
    def run(batches):
        words = Lexicon(lexicon)
        for batch in slices(batches):
            features = [words.features(text or "") for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(features, pa.list_(pa.float64())), *batch.columns[1:]],
                                             names=["features", *batch.schema.names[1:]])

    rest = [f"{field.name} {field.dataType.simpleString()}" for field in texts.schema.fields[1:]]
    return texts.mapInArrow(run, ", ".join(["features array<double>", *rest]))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """For each row: ``doc_id, held_out, score`` (0 to 1) and ``predicted``, 1 from ``THRESHOLD`` up.

    ``labels`` has ``doc_id, toxic`` (0 or 1; null rows are left out). Texts in the held-out fold of their
    id aren't learned from. Only the text is scored: null and empty texts get the score of a text without
    matches. Without labels of both kinds, or without an entry, all scores are zero. Repeated rows are
    scored alike. An empty table gives an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).cast("bigint").alias("doc_id"))
    held_out = bucket_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    sample = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
              .where(~held_out).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts))
    known = stored(rows.join(F.broadcast(sample), "doc_id").select("text", "toxic"), "labelled-texts")
    lexicon = learn_lexicon(known)
    if not lexicon:
        return rows.select("doc_id", held_out.alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    fitted = LogisticRegression(labelCol="toxic", regParam=0.001, maxIter=50).fit(
        stored(measure(known, lexicon), "toxicity-features").select(array_to_vector("features").alias("features"), "toxic"))
    # Matches are evidence for toxicity only; a count that the labelled texts never had counts like a citation.
    weights = [max(float(w), 0.0) for w in fitted.coefficients]
    total = sum((F.col("features")[i] * w for i, w in enumerate(weights)), F.lit(float(fitted.intercept)))
    score = 1 / (1 + F.exp(-total))
    return measure(rows, lexicon).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score."""
    return score_toxicity(read_corpus(spark, base_dir, "documents", "doc_id", "text"),
                          read_corpus(spark, base_dir, "labels", "doc_id", "toxic"))
