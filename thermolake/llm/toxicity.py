"""Toxicity scores from a weighted finite-state grammar of clauses.

Words are read as symbols: insult, threat, target, negation, reporting verb.
Small transducers pass them on or rewrite them: behind a negation an insult
becomes a denied one, behind a reporting verb a reported one, next to a target
an aimed one.  Composed, they are one machine that reads a clause once.  Each
symbol it puts out adds its weight times that of the word.

Insults are learned as word stems from labelled documents, so that inflected
and compound forms count in any language.  A logistic curve, fitted on the same
documents, turns what a document's clauses add up to into a score.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.llm.words import ASCII_PUNCTUATION, U64, Words, byte_class, column, mix, word_chunks

#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 6_000
#: Stems in a model, at most.
STEMS = 20_000
#: Bytes of a stem; whole words of up to the largest length are stems too.
STEM_BYTES = range(4, 13)

#: Words with a role in a clause, in English, German, French and Spanish.
ROLES = {
    "threat": "kill murder hurt destroy beat töte töten umbringen schlagen tuer tuerai frapper matar mataré golpear",
    "target": "you your u he she they du dich dir ihr euch sie tu toi te vous il elle tú te ti usted ustedes él ella",
    "denial": "not never no nicht kein keine nie pas jamais ne non nunca jamás",
    "report": "said says called wrote quoted claimed sagte sagt nannte schrieb dit écrit appelé dijo dice llamó escribió",
}
#: What each symbol adds to a clause, for a word of weight 1.
WEIGHTS = {"insult": 1.0, "aimed": 1.5, "denied": 0.3, "reported": 0.5, "threat": 0.5, "menace": 2.0}

# Rules of a transducer: state, symbol -> new state, symbol put out.  What has no rule passes unchanged.
_AIM = {("", "target"): ("seen", "target"), ("seen", "insult"): ("seen", "aimed"), ("seen", "threat"): ("seen", "menace")}
_DENY = {("", "denial"): ("denied", "denial"), ("denied", "insult"): ("", "denied"), ("denied", "aimed"): ("", "denied"),
         ("denied", "menace"): ("", "denied"), ("denied", "threat"): ("", "denied")}
_REPORT = {("", "report"): ("quoted", "report"), ("quoted", "insult"): ("quoted", "reported"), ("quoted", "aimed"): ("quoted", "reported"),
           ("quoted", "menace"): ("quoted", "reported"), ("quoted", "threat"): ("quoted", "reported")}
_CLAUSE_ENDS = byte_class(*((ord(c), ord(c)) for c in ".!?;:|\n"))


def compose(*transducers: dict) -> dict:
    """One machine that does what the transducers do in turn.

    Its rules map a state and symbol to a new state and the weight put out.
    """
    symbols = ["insult", *ROLES]
    start = ("",) * len(transducers)
    machine, todo = {}, deque([start])
    while todo:
        state = todo.popleft()
        for symbol in symbols:
            after, out = [], symbol
            for part, rules in zip(state, transducers):
                now, out = rules.get((part, out), (part, out))
                after.append(now)
            machine[state, symbol] = (tuple(after), WEIGHTS.get(out, 0.0))
            if (tuple(after), symbols[0]) not in machine and tuple(after) not in todo:
                todo.append(tuple(after))
    return machine


_MACHINE = compose(_AIM, _DENY, _REPORT)
_START = next(iter(_MACHINE))[0]
_ROLE_OF = {word.encode(): role for role, words in ROLES.items() for word in words.split()}


class Model(NamedTuple):
    stems: dict[bytes, float]
    curve: list[float]


def stems(word: bytes) -> Iterator[bytes]:
    """Stems of a word, longest first; the whole word ends with a space."""
    if len(word) <= STEM_BYTES[-1]:
        yield word + b" "
    for n in range(min(len(word), STEM_BYTES[-1]), STEM_BYTES[0] - 1, -1):
        yield word[:n]


#: Heads of words that a first filter looks at, in bytes; longer ones let less pass.
_HEADS = (4, 7)


def _codes(words: Words, n: int) -> np.ndarray:
    """A 20-bit hash of each word's first ``n`` bytes."""
    code = np.zeros(len(words.start), dtype=U64)
    for i in range(n):
        at = words.start + i
        byte = words.data[np.minimum(at, len(words.data) - 1)].astype(U64)
        byte += U64(32) * ((byte >= 65) & (byte <= 90))
        code = code * U64(256) + np.where(at < words.end, byte, U64(0))
    return mix(code) & U64(0xFFFFF)


class Grammar:
    """Applies a model to texts."""

    def __init__(self, model: Model):
        self.model = model
        self.known: dict[bytes, float] = {}
        self.filters = {n: np.zeros(1 << 20, dtype=bool) for n in _HEADS}
        threats = {word + b" " for word, role in _ROLE_OF.items() if role == "threat"}
        for stem in {*model.stems, *threats}:
            whole, stem = stem.endswith(b" "), stem.rstrip()
            n = _HEADS[whole or len(stem) >= _HEADS[1]]
            head = np.frombuffer(stem[:n], dtype=np.uint8)
            self.filters[n][_codes(Words(head, np.array([0, len(head)]), ASCII_PUNCTUATION), n)] = True

    def insult(self, word: bytes) -> float:
        """Weight of the longest known stem of a word."""
        if word not in self.known:
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[word] = next((w for s in stems(word) if (w := self.model.stems.get(s))), 0.0)
        return self.known[word]

    def clause(self, words: list[bytes]) -> float:
        """What the machine puts out for a clause."""
        state, total = _START, 0.0
        for word in words:
            weight = self.insult(word)
            symbol = "insult" if weight else _ROLE_OF.get(word)
            if symbol:
                state, factor = _MACHINE[state, symbol]
                total += factor * (weight or 1.0)
        return total

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text: a constant, the sum over its clauses, their density and its length."""
        out = np.zeros((len(texts), 4))
        for row, words, rows in word_chunks(texts, ASCII_PUNCTUATION):
            total = np.zeros(rows)
            if len(words.start):
                cuts = np.flatnonzero(_CLAUSE_ENDS[words.data])
                hits = np.flatnonzero(np.logical_or.reduce([f[_codes(words, n)] for n, f in self.filters.items()]))
                done = -1
                for hit in hits.tolist():
                    if hit < done:
                        continue
                    at = int(np.searchsorted(cuts, words.start[hit]))
                    own = int(words.row[hit])
                    low = int(words.first[own])
                    if at:
                        low = max(low, int(np.searchsorted(words.start, cuts[at - 1])))
                    done = int(words.first[own + 1])
                    if at < len(cuts):
                        done = min(done, int(np.searchsorted(words.start, cuts[at])))
                    total[own] += self.clause([words.text(k) for k in range(low, done)])
            size = np.diff(words.first)
            out[row:row + rows] = np.column_stack(
                [np.ones(rows), np.log1p(total), np.log1p(100 * total / np.maximum(size, 20)), np.log1p(size)])
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _logistic(self.features(texts) @ np.array(self.model.curve))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Ridge logistic regression by Newton's method."""
    curve, ridge = np.zeros(x.shape[1]), np.diag([1e-3, *[0.1] * (x.shape[1] - 1)])
    for _ in range(25):
        p = _logistic(x @ curve)
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ curve)
    return curve.tolist()


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        labels = column(batch, "label").to_pylist()
        for row, words, rows in word_chunks(column(batch, "text"), ASCII_PUNCTUATION):
            for i in range(rows):
                own = {words.text(k) for k in range(int(words.first[i]), int(words.first[i + 1]))}
                counts[labels[row + i]].update({s for w in own for s in stems(w)})
        for label, found in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array([label] * len(found), pa.int32()), pa.array(found.values(), pa.int64())],
                names=["stem", "label", "n"])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on labelled documents: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    At most TRAINING_ROWS labels are used, chosen by a hash of doc_id; null
    labels are passed over.  Without documents of both labels the model knows no
    insult and gives every text the same low score.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("label"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").persist()
    try:
        size = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(size) < 2:
            return Model({}, [-4.0, 0.0, 0.0, 0.0])
        toxic, clean = (F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)) + 0.5 for k in (1, 0))
        odds = F.log(F.col("toxic") / size[1]) - F.log(F.col("clean") / size[0])
        # The lower end of the log-odds, so that a stem needs evidence and not just luck.
        sure = odds - 2.5 * F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
        found = (rows.mapInArrow(_count_stems, "stem binary, label int, n long").groupBy("stem")
                 .agg(toxic.alias("toxic"), clean.alias("clean")).where("toxic > 4").withColumn("sure", sure)
                 .where("sure > 1").orderBy(F.desc("sure"), "stem").limit(STEMS).collect())
        model = Model({bytes(r["stem"]): r["sure"] for r in found}, [])
        measured = rows.mapInArrow(_measurer(model), "x array<double>, label int").collect()
        return model._replace(curve=_fit(np.array([r["x"] for r in measured]), np.array([r["label"] for r in measured])))
    finally:
        rows.unpersist()


def _measurer(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(grammar.features(column(batch, "text")).tolist(), pa.list_(pa.float64())), column(batch, "label")],
                names=["x", "label"])
    return run


def score(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs``, and ``score`` (0 to 1) of each text; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(column(batch, k) for k in keep), pa.array(grammar.scores(column(batch, "text")))], names=[*keep, "score"])

    kinds = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keep)
    return docs.select(*dict.fromkeys((*keep, "text"))).mapInArrow(run, f"{kinds}, score double")


def reject_toxic(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(grammar.scores(column(batch, "text")) < threshold))

    return docs.mapInArrow(run, docs.schema)
