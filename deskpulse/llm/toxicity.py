"""Toxic spans by a linear-chain conditional random field.

Only documents carry labels.  Words and word beginnings that occur in toxic
documents far more often than in others label the tokens: these cues are toxic
in toxic documents, everything else is not.  A two-state chain is trained on
windows of such tokens.  When scoring, runs of words that are no cue share one
transition matrix, whose powers are known in closed form, so forward-backward
steps from cue to cue and its marginals are still exact.

The marginals of a document add up to its evidence, the negative logarithm of
the chance that no word of it is toxic.  One plain insult is enough evidence,
a word that clean texts use too is not unless several come together.  A
logistic function of evidence and length, fitted on the same labelled
documents, turns it into the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.session import run_dir

WORDS = re.compile(r"\w+")
WINDOW = 32
REMEMBERED_WORDS = 500_000
COUNTED_AT_ONCE = 500_000


def word_features(word: str) -> list[str]:
    """The whole word (closed by a blank) and its beginnings of 3 to 6 letters."""
    return [word + " ", *(word[:k] for k in range(3, min(6, len(word)) + 1))]


@dataclass(frozen=True)
class CueRules:
    """``max_labelled`` bounds the labelled documents that training reads, taken
    in the order of a hash, and with them all that the driver receives.  A cue
    occurs in at least ``least_documents`` toxic documents, however small a
    share of them that is; its log-odds and the G statistic of its counts (how
    surely they are no chance) reach a minimum too.  ``least_g`` holds for a
    feature that has other neighbouring words in every toxic document.  The
    fewer of them differ, the surer it must be, up to ``copied`` times as much,
    as otherwise every word of a text that was copied a few times would be a cue."""

    max_labelled: int = 20_000
    least_documents: int = 5
    least_log_odds: float = 1.5
    least_g: float = 25.0
    copied: float = 4.0


class CueFinder(dict):
    """Number of a word's clearest cue, 0 if it has none."""

    def __init__(self, cues: list[str]):
        super().__init__()
        self._rank = {c: i + 1 for i, c in enumerate(cues)}

    def __missing__(self, word: str) -> int:
        found = min((self._rank[f] for f in word_features(word) if f in self._rank), default=0)
        if len(self) < REMEMBERED_WORDS:
            self[word] = found
        return found


@dataclass(frozen=True)
class ToxicChain:
    """Cues, the clearest first; ``emission`` favours the toxic state for each
    cue (place 0: any other word); ``transition`` from one state to the next;
    ``document`` weighs a constant, evidence and length for the score."""

    cues: tuple[str, ...]
    emission: np.ndarray
    transition: np.ndarray
    document: np.ndarray | None = None

    def powers(self) -> tuple[np.ndarray, np.ndarray, float]:
        """A, B and r such that the matrix of g other words is A + r**g * B, up to a factor."""
        step = np.exp(self.transition + [0.0, self.emission[0]])
        values, vectors = np.linalg.eig(step)
        order = np.argsort(-values)
        inverse = np.linalg.inv(vectors)
        a, b = (np.outer(vectors[:, k], inverse[k]) for k in order)
        return a, b, float(values[order[1]] / values[order[0]])

    def marginals(self, places: np.ndarray, cues: np.ndarray, n_words: int) -> np.ndarray:
        """Probability of the toxic state at each cue of a text of n words."""
        a, b, r = self.powers()
        gaps = np.diff(places, prepend=-1, append=n_words) - 1
        between = a + (r ** gaps.astype(float))[:, None, None] * b
        enter = np.exp(self.transition)
        emit = np.stack([np.ones(len(cues)), np.exp(self.emission[cues])], axis=1)
        forward, state = [], np.array([1.0, 0.0])  # a text begins outside any toxic span
        for k in range(len(cues)):
            state = (state @ between[k] @ enter) * emit[k]
            state = state / state.sum()
            forward.append(state)
        state = between[-1] @ np.ones(2)
        out = np.empty(len(cues))
        for k in range(len(cues) - 1, -1, -1):
            both = forward[k] * state
            out[k] = both[1] / both.sum()
            state = between[k] @ enter @ (emit[k] * state)
            state = state / state.sum()
        return out


def document_signals(chances: np.ndarray, n_words: int) -> tuple[float, float, float]:
    """Constant, evidence and length of a document with these marginals."""
    evidence = -np.log1p(-np.minimum(chances, 0.999)).sum()
    return 1.0, float(np.log(evidence + 0.01)), float(np.log(n_words))


def fit_logistic(signals: np.ndarray, toxic: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a regularised logistic regression, by Newton steps."""
    weights = np.zeros(signals.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(signals @ weights, -30, 30)))
        slope = signals.T @ (toxic - chance) - penalty * weights
        bend = (signals * (chance * (1 - chance))[:, None]).T @ signals + penalty * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def train_chain(cues: list[str], windows: np.ndarray, toxic: np.ndarray, times: np.ndarray, rounds: int = 80, penalty: float = 0.05) -> ToxicChain:
    """Maximise the likelihood of the token labels of windows of cue numbers, by gradient steps."""
    weights = np.zeros(len(cues) + 1 + 4)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    share, total = times / times.sum(), times.sum()
    n, length = windows.shape
    labels = (toxic[:, None] & (windows > 0)).astype(int)
    before = np.concatenate([np.zeros((n, 1), int), labels[:, :-1]], axis=1)
    each = np.repeat(share, length)
    seen = np.concatenate([np.bincount(windows.ravel(), labels.ravel() * each, len(cues) + 1), np.bincount((before * 2 + labels).ravel(), each, 4)])
    for step in range(1, rounds + 1):
        emission, transition = weights[:-4], weights[-4:].reshape(2, 2)
        move, emit = np.exp(transition), np.stack([np.ones((n, length)), np.exp(emission[windows])], axis=2)
        forward = np.empty((length + 1, n, 2))
        forward[0] = [1.0, 0.0]
        for t in range(length):
            now = (forward[t] @ move) * emit[:, t]
            forward[t + 1] = now / now.sum(axis=1, keepdims=True)
        backward, expected, moves = np.ones((n, 2)), np.empty((length, n)), np.zeros(4)
        for t in range(length - 1, -1, -1):
            right = emit[:, t] * backward
            pair = forward[t][:, :, None] * move * right[:, None, :]
            pair /= pair.sum(axis=(1, 2), keepdims=True)
            expected[t] = pair[:, :, 1].sum(axis=1)
            moves += (pair * share[:, None, None]).sum(axis=0).ravel()
            backward = right @ move.T
            backward /= backward.sum(axis=1, keepdims=True)
        found = np.concatenate([np.bincount(windows.ravel(), expected.T.ravel() * each, len(cues) + 1), moves])
        slope = (seen - found) * total - penalty * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights + 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ToxicChain(tuple(cues), weights[:-4], weights[-4:].reshape(2, 2))


def cue_chances(text: str, model: ToxicChain, finder: CueFinder) -> tuple[np.ndarray, np.ndarray, int]:
    """Places of the cues of a text among its words, their marginals, and the number of words."""
    words = WORDS.findall(text.lower())
    numbers = np.fromiter(map(finder.__getitem__, words), np.int32, len(words))
    places = np.flatnonzero(numbers)
    return places, model.marginals(places, numbers[places], len(words)) if len(places) else np.zeros(0), len(words)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rules: CueRules = CueRules()) -> ToxicChain | None:
    """Learn from documents whose doc_id has a ``toxic`` label of 0 or 1 in ``labels``.

    Without a cue there is no model.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rules.max_labelled)
    # Bounded by max_labelled short rows.
    folder = run_dir(docs.sparkSession, "labelled")
    docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").write.parquet(folder)
    train = docs.sparkSession.read.parquet(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many documents of each label each feature occurs, in parts that fit in memory."""
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}

        def part() -> Iterator[pa.RecordBatch]:
            for toxic, own in found.items():
                yield pa.RecordBatch.from_arrays([pa.array(own.keys(), pa.string()), pa.repeat(toxic, len(own)).cast(pa.int64()), pa.array(own.values(), pa.int64())], ["cue", "toxic", "n"])
                own.clear()

        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                found[toxic].update({f for w in set(WORDS.findall(text.lower())) if len(w) > 2 for f in word_features(w)})
                if sum(map(len, found.values())) > COUNTED_AT_ONCE:
                    yield from part()
        yield from part()

    sizes = {r.toxic: r.n for r in train.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1):
        return None
    toxic_share = (sizes[1] + 1) / (sizes[1] + sizes.get(0, 0) + 2)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The neighbours of the first place of each feature."""
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = ["", *WORDS.findall(text.lower()), ""]
                first = {words[i]: f"{words[i - 1]} {words[i + 1]}" for i in range(len(words) - 2, 0, -1)}
                found = {f: around for w, around in first.items() if len(w) > 2 for f in word_features(w)}
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.string())], ["cue", "around"])

    def clear(features: DataFrame) -> DataFrame:
        """Features whose ``k`` toxic and ``other`` documents reach all minima, with their G statistic."""
        k, other = F.col("k"), F.col("other")
        odds = F.log((k + 0.5) / (other + 0.5) * (1 - toxic_share) / toxic_share)
        elsewhere = F.when(other > 0, other * F.log(other / (k + other) / (1 - toxic_share))).otherwise(0.0)
        features = features.where(k >= rules.least_documents).withColumn("g", 2 * (k * F.log(k / (k + other) / toxic_share) + elsewhere))
        return features.where((odds >= rules.least_log_odds) & (F.col("g") >= rules.least_g))

    features = train.mapInArrow(count, "cue string, toxic long, n long").groupBy("cue")
    folder = run_dir(docs.sparkSession, "features")
    clear(features.agg(F.sum(F.col("n") * F.col("toxic")).alias("k"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("other"))).write.parquet(folder)
    features = docs.sparkSession.read.parquet(folder)
    around = train.where("toxic = 1").select("text").mapInArrow(surroundings, "cue string, around string").join(features, "cue", "left_semi")
    around = around.groupBy("cue", F.xxhash64("around")).agg(F.lit(1).alias("one")).groupBy("cue").agg(F.count("*").alias("different"))
    surer = 1 + (rules.copied - 1) * (1 - F.col("different") / F.col("k"))
    found = features.join(around, "cue").where(F.col("g") >= rules.least_g * surer)
    cues = [r.cue for r in found.orderBy(F.desc("g"), F.desc(F.length("cue")), "cue").collect()]
    if not cues:
        return None

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, seen = CueFinder(cues), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                numbers = np.fromiter(map(finder.__getitem__, WORDS.findall(text.lower())), np.int32)
                for window in np.pad(numbers, (0, -len(numbers) % WINDOW)).reshape(-1, WINDOW):
                    seen[toxic, window.tobytes()] += 1
        columns = [pa.array([k[0] for k in seen], pa.int64()), pa.array([k[1] for k in seen], pa.binary()), pa.array(seen.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["toxic", "window", "n"])

    # A window without a cue is the same for all texts, so few of them differ.
    different = train.mapInArrow(windows, "toxic long, window binary, n long").groupBy("toxic", "window").agg(F.sum("n").alias("n"))
    rows = different.orderBy("toxic", "window").collect()
    table = np.array([np.frombuffer(r.window, np.int32) for r in rows])
    chain = train_chain(cues, table, np.array([r.toxic == 1 for r in rows]), np.array([float(r.n) for r in rows]))

    def signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = CueFinder(cues)
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                places, chances, n_words = cue_chances(text, chain, finder)
                found.append(document_signals(chances, n_words) if len(places) else None)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.float64()))], ["toxic", "signals"])

    # One short row for each labelled document with a cue.
    measured = train.mapInArrow(signals, "toxic int, signals array<double>").where("signals is not null").collect()
    return replace(chain, document=fit_logistic(np.array([r.signals for r in measured]), np.array([r.toxic for r in measured])))


def toxicity(text: Column, model: ToxicChain | None) -> Column:
    """Struct ``score, spans``: how likely the text is toxic, and the places
    (first character, end, mean marginal) of words more likely toxic than not.

    A text without cues, an empty or a null one scores 0, as do all without a
    model.  Neighbouring toxic words form one span.
    """

    @F.arrow_udf("struct<score:double,spans:array<struct<start:int,stop:int,score:double>>>")
    def score(texts: pa.Array) -> pa.Array:
        finder, scores, spans = CueFinder(list(model.cues) if model else []), [], []
        for text in texts.to_pylist():
            places, chance, n_words = cue_chances(text or "", model, finder) if model else ([], [], 0)
            if not len(places):
                scores.append(0.0)
                spans.append([])
                continue
            scores.append(float(1 / (1 + np.exp(-(document_signals(chance, n_words) @ model.document)))))
            likely = dict(zip(places[chance >= 0.5].tolist(), chance[chance >= 0.5].tolist(), strict=True))
            found: list[list] = []
            for i, match in enumerate(WORDS.finditer(text)) if likely else ():
                if i in likely:
                    if found and found[-1][2][-1][0] == i - 1:
                        found[-1][1] = match.end()
                        found[-1][2].append((i, likely[i]))
                    else:
                        found.append([match.start(), match.end(), [(i, likely[i])]])
            spans.append([{"start": a, "stop": b, "score": float(np.mean([p for _, p in own]))} for a, b, own in found])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, kind)], ["score", "spans"])

    return score(text)
