"""Language identification for texts that may mix languages.

A text is taken as a mixture: each character trigram is drawn from one of the
known languages.  Expectation-maximisation estimates the proportions, and a
language enters the mixture only if the gain in log-likelihood exceeds a
penalty that grows with the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 8192
UNDETERMINED = "und"
#: Bytes that can be part of a word: ASCII letters and all of UTF-8's multi-byte characters.
_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def trigram_counts(text: str) -> np.ndarray:
    """Hashed counts of the lower-cased UTF-8 byte trigrams around a letter."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    middle = _LETTER[data[1:-1]]
    edge = np.where(_LETTER[data], data, np.uint8(32)).astype(np.uint32)
    grams = edge[:-2] | edge[1:-1] << np.uint32(8) | edge[2:] << np.uint32(16)
    hashed = grams[middle] * np.uint32(2654435761) >> np.uint32(19)
    return np.bincount(hashed, minlength=BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities: one row per bucket, one column per language."""

    languages: tuple[str, ...]
    probabilities: np.ndarray

    def mixture(self, text: str, penalty: float = 2.0, steps: int = 30) -> tuple[np.ndarray, float] | None:
        """Proportions of the languages in ``text``, and how much likelier (in
        nats a trigram) they make it than if all trigrams were equally likely;
        None if it has no letter."""
        if not self.languages or not any(map(str.isalpha, text)):
            return None
        counts = trigram_counts(text)
        used = np.flatnonzero(counts)
        n, p = counts[used].astype(float), self.probabilities[used]
        total = n.sum()
        price = penalty * np.log(total + 1)
        single = n @ np.log(p)
        chosen = [int(single.argmax())]
        share, best = np.ones(1), single.max()
        while len(chosen) < len(self.languages):
            now = p[:, chosen] @ share
            # The likelihood is concave in the proportions, so this bounds the gain of each newcomer.
            gain = (n / now) @ p - total
            gain[chosen] = -np.inf
            new = int(gain.argmax())
            if gain[new] <= price:
                break
            trial, mix = [*chosen, new], np.append(share * 0.9, 0.1)
            q = p[:, trial]
            for _ in range(steps):
                mix = mix * ((n / (q @ mix)) @ q) / total
            reached = float(n @ np.log(q @ mix))
            if reached - best <= price:
                break
            chosen, share, best = trial, mix, reached
        out = np.zeros(len(self.languages))
        out[chosen] = share
        return out, float(best / total + np.log(BUCKETS))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn trigram probabilities from all rows of ``docs`` with a ``lang``.

    Counts are summed in each task and then by Spark; the driver receives one
    count for each language and bucket.  Without labelled rows the model knows
    no language and every prediction is ``und``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                counts = trigram_counts(text)
                sums[lang] = sums[lang] + counts if lang in sums else counts
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), len(used)), pa.array(used), pa.array(counts[used])], ["lang", "bucket", "n"]
            )

    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    summed = labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = summed.toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    counts = np.full((BUCKETS, len(languages)), 0.5)
    np.add.at(counts, (table["bucket"].to_numpy(int), np.searchsorted(languages, table["lang"].to_numpy(str)) if languages else []), table["n"].to_numpy(float))
    return LanguageModel(languages, counts / counts.sum(axis=0))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang, score, mixture, gain``: the language with the largest
    share, that share, all shares above zero, and how well the known languages
    explain the text at all (below zero: worse than chance).

    A null text or one without a letter is ``und`` with score 0; of equal
    shares the first language in alphabetical order wins.
    """

    @F.arrow_udf("struct<lang:string,score:double,mixture:map<string,double>,gain:double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores, mixtures, gains = [], [], [], []
        for text in texts.to_pylist():
            share, gain = model.mixture(text or "") or (None, None)
            gains.append(gain)
            top = None if share is None else int(share.argmax())
            langs.append(UNDETERMINED if top is None else model.languages[top])
            scores.append(0.0 if top is None else min(1.0, float(share[top])))
            mixtures.append([] if top is None else [(model.languages[i], float(share[i])) for i in np.flatnonzero(share)])
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(mixtures, pa.map_(pa.string(), pa.float64())), pa.array(gains, pa.float64())],
            ["lang", "score", "mixture", "gain"],
        )

    return predict(text)


def keep_known_languages(docs: DataFrame, model: LanguageModel, min_share: float = 0.5, min_gain: float = 0.0) -> DataFrame:
    """The rows of which one known language makes up at least ``min_share``, with all their columns.

    Shares are taken among the known languages only, so a text in another one
    has a large share of the nearest.  It goes because its trigrams are no
    likelier in that language than by chance (``min_gain`` nats each).
    """
    found = predict_language(F.col("text"), model)
    return docs.withColumn("_found", found).where((F.col("_found.score") >= min_share) & (F.col("_found.gain") >= min_gain)).drop("_found")
