"""Toxicity classifier: FTRL-proximal logistic regression over hashed word
n-grams and skip-grams.

The follow-the-regularised-leader update keeps a learning rate per coordinate
and sets every weight whose gradient sum stays under the L1 strength to exactly
zero, so a space of a million hashed features trains down to about a thousand
weights that travel to every task.

Training is online: a few passes in random order over a bounded sample of labelled
texts.  Texts are turned into feature numbers where they are read; only the
numbers reach the single task that holds the weights.  Scoring covers every
text, next to where it is read, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyworks.llm.text import text_slices

_WORD = re.compile(r"\w+")
#: Odd multipliers that keep the three kinds of word pairs apart: next word, word after one gap, after two.
_PAIRS = ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (3, 0x165667B19E3779F9))
#: Letters kept for a word's stems, which let inflected forms share a weight.
_STEMS = (4, 6)


@dataclass(frozen=True)
class Ftrl:
    """``alpha`` and ``beta`` set the per-coordinate rates, ``l1`` and ``l2`` the
    penalties, ``bits`` the size of the hashed feature space, ``passes`` how often
    the sample is read and ``max_labelled`` the bound on the sample."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 1.0
    bits: int = 20
    passes: int = 3
    max_labelled: int = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by ascending feature number, at most ``2 ** bits`` of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int


def _features(texts: list[str], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts in order, repeats included, and the text number of each."""
    words: list[str] = []
    counts = np.empty(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        found = _WORD.findall(text.lower())
        counts[i] = len(found)
        words += found
    if not words:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    one = np.fromiter((xxhash.xxh64_intdigest(word) for word in distinct), dtype=np.uint64, count=len(distinct))[codes]
    owner = np.repeat(np.arange(len(texts)), counts)
    hashes, owners = [one], [owner]
    for letters in _STEMS:
        stems = np.fromiter((xxhash.xxh64_intdigest("^" + word[:letters]) for word in distinct), dtype=np.uint64, count=len(distinct))
        longer = np.fromiter((len(word) > letters for word in distinct), dtype=bool, count=len(distinct))[codes]
        hashes.append(stems[codes][longer])
        owners.append(owner[longer])
    for gap, odd in _PAIRS:
        same = owner[:-gap] == owner[gap:]
        hashes.append((one[:-gap] * np.uint64(odd) + (one[gap:] ^ (one[gap:] >> np.uint64(29))))[same])
        owners.append(owner[gap:][same])
    mixed = np.concatenate(hashes) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(owners)


def _feature_lists(bits: int):
    @pandas_udf("array<int>")
    def lists(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out: list[np.ndarray] = []
            for texts in text_slices(batch):
                features, owner = _features(texts, bits)
                both = np.unique((owner << bits) | features)
                cuts = np.searchsorted(both >> bits, np.arange(1, len(texts)))
                out += np.split((both & ((1 << bits) - 1)).astype(np.int32), cuts)
            yield pd.Series(out, dtype=object)

    return lists


def _train(settings: Ftrl):
    """Online updates over the rows of the single partition, in their order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = 1 << settings.bits
        z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last place is the bias
        free = np.array([size])

        def weights(at: np.ndarray) -> np.ndarray:
            l1 = np.where(at == size, 0.0, settings.l1)
            shrunk = np.sign(z[at]) * l1 - z[at]
            return np.where(np.abs(z[at]) <= l1, 0.0, shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2))

        seen = toxic = 0
        for batch in batches:
            for features, label in zip(batch["features"], batch["toxic"], strict=True):
                at = np.append(np.asarray(features, dtype=np.int64), free)
                w = weights(at)
                error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
                rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / settings.alpha
                z[at] += error - rate * w
                n[at] += error * error
                seen, toxic = seen + 1, toxic + label
        if seen:
            every = np.append(np.flatnonzero(np.abs(z[:size]) > settings.l1), free)
            found = weights(every)
            if toxic in (0, seen):  # one class only: nothing to tell apart
                every, found = free, np.array([np.log((toxic + 0.01) / (seen - toxic + 0.01))])
            yield pd.DataFrame({"feature": every, "weight": found})

    return run


def train_toxicity(labelled: DataFrame, settings: Ftrl = Ftrl()) -> ToxicityModel:
    """Fit the classifier to ``labelled`` rows of ``row_id``, ``text`` and ``toxic`` (0 or 1).

    At most ``max_labelled`` rows are used, the ones whose id hashes lowest.
    Rows without a label are left out and a null text counts as empty.  Without
    labelled rows, or with one label only, the model gives every text the same
    score: near 0, or near the one label.
    """
    rows = labelled.where(F.col("toxic").isNotNull())
    order = F.xxhash64("row_id")
    chosen = rows.select(order.alias("_order")).orderBy("_order").limit(settings.max_labelled).agg(F.max("_order")).first()[0]
    sample = rows.where(order <= chosen) if chosen is not None else rows.limit(0)
    learned = (
        sample.select(order.alias("_order"), _feature_lists(settings.bits)("text").alias("features"), F.col("toxic").cast("int").alias("toxic"))
        .repartition(1)
        .withColumn("_pass", F.explode(F.sequence(F.lit(1), F.lit(settings.passes))))
        .sortWithinPartitions("_pass", "_order", "toxic")
        .select("features", "toxic")
        .mapInPandas(_train(settings), "feature long, weight double")
        .toPandas()
        .sort_values("feature")
    )
    if learned.empty:
        return ToxicityModel(np.empty(0, dtype=np.int64), np.empty(0), -10.0, settings.bits)
    return ToxicityModel(learned["feature"].to_numpy()[:-1], learned["weight"].to_numpy()[:-1], float(learned["weight"].iloc[-1]), settings.bits)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score of each whole text between 0 and 1, higher when toxicity is likelier.

    A text without words, or null, gets the score of the bias alone.
    """

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(1 << model.bits)
        dense[model.features] = model.weights
        for batch in batches:
            out = []
            for texts in text_slices(batch):
                features, owner = _features(texts, model.bits)
                live = dense[features] != 0
                both = np.unique((owner[live] << model.bits) | features[live])  # a feature counts once a text
                sums = np.bincount(both >> model.bits, weights=dense[both & ((1 << model.bits) - 1)], minlength=len(texts))
                out.append(1 / (1 + np.exp(-np.clip(sums + model.bias, -35, 35))))
            yield pd.Series(np.concatenate(out) if out else [], dtype=float)

    return score(text)
