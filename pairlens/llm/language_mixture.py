"""Language identification by a mixture of languages.

A text is taken as a blend: each of its character n-grams comes from one of the
learned languages with that language's share. Expectation-maximisation estimates
the shares from n-gram likelihoods. The set of languages is the one whose
log-likelihood, less a penalty per language, is highest, so a stray loan word
does not add a language while a bilingual page gets both.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlens.llm.texts import map_texts, text_slices

# Hashed n-grams per language model. A model takes 4 bytes for each of them and language.
BUCKETS = 1 << 16
SMOOTHING = 0.5
MAX_STEPS = 50
TOLERANCE = 1e-4
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Names of the languages and, per hashed n-gram, its probability in each."""

    languages: list[str]
    probabilities: np.ndarray  # BUCKETS x languages


@cache
def _letters() -> np.ndarray:
    """Per code point, whether it is a letter."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(sys.maxunicode + 1)])


def ngrams(text: str | None) -> np.ndarray:
    """Hashed n-grams of one to three characters, all that hold a letter; non-letters count as one kind of gap."""
    codes = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    one = codes[codes != 0]
    if not len(one):
        return np.empty(0, dtype=np.int64)
    two = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]
    three = two[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
    mixed = np.concatenate([one + np.uint64(1 << 40), two, three]) * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed >> np.uint64(48)).astype(np.int64) % BUCKETS


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn every language named in ``lang`` from all rows that have a text and a language.

    Counts are summed within tasks, then by Spark; the driver receives the
    finished tables only: at most ``BUCKETS`` numbers per language. Without a
    labelled row the model knows no language and every text is undetermined.
    """
    rows = docs.select(docs[text].cast("string").alias("text"), docs[lang].cast("string").alias("lang")).dropna()

    def count(batches):
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                for t, name in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                    seen.setdefault(name, np.zeros(BUCKETS, dtype=np.int64))
                    seen[name] += np.bincount(ngrams(t), minlength=BUCKETS)
        for name, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                                             names=["lang", "bucket", "n"])

    sums = rows.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toArrow()
    names = table.column("lang").to_pylist()
    languages = sorted(set(names))
    place = {name: i for i, name in enumerate(languages)}
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    counts[table.column("bucket").to_numpy(), [place[n] for n in names]] += table.column("n").to_numpy()
    return LanguageModel(languages, counts / counts.sum(axis=0))


def _shares(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Maximum-likelihood shares of the columns' languages, and their log-likelihood."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    total = counts.sum()
    for _ in range(MAX_STEPS):
        blend = likelihood @ share
        new = share * (likelihood.T @ (counts / blend)) / total
        moved = np.abs(new - share).max()
        share = new
        if moved < TOLERANCE:
            break
    return share, float(counts @ np.log(likelihood @ share))


def mixture(text: str | None, model: LanguageModel) -> list[tuple[str, float]]:
    """Languages of a text with their shares, largest first; empty if it has no letter."""
    grams = ngrams(text)
    if not len(grams) or not model.languages:
        return []
    found, counts = np.unique(grams, return_counts=True)
    likelihood = model.probabilities[found]
    order = np.argsort(-_shares(likelihood, counts)[0], kind="stable")
    penalty = np.log(counts.sum())
    best_score, best = -np.inf, None
    for size in range(1, len(order) + 1):
        chosen = order[:size]
        share, fit = _shares(likelihood[:, chosen], counts)
        if fit - penalty * size <= best_score:
            break
        best_score, best = fit - penalty * size, (chosen, share)
    chosen, share = best
    ranked = sorted(zip(-share, chosen))
    return [(model.languages[i], float(-s)) for s, i in ranked]


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Columns ``row`` (the document) and ``result.languages``: its languages and shares, largest first.

    The list is empty for a null text and for one without a letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def run(texts):
        found = [[{"lang": n, "share": s} for n, s in mixture(t, shared.value)] for t in texts]
        return pa.StructArray.from_arrays([pa.array(found, kind)], names=["languages"])

    return map_texts(docs, run, "struct<languages: array<struct<lang: string, share: double>>>", text)
