"""Quality selection by importance resampling.

Two generative models over hashed word n-grams are counted: one of the target
text (documents known to be good), one of all raw text. How much likelier a
document is under the first than under the second is its importance weight.
Adding Gumbel noise to the log-weights and keeping the highest draws documents
without replacement in proportion to their weights, so the selection resembles
the target without copying only its most typical part.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlens.llm.storage import stored
from pairlens.llm.texts import map_texts, text_slices

BUCKETS = 10_000
SMOOTHING = 1.0
# Good documents that the target model is learned from, at most; chosen by a hash of their id.
MAX_TARGETS = 100_000
# Documents of different length are weighed as if each had this many n-grams.
WEIGHED_NGRAMS = 100
SEED = 42
PRECISION = 1_000_000
TOKEN = re.compile(r"\w+|[^\w\s]+")


def ngrams(text: str | None) -> np.ndarray:
    """Buckets of all words and pairs of adjacent words; runs of punctuation count as words."""
    one = np.array([zlib.crc32(w.encode("utf-8", "replace")) for w in TOKEN.findall((text or "").lower())], dtype=np.uint64)
    two = one[:-1] * np.uint64(0x9E3779B1) + one[1:] + np.uint64(1)
    mixed = np.concatenate([one, two]) * np.uint64(0xFF51AFD7ED558CCD)
    return ((mixed >> np.uint64(33)) % np.uint64(BUCKETS)).astype(np.int64)


def log_ratios(docs: DataFrame, targets: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """Per n-gram bucket, the log of its probability in target text over that in all text.

    ``targets`` names good documents; at most ``MAX_TARGETS`` of them are used.
    Tasks count for themselves, Spark adds the counts, and the driver gets one
    row per bucket.
    """
    ids = targets.select(F.col(doc_id).alias("id")).dropna().distinct().orderBy(F.xxhash64("id"), "id").limit(MAX_TARGETS)
    rows = docs.select(docs[doc_id].alias("id"), docs[text].cast("string").alias("text")).join(
        F.broadcast(ids.withColumn("target", F.lit(True))), "id", "left").select("text", F.coalesce("target", F.lit(False)).alias("target"))

    def count(batches):
        seen = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                for t, target in zip(part.column("text").to_pylist(), part.column("target").to_pylist()):
                    found = np.bincount(ngrams(t), minlength=BUCKETS)
                    seen[0] += found
                    if target:
                        seen[1] += found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(seen[0]), pa.array(seen[1])], names=["bucket", "n_raw", "n_target"])

    sums = rows.mapInArrow(count, "bucket bigint, n_raw bigint, n_target bigint").groupBy("bucket").agg(F.sum("n_raw"), F.sum("n_target"))
    counts = np.full((2, BUCKETS), SMOOTHING)
    for bucket, raw, target in sums.collect():
        counts[:, bucket] += raw, target
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the key and seed alone, so a repeated task draws the same."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def smallest_kept(values: DataFrame, column: str, k: int) -> int | None:
    """The k-th largest of a column of integers (None if there are fewer than k), by narrowing counts of ranges."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None or k < 1:
        return None
    while low < high:
        width = -(-(high - low + 1) // 1024)
        inside = values.filter(F.col(column).between(low, high))
        counts = inside.groupBy(F.floor((F.col(column) - low) / width).alias("range")).count().collect()  # 1024 rows at most
        for place, n in sorted(counts, reverse=True):
            if n >= k:
                low, high = low + place * width, min(high, low + (place + 1) * width - 1)
                break
            k -= n
        else:
            return None
    return low


def resample(docs: DataFrame, targets: DataFrame, share: float, doc_id: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """(doc_id, log_weight, sampled): a weight per document and whether it is in the sample.

    The sample holds ``share`` of the documents, rounded. A text without a word,
    and a null one, has no n-gram that speaks for it: it ranks below all others.
    Equal keys go to the smaller id. Rows that repeat an id share its noise.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, targets, doc_id, text))

    def run(texts):
        grams = [ngrams(t) for t in texts]
        weights = [WEIGHED_NGRAMS * float(ratios.value[g].mean()) if len(g) else None for g in grams]
        return pa.StructArray.from_arrays([pa.array(weights, pa.float64())], names=["log_weight"])

    weighed = map_texts(docs, run, "struct<log_weight: double>", text, keep=[doc_id]).select(F.col("row")[doc_id].alias("doc_id"), "result.log_weight")
    lowest = F.lit(-1_000_000.0)
    key = F.round((F.coalesce("log_weight", lowest) + gumbel(F.col("doc_id"), seed)) * PRECISION).cast("long")
    keyed = stored(weighed.withColumn("key", key), "sampling-keys")
    k = round(share * keyed.count())
    edge = smallest_kept(keyed, "key", k)
    if edge is None:
        return keyed.select("doc_id", "log_weight", F.lit(k > 0).alias("sampled"))
    ties = keyed.filter(F.col("key") == edge).select((-F.coalesce("doc_id", F.lit(0))).alias("order"))
    last = smallest_kept(ties, "order", k - keyed.filter(F.col("key") > edge).count())
    inside = (F.col("key") > edge) | ((F.col("key") == edge) & (-F.coalesce("doc_id", F.lit(0)) >= last))
    return keyed.select("doc_id", "log_weight", inside.alias("sampled"))
