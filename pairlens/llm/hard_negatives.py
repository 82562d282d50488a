"""Mining hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Every anchor meets every vector, but few products are computed. A vector is rotated and
written as a sum of one-bit codes: the signs of what is left of it, times a stored
number that says how well vector and code align. The product of two such sums takes a
few bit counts. What the codes leave out is bounded by its length (Cauchy-Schwarz), so
each product is known to lie in an interval. Only vectors whose interval reaches the
scores that are asked for are multiplied, in whole numbers, so results are exact.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairlens.llm.storage import stored

SCALE = 256
CODES = 6  # per vector; each leaves about two thirds of the length that the one before left
PACK_ROWS = 2048
# A task holds this many packs of anchors and reads a run of this many packs of vectors.
ANCHOR_PACKS, RUN_PACKS = 8, 4
STRIP, PAIRS_AT_ONCE = 32, 100_000
NONE = np.iinfo(np.int64).min


@cache
def rotation(width: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


@dataclass
class Pack:
    """Vectors of equal width with their codes. ``scores`` are those of an anchor's positives, ``NONE`` where there are fewer."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    scores: np.ndarray
    bits: np.ndarray | None = None       # vector, code, 64 signs at a time
    aligned: np.ndarray | None = None    # vector, code
    coded: np.ndarray | None = None      # length of the sum of the codes
    left: np.ndarray | None = None       # length of what they leave out

    def encoded(self) -> Pack:
        width = self.vectors.shape[1]
        whole = self.vectors @ rotation(width)
        left, bits, aligned = whole.copy(), [], []
        for _ in range(CODES):
            signs = left >= 0
            aligned.append(np.abs(left).sum(axis=1) / np.sqrt(width))
            left -= np.where(signs, 1, -1) * (aligned[-1] / np.sqrt(width))[:, None]
            padded = np.packbits(signs, axis=1)
            bits.append(np.pad(padded, ((0, 0), (0, -padded.shape[1] % 8))).view(np.uint64))
        self.bits, self.aligned = np.stack(bits, axis=1), np.stack(aligned, axis=1)
        self.coded, self.left = np.linalg.norm(whole - left, axis=1), np.linalg.norm(left, axis=1)
        return self

    def to_bytes(self) -> bytes:
        target = io.BytesIO()
        np.savez(target, **vars(self))
        return target.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Pack:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)


def product_intervals(anchors: Pack, others: Pack) -> tuple[np.ndarray, np.ndarray]:
    """(lowest, highest) value that the product of each anchor with each other vector can have."""
    width = anchors.vectors.shape[1]
    middle = np.outer(anchors.aligned.sum(axis=1), others.aligned.sum(axis=1))
    signs, weights = np.ascontiguousarray(others.bits.transpose(1, 2, 0)), np.ascontiguousarray(others.aligned.T)
    for start in range(0, len(middle), STRIP):
        part = slice(start, start + STRIP)
        for i in range(CODES):
            apart = np.zeros(middle[part].shape)
            for j in range(CODES):
                for word, others_word in zip(anchors.bits[part, i].T, signs[j]):
                    apart += np.bitwise_count(word[:, None] ^ others_word) * weights[j]
            middle[part] -= 2 / width * anchors.aligned[part, i, None] * apart
    lengths = others.coded + others.left
    reach = anchors.left[:, None] * lengths + anchors.coded[:, None] * others.left
    reach += 1 + 1e-9 * (anchors.coded + anchors.left)[:, None] * lengths  # rounding
    return middle - reach, middle + reach


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b`` as whole numbers, cut to 64 bits."""
    found = [np.empty(0, dtype=np.int64)]
    exact = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2.0 ** 53
    for start in range(0, len(a), PAIRS_AT_ONCE):
        x, y = a[start:start + PAIRS_AT_ONCE], b[start:start + PAIRS_AT_ONCE]
        if exact:
            found.append(np.einsum("ij,ij->i", x, y).astype(np.int64))
        else:
            whole = [sum(int(p) * int(q) for p, q in zip(u, v)) for u, v in zip(x, y)]
            found.append(np.array([min(max(w, NONE + 1), -NONE - 1) for w in whole], dtype=np.int64))
    return np.concatenate(found)


class TopLists:
    """The best (id, score) of every place, ties to the smaller id."""

    def __init__(self, places: int, k: int) -> None:
        self.k, self.place = k, np.empty(0, dtype=np.int64)
        self.ids, self.scores = self.place, self.place
        self.least = np.full(places, NONE)  # score to reach for a list that is full

    def add(self, place: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        place, ids, scores = (np.concatenate(p) for p in ((self.place, place), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, place))
        place, ids, scores = place[order], ids[order], scores[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        best = rank < self.k
        self.place, self.ids, self.scores = place[best], ids[best], scores[best]
        last = rank == self.k - 1
        self.least[place[last]] = scores[last]


class PositiveSearch:
    """The highest scores of each anchor among vectors of its own label."""

    def __init__(self, anchors: Pack, k: int) -> None:
        self.anchors, self.top = anchors, TopLists(len(anchors.ids), k)

    def meet(self, others: Pack) -> None:
        asked = (self.anchors.labels[:, None] == others.labels) & (self.anchors.ids[:, None] != others.ids)
        low, high = product_intervals(self.anchors, others)
        k = self.top.k
        sure = np.partition(np.where(asked & ~np.isnan(low), low, -np.inf), -k, axis=1)[:, -k] if asked.shape[1] > k else np.full(len(asked), -np.inf)
        anchor, other = np.nonzero(asked & ~(high < np.maximum(self.top.least, sure)[:, None]))
        self.top.add(anchor, others.ids[other], products(self.anchors.vectors[anchor], others.vectors[other]))

    def rows(self) -> dict[str, np.ndarray]:
        return {"anchor_id": self.anchors.ids[self.top.place], "vec_id": self.top.ids, "score": self.top.scores}


class NegativeSearch:
    """For each anchor and positive, the highest scores in a band below the positive's, among vectors of other labels."""

    def __init__(self, anchors: Pack, k: int, band: tuple[int, int]) -> None:
        self.anchors, self.positives = anchors, anchors.scores.shape[1]
        self.top = TopLists(anchors.scores.size, k)
        exists = anchors.scores != NONE
        ends = [(-(-band[0] * int(s) // 100), band[1] * int(s) // 100) if e else (1, 0) for s, e in zip(anchors.scores.flat, exists.flat)]
        self.low, self.high = np.array(ends, dtype=np.int64).reshape(-1, self.positives, 2).transpose(2, 0, 1)

    def meet(self, others: Pack) -> None:
        low, high = product_intervals(self.anchors, others)
        asked = np.zeros(low.shape, dtype=bool)
        least = np.maximum(self.low, self.top.least.reshape(self.low.shape))
        for i in range(self.positives):
            asked |= (self.low <= self.high)[:, i, None] & ~(high < least[:, i, None]) & ~(low > self.high[:, i, None])
        anchor, other = np.nonzero(asked & (self.anchors.labels[:, None] != others.labels))
        scores = products(self.anchors.vectors[anchor], others.vectors[other])
        fits, positive = np.nonzero((scores[:, None] >= least[anchor]) & (scores[:, None] <= self.high[anchor]))
        self.top.add(anchor[fits] * self.positives + positive, others.ids[other[fits]], scores[fits])

    def rows(self) -> dict[str, np.ndarray]:
        anchor, positive = np.divmod(self.top.place, self.positives)
        return {"anchor_id": self.anchors.ids[anchor], "place": positive, "vec_id": self.top.ids, "score": self.top.scores}


def _packs(rows: DataFrame, name: str) -> DataFrame:
    """(number, pack) of rows (vec_id, label, vector, scores), packed by width and stored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.asarray(batch.column("vector").value_lengths())
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                vectors = np.floor(SCALE * np.asarray(part.column("vector").flatten()).reshape(-1, width))
                ids, labels = np.asarray(part.column("vec_id")), np.asarray(part.column("label"))
                scores = np.asarray(part.column("scores").flatten()).reshape(len(ids), -1)
                for start in range(0, len(ids), PACK_ROWS):
                    cut = slice(start, start + PACK_ROWS)
                    pack = Pack(ids[cut], labels[cut], vectors[cut], scores[cut]).encoded()
                    yield pa.RecordBatch.from_arrays([pa.array([pack.to_bytes()])], names=["pack"])

    return stored(rows.select("vec_id", "label", "vector", "scores").mapInArrow(run, "pack binary").withColumn("number", F.monotonically_increasing_id()), name)


def _meet(anchors: DataFrame, vectors: DataFrame, search: Callable[[Pack], PositiveSearch | NegativeSearch], schema: str) -> DataFrame:
    """What ``search`` finds for every pack of anchors in every run of packs of vectors."""
    groups, runs = (max(-(-packs.count() // n), 1) for packs, n in ((anchors, ANCHOR_PACKS), (vectors, RUN_PACKS)))

    def dealt(packs: DataFrame, kind: int, own: str, n: int, other: str, others: int) -> DataFrame:
        return packs.select("pack", F.lit(kind).alias("kind"), F.pmod(F.xxhash64("number"), F.lit(n)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))).alias(other))

    cells = dealt(anchors, 0, "group", groups, "run", runs).unionByName(dealt(vectors, 1, "run", runs, "group", groups))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, searches = None, []
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            if cell != (row["group"], row["run"]):
                yield from (pa.RecordBatch.from_pydict(s.rows()) for s in searches)
                cell, searches = (row["group"], row["run"]), []
            pack = Pack.from_bytes(row["pack"])
            if row["kind"] == 0:
                searches.append(search(pack))
                continue
            for own in searches:
                if own.anchors.vectors.shape[1] == pack.vectors.shape[1]:
                    own.meet(pack)
        yield from (pa.RecordBatch.from_pydict(s.rows()) for s in searches)

    return cells.repartition("group", "run").sortWithinPartitions("group", "run", "kind").mapInArrow(run, schema)


def _ranked(found: DataFrame, k: int, *key: str) -> DataFrame:
    """The ``k`` best of every key over all runs."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95),
         vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of every anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    A score is the inner product of two vectors whose components became
    floor(256 * x); higher ones come first, ties by smaller id. An anchor's positives are
    its first ``positives`` other vectors of the same (whole-numbered) label. For each of them
    follow the first ``negatives`` vectors of another label that score within ``band``, in
    percent of the positive's score. An anchor without positives, or a positive without
    such vectors, has no row. Vectors of different width do not meet, and scores are cut to
    64 bits. Rows with a null id or label, or a vector that is null, empty or holds a null
    or non-finite component, take no part.
    """
    values = F.col("vector")
    rows = vectors.select(vectors[vec_id].cast("bigint").alias("vec_id"), vectors[label].cast("bigint").alias("label"),
                          vectors[vector].cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    sound = (F.size("vector") > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * SCALE) < float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    unscored = rows.withColumn("scores", F.array().cast("array<bigint>"))
    packs = _packs(unscored, "vector-packs")
    near = _meet(_packs(unscored.filter("is_anchor"), "anchor-packs"), packs, lambda pack: PositiveSearch(pack, positives),
                 "anchor_id bigint, vec_id bigint, score bigint")
    near = stored(_ranked(near, positives, "anchor_id").withColumnsRenamed({"vec_id": "positive_id", "score": "positive_score"}), "positives")

    scores = near.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "positive_score"))).alias("by_rank"))
    padded = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.coalesce(F.try_element_at("by_rank", i), F.lit(NONE)))
    anchors = rows.filter("is_anchor").join(scores, F.col("vec_id") == F.col("anchor_id")).withColumn("scores", padded)
    found = _meet(_packs(anchors, "scored-anchor-packs"), packs, lambda pack: NegativeSearch(pack, negatives, band),
                  "anchor_id bigint, place bigint, vec_id bigint, score bigint")
    best = _ranked(found, negatives, "anchor_id", "place").select(
        "anchor_id", (F.col("place") + 1).cast("int").alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return best.join(near.withColumnRenamed("rank", "place"), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
