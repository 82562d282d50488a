"""Near-duplicate vectors, found with a product quantiser and decided by their exact cosine.

Vectors are divided into inverted lists by their nearest centroid. What is left of a
vector after subtracting its centroid is cut into parts, and each part becomes the
number of the nearest entry in a small codebook. A vector is compared with the members
of the few lists nearest to it: its distances to all codebook entries are tabulated
once, so that a member costs a few lookups. As each code is stored with its error, no
near member is lost here. The exact cosine decides about the members that remain.

Equal vectors are one row during all of this. A list of any size is compared in blocks,
which pass on counts and the links that hold a group together, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise, zip_longest
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlens.llm.components import connected_components
from pairlens.llm.skew import join_groups
from pairlens.llm.storage import stored
from pairlens.operators.joins import join_small

MIN_COSINE = 0.9
# Lists searched for each vector. Of pairs at the least cosine, 64 random dimensions give the worst recall: 0.99.
PROBES = 8
# Most lists. Their number is the root of the number of vectors, so lists stay short up to 16 million vectors.
MAX_LISTS = 4096
# Vectors and numbers in the sample that the centroids and the codebook are fitted on.
SAMPLE_PER_LIST, SAMPLE_NUMBERS = 32, 1 << 24
# Widths that get centroids and codes; vectors of rarer ones are all compared with each other.
FITTED_WIDTHS = 8
PARTS, ENTRIES = 8, 64
# Members and visitors of a list that are compared at once, and visitors whose distances are held at once.
BLOCK, STRIP = 2048, 256
ROUNDING = 1e-6


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    scaled = vectors.astype(np.float64)
    scaled = scaled / np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _centroids(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` clusters (fewer points: the points), by repeated averaging from a fixed start."""
    if len(points) <= k:
        return points.copy()
    centres = points[np.random.default_rng(0).choice(len(points), k, replace=False)]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=k)[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    products = points @ centres.T
    return np.maximum((points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * products, 0)


@dataclass
class Quantiser:
    """Centroids of the lists and the codebook of each part, for vectors of one width."""
    width: int
    centres: np.ndarray = field(init=False)
    books: list[np.ndarray] = field(init=False)

    def __post_init__(self) -> None:
        """One list around the origin and empty codes, for widths that the sample does not hold."""
        self.centres = np.zeros((1, self.width))
        self.books = [np.zeros((1, len(p))) for p in self.parts()]

    def parts(self) -> list[np.ndarray]:
        return np.array_split(np.arange(self.width), min(PARTS, self.width))

    def fit(self, sample: np.ndarray, lists: int) -> Quantiser:
        self.centres = _centroids(sample, lists)
        rest = sample - self.centres[_distances(sample, self.centres).argmin(axis=1)]
        self.books = [_centroids(rest[:, p], ENTRIES) for p in self.parts()]
        return self

    def encode(self, vectors: np.ndarray, reach: float, probes: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """(lists to search, own list first; codes; distance between a vector and its code) of unit vectors.

        A list that lies wholly out of ``reach`` is left out.
        """
        distances = _distances(vectors, self.centres)
        order = np.argsort(distances, axis=1, kind="stable")[:, :probes]
        home = order[:, 0]
        near = np.take_along_axis(distances, order, axis=1)
        # How far a vector is from the border between its own list and another one.
        apart = np.linalg.norm(self.centres[order] - self.centres[home][:, None], axis=2)
        within = near - near[:, :1] <= 2 * apart * (reach + ROUNDING)
        within[:, 0] = True
        rest = vectors - self.centres[home]
        codes = np.stack([_distances(rest[:, p], book).argmin(axis=1) for p, book in zip(self.parts(), self.books)], axis=1)
        coded = np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], axis=1)
        return [o[w] for o, w in zip(order, within)], codes.astype(np.uint8), np.linalg.norm(rest - coded, axis=1)

    def coded_distances(self, visitors: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Distances of visitors to the codes of a list's members, by table lookup."""
        rest = visitors - self.centres[home]
        total = np.zeros((len(visitors), len(codes)))
        for i, (part, book) in enumerate(zip(self.parts(), self.books)):
            total += _distances(rest[:, part], book)[:, codes[:, i]]
        return np.sqrt(total)


def _fit(classes: DataFrame) -> dict[int, Quantiser]:
    """Quantisers by width, fitted on a sample of bounded size."""
    widths = {r["width"]: r["n"] for r in classes.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"))
              .orderBy(F.desc("n")).limit(FITTED_WIDTHS).collect()}
    fitted = {}
    for width, n in widths.items():
        lists = min(isqrt(n), MAX_LISTS)
        size = min(SAMPLE_PER_LIST * lists, max(SAMPLE_NUMBERS // width, 1))
        share = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) <= int(min(1.2 * size / n, 1) * (1 << 30))
        sample = classes.filter((F.size("vector") == width) & share).select("vector").limit(size).toArrow().column("vector")
        if len(sample):
            points = np.array(sample.combine_chunks().flatten()).reshape(-1, width)
            fitted[width] = Quantiser(width).fit(unit(points), lists)
    return fitted


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE,
                    probes: int = PROBES) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are linked if they are found and their cosine is at least ``min_cosine``
    (above 0). ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable over links, and the row with that id is kept. Vectors of
    different width are not compared. ``probes`` lists are searched for each vector, which
    finds nearly all links; with as many probes as lists it finds all. A vector that is null, empty or zero or holds a null
    or non-finite component has no links and is kept.
    """
    reach = (2 - 2 * min_cosine) ** 0.5
    values = F.col("vector")
    rows = vectors.select(vectors[vec_id].alias("vec_id"), vectors[vector].alias("vector"))
    sound = F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0), F.lit(False))
    # Two hashes of 64 bits name a vector.
    named = rows.select("vec_id", "vector", F.when(sound, F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))).alias("name"))
    classes = stored(named.filter("name IS NOT NULL").groupBy("name").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    quantisers = classes.sparkSession.sparkContext.broadcast(_fit(classes))
    found = stored(_compared(_encoded(classes, quantisers, reach, probes), quantisers, reach, min_cosine), "compared-vectors")
    links = connected_components(found.filter("node <> root"), "node", "root")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = (classes.select("name", "node", "copies").join(counts, "node", "left").join(links, "node", "left")
              .select("name", "copies", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    several = stored(groups.filter("n_links > 0"), "linked-vectors")
    joined = join_groups(named.filter("name IS NOT NULL").select("vec_id", "name"), several, "name", "copies", classes.agg(F.sum("copies")).first()[0] or 0)
    linked = joined.select("vec_id", "n_links", "component_id")
    return _with_others(rows.select("vec_id"), linked)


def _with_others(rows: DataFrame, linked: DataFrame) -> DataFrame:
    """All rows, those without a link as components of their own."""
    # Repeated ids stay repeated: only the first row of an id takes part in the join.
    once = linked.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return rows.join(once, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


ENCODED = "node bigint, copies bigint, width int, vector binary, lists array<int>, codes binary, error double"


def _encoded(classes: DataFrame, quantisers, reach: float, probes: int) -> DataFrame:
    """Classes with the lists to search (their own first) and their codes, stored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            widths = np.asarray(column.value_lengths())
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                raw = np.asarray(part.column("vector").flatten()).reshape(-1, width)
                lists, codes, errors = quantisers.value.get(width, Quantiser(width)).encode(unit(raw), reach, probes)
                yield pa.RecordBatch.from_arrays([
                    part.column("node"), part.column("copies"), pa.array([width] * len(raw), pa.int32()), pa.array([v.tobytes() for v in raw]),
                    pa.array(lists, pa.list_(pa.int32())), pa.array([c.tobytes() for c in codes]), pa.array(errors)],
                    names=["node", "copies", "width", "vector", "lists", "codes", "error"])

    return stored(classes.select("node", "copies", "vector").mapInArrow(run, ENCODED), "encoded-vectors")


def _compared(encoded: DataFrame, quantisers, reach: float, min_cosine: float) -> DataFrame:
    """(node, n, root) from every pair of blocks: how many rows are linked to a node, and the smallest node it hangs together with."""
    def blocks(rows: Column) -> Column:
        return F.ceil(rows / BLOCK).cast("int")

    listed = encoded.select("*", F.posexplode("lists").alias("place", "list"))
    sizes = listed.groupBy("width", "list").agg(blocks(F.count_if(F.col("place") == 0)).alias("member_blocks"), blocks(F.count("*")).alias("visitor_blocks"))
    sized = join_small(listed, sizes, ["width", "list"])

    def dealt(to: str, among: str, own: str, other: str) -> DataFrame:
        """Each row in one block of its kind, once for every block of the other kind."""
        return sized.filter(F.col(among) > 0).withColumn(own, F.pmod(F.xxhash64("node"), among).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(to) - 1)))

    payload = [*TILE, "node", "copies", "lists", "vector"]
    members = dealt("visitor_blocks", "member_blocks", "i", "j").filter("place = 0").select(*payload, "codes", "error")
    visitors = dealt("member_blocks", "visitor_blocks", "j", "i").select(*payload, F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("double").alias("error"))
    tiles = members.unionByName(visitors).repartition(*TILE).sortWithinPartitions(*TILE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _tiles(batches):
            width, number = tile.column("width")[0].as_py(), tile.column("list")[0].as_py()
            is_member = tile.column("codes").is_valid()
            sides = Side.of(tile.filter(is_member), width), Side.of(tile.filter(pc.invert(is_member)), width)
            yield _links(*sides, quantisers.value.get(width) or Quantiser(width), number, reach, min_cosine)

    return tiles.mapInArrow(run, "node bigint, n bigint, root bigint")


TILE = ["width", "list", "i", "j"]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows, one table for each pair of blocks."""
    held, last = [], None
    for batch in batches:
        keys = np.stack([np.asarray(batch.column(c)) for c in TILE], axis=1)
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *edges, batch.num_rows] if batch.num_rows else []):
            if held and last != tuple(keys[start]):
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(start, end - start))
            last = tuple(keys[start])
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


@dataclass
class Side:
    """The members or the visitors of a tile."""
    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    lists: np.ndarray  # -1 where a row searches fewer than others
    codes: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> Side:
        raw = rows.column("vector").to_pylist()
        number = np.float32 if raw and len(raw[0]) == 4 * width else np.float64
        vectors = np.frombuffer(b"".join(raw), dtype=number).reshape(-1, width)
        lists = np.array(list(zip_longest(*rows.column("lists").to_pylist(), fillvalue=-1))).T if raw else np.empty((0, 1), dtype=np.int64)
        codes = np.frombuffer(b"".join(rows.column("codes").drop_null().to_pylist()), dtype=np.uint8).reshape(-1, min(PARTS, width))
        return cls(np.asarray(rows.column("node")), np.asarray(rows.column("copies")), unit(vectors) if len(raw) else vectors, lists, codes,
                   np.asarray(rows.column("error").drop_null()))


def _links(members: Side, visitors: Side, quantiser: Quantiser, number: int, reach: float, min_cosine: float) -> pa.RecordBatch:
    """Compare all visitors with all members of a list.

    A visitor counts the members it is linked with. A member counts a visitor only if it
    does not search the visitor's own list, where it will meet it as a visitor itself.
    """
    n = np.zeros(len(members.nodes) + len(visitors.nodes), dtype=np.int64)
    ends = [np.empty((2, 0), dtype=np.int64)]
    for start in range(0, len(visitors.nodes), STRIP):
        part = slice(start, start + STRIP)
        near = quantiser.coded_distances(visitors.vectors[part], number, members.codes) <= members.errors + reach + ROUNDING
        some = np.flatnonzero(near.any(axis=0))
        cosines = visitors.vectors[part] @ members.vectors[some].T
        visitor, member = np.nonzero(near[:, some] & (cosines >= min_cosine) & (visitors.nodes[part, None] != members.nodes[some]))
        visitor, member = visitor + start, some[member]
        np.add.at(n, len(members.nodes) + visitor, members.copies[member])
        alone = ~(members.lists[member] == visitors.lists[visitor, :1]).any(axis=1)
        np.add.at(n, member[alone], visitors.copies[visitor[alone]])
        ends.append(np.stack([len(members.nodes) + visitor, member]))
    nodes, place = np.unique(np.concatenate([members.nodes, visitors.nodes]), return_inverse=True)
    a, b = place[np.concatenate(ends, axis=1)]
    total = np.bincount(place, weights=n, minlength=len(nodes)).astype(np.int64)
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if np.array_equal(before, root):
            break
    linked = (total > 0) | (root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(total[linked]), pa.array(nodes[root[linked]])], names=["node", "n", "root"])
