"""Removing lines that stand in an earlier place already, exactly or but for a few words.

An edit inserts, deletes or replaces one word. Two lines are near when one takes at
most one edit for every ``words_per_edit`` words of the longer, and ``max_edits`` at
most, to become the other.

Near lines are found by their deletion neighbourhood. Of three edits or fewer, one at
most falls in the first words of a line or one at most in its last words. So both
ends are indexed with each single word left out, and near lines always share
such a variant. The number of variants does not depend on the length of a line. Lines with an
equal variant are then compared in full.

Which lines stay is settled in the order of their first places: a line goes if an
earlier line that stays is near it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlens.llm import bloom
from pairlens.llm.skew import join_groups
from pairlens.llm.storage import stored
from pairlens.llm.texts import text_slices

WORDS_PER_EDIT = 10
MAX_EDITS = 3
# Entries of one variant that are joined in one task with all others of that variant.
BLOCK = 1000
# Scripts written without spaces: each character counts as a word.
UNSPACED = re.compile(r"([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff])")


def words(line: str) -> list[str]:
    """The words of a line; white space only separates them."""
    return line.split() if line.isascii() else UNSPACED.sub(r" \1 ", line).split()


def end_words(line: str, span: int) -> list[str]:
    """The first ``span`` words of a line, then its last ``span`` words; none if it has fewer. Reads only the ends of a long line."""
    chars = 12 * span
    if len(line) > 2 * chars:
        first, last = words(line[:chars]), words(line[-chars:])
        if len(first) > span and len(last) > span:  # only the word at the cut can be incomplete
            return first[:span] + last[-span:]
    whole = words(line)
    return whole[:span] + whole[-span:] if len(whole) >= span else []


def within(a: list[str], b: list[str], edits: int) -> bool:
    """Can ``a`` become ``b`` by that many insertions, deletions and replacements of words?"""
    if abs(len(a) - len(b)) > edits:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[i:], b[i:]
    if not a or not b:
        return True  # what is left is the difference in length
    return edits > 0 and (within(a[1:], b[1:], edits - 1) or within(a[1:], b, edits - 1) or within(a, b[1:], edits - 1))


def _hashes(values: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(values, dtype=object)) if values else np.empty(0, np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return values ^ (values >> np.uint64(29))


def variant_keys(lines: list[list[str]], span: int) -> np.ndarray:
    """Hashes of the first and of the last ``span`` words of every line without one of them: ``2 * span`` a line."""
    ends = _hashes([w for line in lines for w in line[:span] + line[-span:]]).reshape(-1, 2, span)
    powers = np.cumprod(np.full(span, 0x9E3779B97F4A7C15, np.uint64))
    before = np.cumsum(ends * powers, axis=2) - ends * powers
    moved = ends[:, :, 1:] * powers[:-1]
    after = np.zeros_like(ends)
    after[:, :, :-1] = np.cumsum(moved[:, :, ::-1], axis=2)[:, :, ::-1]
    return _mixed(before + after + np.array([[[1], [2]]], np.uint64)).reshape(len(lines), 2 * span)


def word_parities(lines: list[list[str]]) -> np.ndarray:
    """For words of 64 kinds, a bit for each kind that stands in the line an odd number of times. An edit changes two bits at most.

    The second place of a word counts as another word than its first, and so on. So
    lines of a few words repeated many times differ in as many bits as others do.
    """
    hashes = _hashes([w for line in lines for w in line])
    lengths = [len(x) for x in lines]
    line = np.repeat(np.arange(len(lines)), lengths)
    order = np.lexsort((hashes, line))
    hashes, line, at = hashes[order], line[order], np.arange(len(order))
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1]))[:len(at)]
    nth = (at - np.maximum.accumulate(np.where(again, 0, at))).astype(np.uint64)
    bits = np.uint64(1) << (_mixed(hashes + nth * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(58))
    ends = np.cumsum([0] + lengths)
    before = np.append(np.uint64(0), np.bitwise_xor.accumulate(bits))
    return before[ends[1:]] ^ before[ends[:-1]]


def _may_be_near(a: str, b: str, max_edits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= 2 * max_edits


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, line, value, hash) of every line that is not blank, in documents with an id."""
    known = docs.filter(docs[doc_id].isNotNull()).select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    return known.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "value")).filter(
        F.col("value").rlike(r"\S")).withColumn("hash", F.xxhash64("value"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_edit: int = WORDS_PER_EDIT,
                   max_edits: int = MAX_EDITS) -> DataFrame:
    """(doc_id, line, hash): places of the lines that repeat an earlier one, counted from 0 in each text.

    Earlier means a smaller document id, then a smaller line number. Blank lines
    are never repeated. Rows with a null id and null texts have no lines here.
    ``hash`` tells lines apart where several rows share an id.
    """
    if not 0 <= max_edits <= 3 or words_per_edit < 3:
        raise ValueError("max_edits must be 0 to 3 and words_per_edit 3 or more")
    lines = _lines(docs, doc_id, text)
    places = stored(lines.select("doc_id", "line", "hash"), "line-places")  # texts stay in the documents: they are most of the bytes
    copied = places.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("place"), F.count("*").alias("n")).filter("n > 1")
    near = _near_earlier(lines, words_per_edit, max_edits) if max_edits else places.select("hash").limit(0)
    verdicts = copied.join(near.withColumn("near", F.lit(True)), "hash", "full").select(
        "hash", F.coalesce("n", F.lit(1)).alias("n"), F.when(F.col("near").isNull(), F.col("place")).alias("stays"))
    found = join_groups(places, stored(verdicts, "repeated-lines"), "hash", "n", places.count())
    return found.filter(F.col("stays").isNull() | (F.struct("doc_id", "line") > F.col("stays"))).select("doc_id", "line", "hash").distinct()


def _near_earlier(lines: DataFrame, words_per_edit: int, max_edits: int) -> DataFrame:
    """Hashes of the lines that are near an earlier line that stays."""
    span = words_per_edit - 1  # the shortest line that can be near another has so many words

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "value")):
            texts = dict(zip(batch.column("hash").to_pylist(), batch.column("value").to_pylist()))  # copies count once
            long = {name: line for name, line in ((name, end_words(x, span)) for name, x in texts.items()) if line}
            keys = variant_keys(list(long.values()), span)
            hashes = np.fromiter(long, np.int64, len(long))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(hashes, 2 * span))], names=["key", "hash"])

    def shared_by_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _repeated_keys(_distinct_rows(batches))

    keys = lines.select("hash", "value").mapInArrow(variants, "key bigint, hash bigint")
    shared = stored(keys.repartition("key").sortWithinPartitions("key").mapInArrow(shared_by_lines, "key bigint, hash bigint"), "shared-variants")

    def with_parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "value")):
            parities = word_parities([words(x) for x in batch.column("value").to_pylist()])
            yield batch.append_column("parities", pa.array(parities.view(np.int64)))

    sharing = stored(shared.select("hash").distinct(), "line-keys")
    members = bloom.split(lines, "hash", sharing)[0].groupBy("hash").agg(
        F.min(F.struct("doc_id", "line")).alias("place"), F.first("value").alias("value")).join(sharing, "hash", "left_semi")
    # Numbers in the order of first places: a smaller one is an earlier line.
    ordered = members.orderBy("place", "hash").select(F.monotonically_increasing_id().alias("id"), "hash", "value")
    ordered = stored(ordered.mapInArrow(with_parities, "id bigint, hash bigint, value string, parities bigint"), "ordered-lines")
    entries = stored(shared.repartition("hash").distinct().join(ordered.select("hash", "id", "parities"), "hash").select("key", "id", "parities"), "variant-entries")

    def near(pairs: DataFrame) -> DataFrame:
        """Of candidate pairs (earlier, later), those that are near."""
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in text_slices(whole, "a")):
                both = ((words(a), words(b)) for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()))
                close = [within(a, b, min(max_edits, max(len(a), len(b)) // words_per_edit)) for a, b in both]
                yield batch.select(["earlier", "later"]).filter(pa.array(close, pa.bool_()))

        pairs = stored(pairs.distinct(), "line-pairs")
        texts = _found(ordered.select("id", "value"), "id", pairs.select(F.explode(F.array("earlier", "later")).alias("id")))
        both = pairs.join(texts.select(F.col("id").alias("earlier"), F.col("value").alias("a")), "earlier")
        return both.join(texts.select(F.col("id").alias("later"), F.col("value").alias("b")), "later").select(
            "earlier", "later", "a", "b").mapInArrow(compare, "earlier bigint, later bigint")

    removed = []
    left = entries.count()
    while left:
        # The first line of all its variants stays for certain. What is near it goes, so large groups of copies shrink to a few lines.
        firsts = stored(entries.groupBy("key").agg(F.min(F.struct("id", "parities")).alias("first"), F.count("*").alias("n")).filter("n > 1"), "first-entries")
        led = stored(join_groups(entries, firsts, "key", "n", left).select("key", "id", "parities", F.col("first.id").alias("earlier"), F.col("first.parities").alias("others")), "led-entries")
        certain = stored(led.groupBy("id").agg(F.max("earlier").alias("last"), F.min("earlier").alias("least")).filter("least = id").select("id"), "certain-lines")
        pairs = led.filter((F.col("earlier") < F.col("id")) & _may_be_near("parities", "others", max_edits)).select("earlier", F.col("id").alias("later"))
        gone = stored(near(pairs.join(certain.withColumnRenamed("id", "earlier"), "earlier", "left_semi")).select(F.col("later").alias("id")).distinct(), "near-first")
        removed.append(gone)
        entries = stored(entries.join(certain.union(gone), "id", "left_anti").select("key", "id", "parities"), "variant-entries")
        before, left = left, entries.count()
        if 10 * left > 9 * before:
            break
    if left:
        removed.append(_settled(stored(near(_pairs(entries, left, max_edits)), "near-lines")))
    return reduce(DataFrame.union, removed, ordered.select("id").limit(0)).join(ordered.select("id", "hash"), "id").select("hash")


def _found(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose key is among ``keys``; most of the others are left out before the shuffle."""
    keys = stored(keys.distinct(), "line-keys")
    return bloom.split(rows, key, keys)[0].join(keys, key, "left_semi").select(*rows.columns)


def _distinct_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows without those equal to the row before, in this batch or the last."""
    last = None
    for batch in batches:
        if batch.num_rows:
            rows = np.stack([np.asarray(c) for c in batch.columns])
            new = np.append(last is None or (rows[:, 0] != last).any(), (rows[:, 1:] != rows[:, :-1]).any(axis=0))
            last = rows[:, -1]
            yield batch.filter(pa.array(new))


def _repeated_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key occurs more than once. Holds one row over from batch to batch."""
    held, again = None, False  # the last row so far, and whether its key has occurred before it
    for batch in batches:
        rows = np.stack([np.asarray(c) for c in batch.columns])
        if held is not None:
            rows = np.concatenate([held, rows], axis=1)
        if not rows.shape[1]:
            continue
        same = rows[0, 1:] == rows[0, :-1]
        keep = np.append(same, False) | np.insert(same, 0, again)
        held, again = rows[:, -1:], bool(same[-1]) if len(same) else again
        rows = rows[:, :-1][:, keep[:-1]]
        yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names=["key", "hash"])
    if held is not None and again:
        yield pa.RecordBatch.from_arrays([pa.array(r) for r in held], names=["key", "hash"])


def _pairs(entries: DataFrame, total: int, max_edits: int) -> DataFrame:
    """Pairs (earlier, later) under one key whose words allow them to be near; frequent keys are dealt out in blocks."""
    sizes = entries.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).filter("n > 1")
    dealt = join_groups(entries, stored(sizes, "variant-sizes"), "key", "n", total)
    one = dealt.select("key", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"), F.col("id").alias("earlier"), "parities")
    all_blocks = dealt.select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("id").alias("later"), F.col("parities").alias("others"))
    return one.join(all_blocks, ["key", "block"]).filter(
        (F.col("earlier") < F.col("later")) & _may_be_near("parities", "others", max_edits)).select("earlier", "later")


def _settled(links: DataFrame) -> DataFrame:
    """Ids of the lines that go: each has a link to an earlier line that stays. Takes a round for every two links of the longest chain."""
    removed = links.select(F.col("later").alias("id")).limit(0)
    while not links.isEmpty():
        stay = links.select("earlier").join(links.select(F.col("later").alias("earlier")), "earlier", "left_anti").distinct()
        gone = stored(links.join(stay, "earlier", "left_semi").select(F.col("later").alias("id")).distinct(), "near-lines-gone")
        removed = removed.union(gone)
        open_links = links.join(gone.withColumnRenamed("id", "later"), "later", "left_anti")
        links = stored(open_links.join(gone.withColumnRenamed("id", "earlier"), "earlier", "left_anti").select("earlier", "later"), "near-lines")
    return removed


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_edit: int = WORDS_PER_EDIT,
                        max_edits: int = MAX_EDITS) -> DataFrame:
    """(doc_id, text, n_lines, n_removed) for every document; the text lacks its repeated lines.

    A null text stays null, with no lines. Rows that share an id are treated each by
    its own lines; a row delivered twice keeps the same lines twice. Documents without a
    repeated line pass straight through.
    """
    removed = stored(repeated_lines(docs, doc_id, text, words_per_edit, max_edits).groupBy("doc_id").agg(
        F.collect_list(F.struct("line", "hash")).alias("removed")), "lines-to-remove")
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    changed, clear = bloom.split(rows, "doc_id", removed)
    rows = clear.withColumn("removed", F.lit(None).cast(removed.schema["removed"].dataType)).unionByName(changed.join(removed, "doc_id", "left"))
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda value, i: ~F.array_contains("removed", F.struct(i.alias("line"), F.xxhash64(value).alias("hash"))))
    kept = F.when(F.col("removed").isNull(), lines).otherwise(kept)
    return rows.select("doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                       F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size(lines) - F.size(kept), F.lit(0)).alias("n_removed"))
