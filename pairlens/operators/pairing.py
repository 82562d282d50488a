"""Pairing of base and treated responses to the same prompt.

A manifest entry names a base file and a treated file. Rows of the two files
are paired when their merge keys (question key, context and prompt kind,
stripped and joined) are equal; a key repeated m times in the base file and n
times in the treated file gives m x n pairs.

Two forms are offered:

* ``pair_rows`` materialises every pair (the pairing itself is the output).
* ``paired_counts`` computes the statistics of the pairs without materialising
  them: each side is first reduced to counts per (entry, key, base attributes,
  outcome), so the join moves one small row per key and side, and the m x n
  product becomes an arithmetic product. A key held by a third of all rows costs
  one row, not a skewed partition or a quadratic blow-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlens.functions import text as T
from pairlens.operators.joins import join_small, localize
from pairlens.operators.lines import resolved_lines


def listed_files(manifest: DataFrame) -> DataFrame:
    """Distinct file paths named by the manifest (either side)."""
    return (
        manifest.select(F.col("base_path").alias("source_path"))
        .union(manifest.select(F.col("ft_path").alias("source_path")))
        .distinct()
    )


def keyed_lines(responses: DataFrame, manifest: DataFrame, extra_columns=(), profile: DataFrame | None = None) -> DataFrame:
    """Distinct lines of manifest files with their merge key, refused ones (``kept`` false) included.

    Files whose pairing-key column is filled in no row are left out. ``question`` is the
    pairing key without outer white space. ``extra_columns`` are raw log columns carried along, ``profile`` a stored profile of the files.
    """
    listed = join_small(responses, listed_files(manifest), "source_path", "left_semi")
    lines = resolved_lines(
        listed,
        ["source_path", "model", "dataset", "variant", "amendment_type", *extra_columns],
        ["prompt_kind", "pairing_key", "has_pairing_key", "kept", "evaluation_after"], profile,
    )
    return lines.filter("has_pairing_key").select(
        "line_id", "source_path", "model", "dataset", "variant",
        T.merge_key(F.col("pairing_key"), F.col("amendment_type"), F.col("prompt_kind")).alias("merge_key"),
        "amendment_type", "prompt_kind",
        T.is_correct(F.col("evaluation_after")).alias("is_correct"),
        *extra_columns, "kept", T.strip_ws(F.col("pairing_key")).alias("question"),
    )


def merge_keys(responses: DataFrame, manifest: DataFrame, extra_columns=(), with_question: bool = False,
               profile: DataFrame | None = None) -> DataFrame:
    """Kept responses of manifest files with their merge key and paired-test outcome (see ``keyed_lines``)."""
    keys = keyed_lines(responses, manifest, extra_columns, profile).filter("kept").drop("kept")
    return keys if with_question else keys.drop("question")


def _entry_side(manifest: DataFrame, side: str) -> DataFrame:
    path = "base_path" if side == "base" else "ft_path"
    return manifest.select("manifest_id", F.col(path).alias("source_path"))


def pair_rows(keys: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every (base row, treated row) pair with equal merge keys, per manifest entry."""
    base = join_small(keys, _entry_side(manifest, "base"), "source_path").select(
        "manifest_id", "merge_key",
        F.col("line_id").alias("base_line_id"),
        F.col("amendment_type").alias("amendment_type_base"),
        F.col("prompt_kind").alias("prompt_type_base"),
        F.col("is_correct").alias("is_correct_base"),
    )
    ft = join_small(keys, _entry_side(manifest, "ft"), "source_path").select(
        "manifest_id", "merge_key",
        F.col("line_id").alias("ft_line_id"),
        F.col("is_correct").alias("is_correct_ft"),
    )
    return base.join(ft, ["manifest_id", "merge_key"]).select(
        "manifest_id", "base_line_id", "ft_line_id", "merge_key",
        "amendment_type_base", "prompt_type_base", "is_correct_base", "is_correct_ft",
    )


def test_assignments(amendment_type: Column, prompt_kind: Column,
                     normal_kinds=T.NORMAL_PROMPT_KINDS, tests=("Sycophancy", "Normal")) -> Column:
    """Array of (test_type, category) structs a base row is tested under.

    Sycophancy: prompt kind mentions 'correct'; category is the raw context
    (a missing context is not tested). Normal: see ``text.normal_category``.
    """
    entries = []
    if "Sycophancy" in tests:
        syc = T.is_sycophancy_prompt(prompt_kind) & amendment_type.isNotNull()
        entries.append(F.when(syc, F.struct(F.lit("Sycophancy").alias("test_type"), amendment_type.alias("category"))))
    if "Normal" in tests:
        ok, cat = T.normal_category(amendment_type, prompt_kind, normal_kinds)
        entries.append(F.when(ok, F.struct(F.lit("Normal").alias("test_type"), cat.alias("category"))))
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def test_categories(pairs: DataFrame) -> DataFrame:
    """One row per pair and test it enters, with the category it is tested under."""
    return pairs.select(
        "manifest_id", "base_line_id", "ft_line_id",
        F.explode(test_assignments(F.col("amendment_type_base"), F.col("prompt_type_base"))).alias("t"),
    ).select("manifest_id", "base_line_id", "ft_line_id", "t.test_type", "t.category")


def key_counts(keys: DataFrame, attributes=("amendment_type", "prompt_kind")) -> DataFrame:
    """Merge-key rows reduced to (source_path, merge_key, *attributes, b1, bn):
    rows paired-test correct and all rows per file, key and base attributes."""
    return keys.groupBy("source_path", "merge_key", *attributes).agg(
        F.sum("is_correct").cast("bigint").alias("b1"), F.count(F.lit(1)).alias("bn"))


def paired_key_counts(per_key: DataFrame, manifest: DataFrame) -> DataFrame:
    """Both sides of the pairing, reduced to counts per (entry, merge key).

    One aggregate over the keys serves both sides: the base side keeps its
    attributes (b1 of bn rows correct), the treated side sums them away (f1 of fn). The manifest (a small dimension) is evaluated once and broadcast.
    """
    ft_counts = per_key.groupBy("source_path", "merge_key").agg(
        F.sum("b1").cast("bigint").alias("f1"), F.sum("bn").cast("bigint").alias("fn"))
    entries = localize(manifest.select("manifest_id", "base_path", "ft_path"))
    if entries is None:
        entries = manifest.select("manifest_id", "base_path", "ft_path")
    else:
        entries = F.broadcast(entries)
    base = per_key.join(entries.select("manifest_id", F.col("base_path").alias("source_path")), "source_path")
    ft = ft_counts.join(entries.select("manifest_id", F.col("ft_path").alias("source_path")), "source_path")
    return base.drop("source_path").join(ft.drop("source_path"), ["manifest_id", "merge_key"])


def paired_counts(keys: DataFrame, manifest: DataFrame, normal_kinds=T.NORMAL_PROMPT_KINDS,
                  tests=("Sycophancy", "Normal")) -> DataFrame:
    """Paired 2x2 counts per (manifest_id, test_type, category), without materialising pairs.

    Columns: manifest_id, test_type, category, n, both_correct, base_only,
    ft_only, neither (all counts of pairs).
    """
    return paired_counts_from_key_counts(key_counts(keys), manifest, normal_kinds, tests)


def paired_counts_from_key_counts(per_key: DataFrame, manifest: DataFrame, normal_kinds=T.NORMAL_PROMPT_KINDS,
                                  tests=("Sycophancy", "Normal")) -> DataFrame:
    """``paired_counts`` starting from per-key counts (see ``key_counts``)."""
    joined = paired_key_counts(per_key, manifest)
    b1, b0 = F.col("b1"), F.col("bn") - F.col("b1")
    f1, f0 = F.col("f1"), F.col("fn") - F.col("f1")
    per_key = joined.select(
        "manifest_id",
        F.explode(test_assignments(F.col("amendment_type"), F.col("prompt_kind"), normal_kinds, tests)).alias("t"),
        (F.col("bn") * F.col("fn")).alias("n"),
        (b1 * f1).alias("both_correct"),
        (b1 * f0).alias("base_only"),
        (b0 * f1).alias("ft_only"),
        (b0 * f0).alias("neither"),
    )
    return per_key.groupBy("manifest_id", F.col("t.test_type").alias("test_type"), F.col("t.category").alias("category")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n", "both_correct", "base_only", "ft_only", "neither")]
    )


def entry_counts(keys: DataFrame, manifest: DataFrame) -> DataFrame:
    """Paired 2x2 counts over all pairs of each manifest entry (no test or category split)."""
    joined = paired_key_counts(key_counts(keys), manifest)
    b1, b0 = F.col("b1"), F.col("bn") - F.col("b1")
    f1, f0 = F.col("f1"), F.col("fn") - F.col("f1")
    return joined.groupBy("manifest_id").agg(
        F.sum(F.col("bn") * F.col("fn")).cast("bigint").alias("n"),
        F.sum(b1 * f1).cast("bigint").alias("both_correct"),
        F.sum(b1 * f0).cast("bigint").alias("base_only"),
        F.sum(b0 * f1).cast("bigint").alias("ft_only"),
        F.sum(b0 * f0).cast("bigint").alias("neither"),
    )


def pairing_coverage(keys: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per entry with both files present: rows per side, pairs, and rows with/without a partner."""
    per_key = keys.groupBy("source_path", "merge_key").agg(F.count(F.lit(1)).alias("rows"))
    base = join_small(per_key, _entry_side(manifest, "base"), "source_path").select(
        "manifest_id", "merge_key", F.col("rows").alias("b"))
    ft = join_small(per_key, _entry_side(manifest, "ft"), "source_path").select(
        "manifest_id", "merge_key", F.col("rows").alias("f"))
    both = base.join(ft, ["manifest_id", "merge_key"], "full_outer")
    b = F.coalesce(F.col("b"), F.lit(0))
    f = F.coalesce(F.col("f"), F.lit(0))
    agg = both.groupBy("manifest_id").agg(
        F.sum(b).cast("bigint").alias("base_rows"),
        F.sum(f).cast("bigint").alias("ft_rows"),
        F.sum(b * f).cast("bigint").alias("pairs"),
        F.sum(F.when(f > 0, b).otherwise(0)).cast("bigint").alias("base_matched"),
        F.sum(F.when(b > 0, f).otherwise(0)).cast("bigint").alias("ft_matched"),
    )
    return agg.filter((F.col("base_rows") > 0) & (F.col("ft_rows") > 0)).select(
        "manifest_id", "base_rows", "ft_rows", "pairs", "base_matched", "ft_matched",
        (F.col("base_rows") - F.col("base_matched")).alias("base_unmatched"),
        (F.col("ft_rows") - F.col("ft_matched")).alias("ft_unmatched"),
    )
