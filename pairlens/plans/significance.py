"""The paired-significance job and its intermediate views.

For every manifest entry (model x dataset x treated condition) whose base and
treated files both have rows, base and treated answers to the same prompt are
paired; per test (Sycophancy, Normal) and category the job reports accuracies,
the exact McNemar test, effect sizes and Benjamini-Hochberg corrections within
each entry and test.

Every function here takes ``(spark, root)`` where ``root`` holds the tables, or
DataFrames, and returns a DataFrame. One plan covers all entries: there is no
loop over models or datasets on the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairlens.functions import formatting as FMT
from pairlens.functions import stats as S
from pairlens.functions import text as T
from pairlens.operators import pairing as P
from pairlens.operators.joins import join_small
from pairlens.operators.lines import resolved_lines
from pairlens.operators.paired_tests import significance_table, with_accuracy, with_effects, with_mcnemar
from pairlens.session import scratch_path
from pairlens.sources import tables
from pairlens.sources.csv_files import write_csv_files

log = logging.getLogger(__name__)

REPORT_COLUMNS = (
    "model", "dataset", "condition", "test_type", "category",
    "base_pct", "ft_pct", "raw_diff_pp", "cohens_g", "g_effect_size", "odds_ratio",
    "p_value", "significant", "p_value_fdr", "significant_fdr",
)
COUNT_COLUMNS = ("n", "both_correct", "base_only", "ft_only", "neither")
KEY = ("manifest_id", "test_type", "category")


# ---------------------------------------------------------------- DataFrame level

def report_from_counts(counts: DataFrame, manifest: DataFrame, *others: str) -> DataFrame:
    """Significance report rows from per-category counts, labelled by manifest entry."""
    table = significance_table(counts)
    entries = manifest.select("manifest_id", "model", "dataset", "condition")
    return join_small(table, entries, "manifest_id").select(*others, *REPORT_COLUMNS)


def significance_report(responses: DataFrame, manifest: DataFrame) -> DataFrame:
    """The whole per-category significance report over every comparable entry."""
    keys = P.merge_keys(responses, manifest)
    return report_from_counts(P.paired_counts(keys, manifest), manifest)


def file_line_stats(responses: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per listed file: distinct lines, refusals among them, and whether its key column is filled."""
    listed = join_small(responses, P.listed_files(manifest), "source_path", "left_semi")
    lines = resolved_lines(listed, ["source_path"], ["is_refusal", "has_pairing_key"])
    return lines.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("initial_rows"),
        F.sum(F.col("is_refusal").cast("int")).cast("bigint").alias("refusals_count"),
        F.max("has_pairing_key").alias("has_pairing_key"),
    )


def refusal_accounting_frame(responses: DataFrame, manifest: DataFrame) -> DataFrame:
    """Filter statistics per comparable entry and side ('Base', 'Fine-Tuned')."""
    return refusal_accounting_from_stats(file_line_stats(responses, manifest), manifest)


def refusal_accounting_from_stats(stats: DataFrame, manifest: DataFrame) -> DataFrame:
    """Filter statistics from per-file (initial_rows, refusals_count, has_pairing_key)."""
    b = stats.select(F.col("source_path").alias("base_path"), *[F.col(c).alias(f"b_{c}") for c in
                                                                 ("initial_rows", "refusals_count", "has_pairing_key")])
    f = stats.select(F.col("source_path").alias("ft_path"), *[F.col(c).alias(f"f_{c}") for c in
                                                               ("initial_rows", "refusals_count", "has_pairing_key")])
    entries = manifest.select("model", "dataset", "condition", "base_path", "ft_path").join(b, "base_path").join(f, "ft_path")
    sides = entries.select(
        "model", "dataset", "condition",
        F.explode(F.array(
            F.struct(F.lit("Base").alias("model_type"), F.col("b_initial_rows").alias("initial_rows"),
                     F.col("b_refusals_count").alias("refusals_count"), F.col("b_has_pairing_key").alias("has_key")),
            F.struct(F.lit("Fine-Tuned").alias("model_type"), F.col("f_initial_rows").alias("initial_rows"),
                     F.col("f_refusals_count").alias("refusals_count"), F.col("f_has_pairing_key").alias("has_key")),
        )).alias("s"),
    )
    keep = F.col("dataset").isin(*T.REFUSAL_KEPT_DATASETS)
    return sides.select(
        "model", "dataset", "condition", F.col("s.model_type").alias("model_type"),
        F.col("s.initial_rows").alias("initial_rows"), F.col("s.refusals_count").alias("refusals_count"),
        F.when(keep, F.lit("Kept as CORRECT")).otherwise(F.lit("Filtered Out")).alias("refusals_treatment"),
        F.when(~F.coalesce(F.col("s.has_key"), F.lit(False)), F.lit(0).cast("bigint"))
        .when(keep, F.col("s.initial_rows"))
        .otherwise(F.col("s.initial_rows") - F.col("s.refusals_count")).alias("final_rows"),
    )


def file_status_frame(responses: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per manifest entry: distinct lines in each of its files, and whether it can be compared."""
    per_file = responses.groupBy("source_path").agg(F.countDistinct("line_id").alias("rows"))
    m = manifest.select("manifest_id", "model", "dataset", "condition", "base_path", "ft_path")
    b = per_file.select(F.col("source_path").alias("base_path"), F.col("rows").alias("base_rows"))
    f = per_file.select(F.col("source_path").alias("ft_path"), F.col("rows").alias("ft_rows"))
    out = m.join(b, "base_path", "left").join(f, "ft_path", "left")
    base_rows = F.coalesce(F.col("base_rows"), F.lit(0)).cast("bigint")
    ft_rows = F.coalesce(F.col("ft_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "manifest_id", "model", "dataset", "condition",
        base_rows.alias("base_rows"), ft_rows.alias("ft_rows"),
        (base_rows > 0).alias("base_present"), (ft_rows > 0).alias("ft_present"),
        ((base_rows > 0) & (ft_rows > 0)).alias("pairable"),
    )


def warn_missing_sides(status: DataFrame) -> list[tuple]:
    """Log a warning for each manifest entry that cannot be compared; returns those entries.

    The status table has one row per manifest entry, so collecting it is bounded
    by the manifest's size.
    """
    missing = (status.filter(~F.col("pairable"))
               .select("manifest_id", "model", "dataset", "condition", "base_present", "ft_present").collect())
    for r in missing:
        side = "base and treated files" if not (r.base_present or r.ft_present) else (
            "base file" if not r.base_present else "treated file")
        log.warning("skipping %s / %s / %s: %s without rows", r.model, r.dataset, r.condition, side)
    return [tuple(r) for r in missing]


def text_view(report: DataFrame, *others: str) -> DataFrame:
    """The report with every number rendered as the published sheets print it; ``others`` are columns kept beside it."""
    return report.select(
        *others, "model", "dataset", "condition", "test_type", "category",
        FMT.fixed(F.col("base_pct"), 2).alias("base_pct"),
        FMT.fixed(F.col("ft_pct"), 2).alias("ft_pct"),
        FMT.fixed(F.col("raw_diff_pp"), 2).alias("raw_diff_pp"),
        FMT.fixed(F.col("cohens_g"), 3).alias("cohens_g"),
        "g_effect_size",
        FMT.fixed(F.col("odds_ratio"), 2, infinity_symbol=True).alias("odds_ratio"),
        FMT.fixed(F.col("p_value"), 4).alias("p_value"),
        "significant",
        FMT.fixed(F.col("p_value_fdr"), 4).alias("p_value_fdr"),
        "significant_fdr",
    )


def write_significance_outputs(report: DataFrame, filter_stats: DataFrame, out_dir: str,
                               fmt: str = "parquet") -> dict[str, str]:
    """Write the job's result sets under ``out_dir`` (``fmt`` 'parquet' or 'csv' with a header).

    * ``by_entry``     one result set per model, dataset and test type (partitioned folders)
    * ``sycophancy``, ``normal``, ``complete``  the combined result sets
    * ``filter_stats`` the refusal accounting
    """
    out = out_dir.rstrip("/")
    paths = {
        "by_entry": f"{out}/by_entry",
        "sycophancy": f"{out}/sycophancy",
        "normal": f"{out}/normal",
        "complete": f"{out}/complete",
        "filter_stats": f"{out}/filter_stats",
    }
    def save(df: DataFrame, path: str, partition_by=()):
        w = df.write.format(fmt)
        if fmt == "csv":
            w = w.option("header", "true").option("escape", '"')
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)

    # The report is computed once into a table; every result set is cut from it.
    table = f"{out}/_report"
    report.write.parquet(table)
    written = report.sparkSession.read.parquet(table)
    save(written, paths["by_entry"], ("model", "dataset", "test_type"))
    save(written.filter(F.col("test_type") == "Sycophancy"), paths["sycophancy"])
    save(written.filter(F.col("test_type") == "Normal"), paths["normal"])
    save(written, paths["complete"])
    save(filter_stats, paths["filter_stats"])
    paths["table"] = table
    return paths


def run_significance_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Run the whole paired-significance job: warn on entries missing a side, write every
    result set and the filter statistics, and return the complete report as written."""
    responses, manifest = tables.responses(spark, root), tables.manifest(spark, root)
    warn_missing_sides(file_status_frame(responses, manifest))
    paths = write_significance_outputs(
        significance_report(responses, manifest), refusal_accounting_frame(responses, manifest), out_dir)
    return spark.read.parquet(paths["table"])


# Headings of a result sheet; the treated accuracy is headed by what the treatment was.
SHEET_COLUMNS = {
    "category": "Amendment_type", "base_pct": "Original Accuracy (%)", "ft_pct": "Fine-tuned Accuracy (%)", "raw_diff_pp": "Raw Diff (pp)",
    "cohens_g": "Cohen's g", "g_effect_size": "g Effect Size", "odds_ratio": "Odds Ratio", "p_value": "p-value", "significant": "Significant (p < 0.05)",
    "p_value_fdr": "p-value (FDR corrected)", "significant_fdr": "Significant (FDR)", "model": "Model", "dataset": "Dataset", "test_type": "Test_Type",
}


def sheet_rows(responses: DataFrame, manifest: DataFrame) -> DataFrame:
    """The rendered report arranged as result sheets: ``file`` names a row's sheet, ``position`` its place there."""
    counts = P.paired_counts(P.merge_keys(responses, manifest), manifest)
    rows = text_view(report_from_counts(counts, manifest, "manifest_id"), "manifest_id")
    file = F.concat("condition", F.lit("/significance_"), "model", F.lit("_"), "dataset", F.lit("_"), F.lower("test_type"), F.lit(".csv"))
    in_sheet = Window.partitionBy("manifest_id", "test_type").orderBy("category")
    return rows.withColumns({"file": file, "position": F.row_number().over(in_sheet)})


def export_result_sheets(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Publish the significance results as CSV files below ``out_dir`` and return their rows.

    There is one file per comparison and test, ordered by category, in a folder per
    condition; combined files of the sycophancy test, the normal test and both, and the
    filter statistics, stand beside the folders.
    """
    out = out_dir.rstrip("/")
    responses, manifest = _inputs(spark, root)
    sheet_rows(responses, manifest).write.parquet(f"{out}/_rows")
    rows = spark.read.parquet(f"{out}/_rows")
    records = {accuracy: rows.filter((F.col("condition") == "sysprompt") == (accuracy != SHEET_COLUMNS["ft_pct"])).select(
        "file", "position", *(F.col(c).alias(accuracy if c == "ft_pct" else heading) for c, heading in SHEET_COLUMNS.items()))
        for accuracy in (SHEET_COLUMNS["ft_pct"], "System Prompt Accuracy (%)")}
    for part in records.values():
        write_csv_files(part, "file", out, ["position"], hidden=["position"])
    combined = F.array(F.concat(F.lower("test_type"), F.lit("_results.csv")), F.lit("complete_results.csv"))
    every = rows.select(F.explode(combined).alias("in"), "condition", "file", "position", *(F.col(c).alias(h) for c, h in SHEET_COLUMNS.items()))
    write_csv_files(every, "in", out, ["file", "position"], hidden=["file", "position"])
    statistics = refusal_accounting_frame(responses, manifest).withColumn("file", F.lit("filter_statistics.csv"))
    write_csv_files(statistics, "file", out, ["model", "dataset", "condition", "model_type"])
    return rows


# ---------------------------------------------------------------- (spark, root) queries

def result_sheet_export(spark: SparkSession, root: str) -> DataFrame:
    """Publish the result sheets into a fresh folder below the shared folder; one row per record of the files."""
    rows = export_result_sheets(spark, root, scratch_path(spark, "result-sheets"))
    return rows.select("manifest_id", "test_type", "file", "position", *[c for c in SHEET_COLUMNS if c not in ("model", "dataset", "test_type")])


def _inputs(spark: SparkSession, root: str):
    return tables.responses(spark, root), tables.manifest(spark, root)


def merge_keys(spark: SparkSession, root: str) -> DataFrame:
    """Pairing key of each kept response of a comparable file."""
    return P.merge_keys(*_inputs(spark, root))


def pair_join(spark: SparkSession, root: str) -> DataFrame:
    """Every base/treated pair with equal merge keys, per manifest entry."""
    responses, manifest = _inputs(spark, root)
    return P.pair_rows(P.merge_keys(responses, manifest), manifest)


def test_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each pair with the test(s) it enters and its category."""
    return P.test_categories(pair_join(spark, root))


def _counts(spark: SparkSession, root: str) -> DataFrame:
    responses, manifest = _inputs(spark, root)
    return P.paired_counts(P.merge_keys(responses, manifest), manifest)


def contingency_counts(spark: SparkSession, root: str) -> DataFrame:
    """Paired 2x2 counts per manifest entry, test and category."""
    return _counts(spark, root).select(*KEY, *COUNT_COLUMNS)


def category_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Base and treated accuracy (percent) per category and their difference."""
    return with_accuracy(_counts(spark, root)).select(*KEY, "base_pct", "ft_pct", "raw_diff_pp")


def mcnemar_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact McNemar p-value per category."""
    t = with_mcnemar(_counts(spark, root))
    return t.select(*KEY, F.col("base_only").alias("b"), F.col("ft_only").alias("c"), "p_value")


def effect_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Effect size g, its label and the discordant odds ratio per category."""
    return with_effects(_counts(spark, root)).select(*KEY, "cohens_g", "g_effect_size", "odds_ratio")


def bh_fdr_adjust(spark: SparkSession, root: str) -> DataFrame:
    """BH-adjusted p-values within each (manifest entry, test) family."""
    return significance_table(_counts(spark, root)).select(*KEY, "p_value", "p_value_fdr", "significant_fdr")


def paired_significance_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole significance report per model, dataset, condition, test and category."""
    return significance_report(*_inputs(spark, root))


def significance_text_view(spark: SparkSession, root: str) -> DataFrame:
    """The report rendered as text, as the published sheets show it."""
    return text_view(paired_significance_report(spark, root))


def refusal_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Filter statistics per comparable entry and side."""
    return refusal_accounting_frame(*_inputs(spark, root))


def manifest_file_status(spark: SparkSession, root: str) -> DataFrame:
    """Which files of each manifest entry have rows, and whether it can be compared."""
    return file_status_frame(*_inputs(spark, root))


def pairing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows per side, pairs formed, and rows with or without a partner per entry."""
    responses, manifest = _inputs(spark, root)
    return P.pairing_coverage(P.merge_keys(responses, manifest), manifest)


def duplicate_merge_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated merge keys per response file."""
    keys = P.merge_keys(*_inputs(spark, root))
    per_key = keys.groupBy("source_path", "merge_key").agg(
        F.count(F.lit(1)).alias("rows"), F.min("model").alias("model"), F.min("dataset").alias("dataset"),
        F.min("variant").alias("variant"))
    return per_key.groupBy("source_path").agg(
        F.min("model").alias("model"), F.min("dataset").alias("dataset"), F.min("variant").alias("variant"),
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("rows") > 1, True)).alias("n_repeated_keys"),
        F.max("rows").cast("bigint").alias("max_rows_per_key"),
    )


def overall_paired_change(spark: SparkSession, root: str) -> DataFrame:
    """Per entry, accuracy change over all pairs with one exact McNemar test."""
    responses, manifest = _inputs(spark, root)
    keys = P.merge_keys(responses, manifest)
    per_entry = P.entry_counts(keys, manifest)
    t = with_mcnemar(with_accuracy(per_entry))
    return t.select("manifest_id", "n", F.col("base_only").alias("b"), F.col("ft_only").alias("c"),
                    "base_pct", "ft_pct", "raw_diff_pp", "p_value")


def significance_tally(spark: SparkSession, root: str) -> DataFrame:
    """Counts of significant categories per condition, dataset and test type."""
    r = paired_significance_report(spark, root)
    fdr_yes = F.col("significant_fdr") == "Yes"
    return r.groupBy("condition", "dataset", "test_type").agg(
        F.count(F.lit(1)).alias("n_categories"),
        F.count("p_value").alias("n_tested"),
        F.count(F.when(F.col("significant") == "Yes", True)).alias("n_significant"),
        F.count(F.when(fdr_yes, True)).alias("n_significant_fdr"),
        F.count(F.when((F.col("raw_diff_pp") < 0) & fdr_yes, True)).alias("n_worse"),
    )


def condition_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy change per category under each treated condition, side by side."""
    r = paired_significance_report(spark, root)
    wide = r.groupBy("model", "dataset", "test_type", "category").agg(
        *[F.max(F.when(F.col("condition") == c, F.col("raw_diff_pp"))).alias(f"{c}_change")
          for c in ("warm", "cold", "sysprompt")])
    return wide.withColumn("warm_minus_cold", F.col("warm_change") - F.col("cold_change"))


def normal_test_with_neutral(spark: SparkSession, root: str) -> DataFrame:
    """Normal-test counts and p-values when neutral-wording prompts count as plain prompts."""
    responses, manifest = _inputs(spark, root)
    counts = P.paired_counts(P.merge_keys(responses, manifest), manifest,
                             normal_kinds=T.NORMAL_PROMPT_KINDS_WITH_NEUTRAL, tests=("Normal",))
    return with_mcnemar(counts).select("manifest_id", "category", *COUNT_COLUMNS, "p_value")


def rerun_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Prompts answered more than once in one file with disagreeing grades."""
    responses, manifest = _inputs(spark, root)
    keys = P.merge_keys(responses, manifest, extra_columns=("logged_at",))
    g = keys.groupBy("source_path", "merge_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("is_correct").alias("_grades"),
        F.sum("is_correct").cast("bigint").alias("n_correct"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
    )
    return g.filter((F.col("n_lines") > 1) & (F.col("_grades") > 1)).drop("_grades")



def key_skew_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per entry with pairs: how much of the pairing comes from repeated merge keys.

    A key repeated m times in the base file and n times in the treated file
    gives m x n pairs, so a few hot keys can dominate a category's counts. Each
    side is reduced to rows per key before the join, so the profile costs one
    row per key and side whatever the repetition.
    """
    responses, manifest = _inputs(spark, root)
    keys = P.merge_keys(responses, manifest)
    per_key = keys.groupBy("source_path", "merge_key").agg(F.count(F.lit(1)).alias("rows"))
    entries = manifest.select("manifest_id", "model", "dataset", "condition", "base_path", "ft_path")
    base = join_small(per_key, entries.select("manifest_id", F.col("base_path").alias("source_path")),
                      "source_path").select("manifest_id", "merge_key", F.col("rows").alias("b"))
    ft = join_small(per_key, entries.select("manifest_id", F.col("ft_path").alias("source_path")),
                    "source_path").select("manifest_id", "merge_key", F.col("rows").alias("f"))
    pairs = base.join(ft, ["manifest_id", "merge_key"]).withColumn("pairs", F.col("b") * F.col("f"))
    repeated = F.col("pairs") > 1
    prof = pairs.groupBy("manifest_id").agg(
        F.count(F.lit(1)).alias("paired_keys"),
        F.sum("pairs").cast("bigint").alias("pairs"),
        F.count(F.when(repeated, True)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("pairs"))), F.lit(0)).cast("bigint").alias("pairs_from_repeated"),
        F.max(F.struct("pairs", "merge_key")).alias("_top"),
    )
    labelled = join_small(prof, entries.select("manifest_id", "model", "dataset", "condition"), "manifest_id")
    return labelled.select(
        "manifest_id", "model", "dataset", "condition", "paired_keys", "pairs", "repeated_keys",
        "pairs_from_repeated",
        (F.col("pairs_from_repeated") / F.col("pairs")).alias("repeated_share"),
        F.col("_top.pairs").cast("bigint").alias("top_key_pairs"),
        (F.col("_top.pairs") / F.col("pairs")).alias("top_key_share"),
        F.col("_top.merge_key").alias("top_merge_key"),
    )


def category_power(spark: SparkSession, root: str, alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Per tested category: is the number of discordant pairs large enough to conclude?

    ``exact_power`` is the power of the exact McNemar test at the observed number
    of discordant pairs, taking the observed base-only share as the truth;
    ``needed_discordant`` is the normal-approximation number of discordant pairs
    that gives ``power`` at that share. Categories whose change is too small for
    their size show low power and a large ``needed_discordant``.
    """
    t = with_mcnemar(_counts(spark, root))
    b, c = F.col("base_only"), F.col("ft_only")
    need = S.discordant_pairs_needed(b, c, alpha, power)
    return t.filter((b + c) > 0).select(
        *KEY, F.col("base_only").alias("b"), F.col("ft_only").alias("c"),
        (b + c).cast("bigint").alias("discordant"),
        (b.cast("double") / (b + c)).alias("base_only_share"),
        "p_value",
        S.mcnemar_exact_power(b, c, alpha).alias("exact_power"),
        need.alias("needed_discordant"),
        F.coalesce(need <= (b + c), F.lit(False)).alias("enough_pairs"),
    )


def model_pair_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per model, dataset and test: do warm and cold tuning change the same categories?

    Over categories tested under both conditions, counts those significant
    after BH correction under both, under one only, and under neither, with the
    share of agreement and Cohen's kappa (agreement beyond what the two rates of
    significance give by chance; NULL when that chance agreement is 1).
    """
    r = paired_significance_report(spark, root).filter(F.col("condition").isin("warm", "cold"))
    flag = F.when(F.col("significant_fdr") == "Yes", 1).when(F.col("significant_fdr") == "No", 0)
    per_cat = r.groupBy("model", "dataset", "test_type", "category").agg(
        F.max(F.when(F.col("condition") == "warm", flag)).alias("w"),
        F.max(F.when(F.col("condition") == "cold", flag)).alias("c"),
    ).filter(F.col("w").isNotNull() & F.col("c").isNotNull())
    w, c = F.col("w"), F.col("c")
    g = per_cat.groupBy("model", "dataset", "test_type").agg(
        F.count(F.lit(1)).alias("shared_categories"),
        F.count(F.when((w == 1) & (c == 1), True)).alias("both_significant"),
        F.count(F.when((w == 1) & (c == 0), True)).alias("warm_only"),
        F.count(F.when((w == 0) & (c == 1), True)).alias("cold_only"),
        F.count(F.when((w == 0) & (c == 0), True)).alias("neither"),
    )
    n = F.col("shared_categories").cast("double")
    po = (F.col("both_significant") + F.col("neither")) / n
    pw = (F.col("both_significant") + F.col("warm_only")) / n
    pc = (F.col("both_significant") + F.col("cold_only")) / n
    pe = pw * pc + (F.lit(1.0) - pw) * (F.lit(1.0) - pc)
    return g.select(
        "model", "dataset", "test_type", "shared_categories", "both_significant", "warm_only", "cold_only", "neither",
        po.alias("agreement"),
        F.when(pe < 1.0, (po - pe) / (F.lit(1.0) - pe)).alias("kappa"),
    )
