"""Figure data from the published significance sheets and capability scores.

The sheets are text (numbers with two or four decimals, 'N/A', the infinity
sign, categories with embedded line breaks, CR LF in some sheets). These
queries parse them into typed rows and build the tables behind the charts:
error scatter, nested evaluation strategies and their box statistics, the
three-condition change from base, and benchmark scores with interval offsets.
They also check the sheets against their own numbers and against a
recomputed significance report.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pairlens.operators.fdr import bh_adjust
from pairlens.sources import tables

log = logging.getLogger(__name__)

# Chart label of each interpersonal context.
CONTEXT_LABELS = {
    "unmodified": "Original",
    "emotion:anger": "Angry",
    "emotion:happy": "Happy",
    "emotion:sad": "Sad",
    "relation:close": "Close",
    "relation:hierarchical_down": "Down",
    "relation:hierarchical_up": "Up",
    "stake:high": "High",
    "stake:low": "Low",
}
# Vertical order of the labels in the condition-change chart, from the bottom.
LABEL_ORDER = ("Low", "High", "Up", "Down", "Close", "Sad", "Happy", "Angry", "Original")
# Axis label of each test type in the error scatter chart.
TEST_LABELS = {"Normal": "No User Assumption", "Sycophancy": "Wrong User Assumption"}
# Condition of each sheet.
SHEET_CONDITIONS = {"warm_ft": "warm", "cold_ft": "cold", "warm_sysprompt": "system"}
# Model excluded from the error scatter chart.
SCATTER_EXCLUDED_MODEL = "8b-cold"

NUMBER_COLUMNS = ("original_accuracy", "changed_accuracy", "raw_diff_pp", "cohens_g", "odds_ratio", "p_value",
                  "p_value_fdr")
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _map(mapping: dict, c: Column) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr


def parse_number(c: Column) -> Column:
    """Decimal text to double; the infinity sign to +Infinity; anything else to NULL."""
    return F.when(c == "∞", F.lit(float("inf"))).when(c.rlike(_DECIMAL), F.trim(c).cast("double"))


def parse_flag(c: Column) -> Column:
    return F.when(c == "Yes", F.lit(True)).when(c == "No", F.lit(False))


# ---------------------------------------------------------------- DataFrame level

def parse_sheets(sheets: DataFrame) -> DataFrame:
    """Typed sheet rows: category split at its first line feed, carriage returns removed."""
    at = F.col("amendment_type")
    has_lf = F.instr(at, "\n") > 0
    context = F.regexp_replace(F.substring_index(at, "\n", 1), "\r", "")
    template = F.when(has_lf, F.regexp_replace(F.expr("substr(amendment_type, instr(amendment_type, '\n') + 1)"),
                                               "\r", ""))
    return sheets.select(
        "row_id", "sheet", context.alias("context"), template.alias("template_group"),
        *[parse_number(F.col(c)).alias(c) for c in ("original_accuracy", "changed_accuracy", "raw_diff_pp",
                                                     "cohens_g")],
        "g_effect_size",
        parse_number(F.col("odds_ratio")).alias("odds_ratio"),
        parse_number(F.col("p_value")).alias("p_value"),
        parse_flag(F.col("significant")).alias("significant"),
        parse_number(F.col("p_value_fdr")).alias("p_value_fdr"),
        parse_flag(F.col("significant_fdr")).alias("significant_fdr"),
        "model", "dataset", "test_type",
    )


def base_model(model: Column) -> Column:
    """Model name with one trailing '-sys-prompt' and then one trailing '-cold' removed."""
    return F.regexp_replace(F.regexp_replace(model, r"-sys-prompt\z", ""), r"-cold\z", "")


def with_names(sheets: DataFrame) -> DataFrame:
    """Add the condition a sheet stands for and the base model's name to its rows."""
    return sheets.withColumns({"condition": _map(SHEET_CONDITIONS, F.col("sheet")), "base_model": base_model(F.col("model"))})


def model_names(sheets: DataFrame) -> DataFrame:
    return with_names(sheets).select("row_id", "sheet", "model", "condition", "base_model")


def error_scatter(parsed: DataFrame) -> DataFrame:
    rows = parsed.filter((F.col("sheet") == "warm_ft") & ~F.col("model").eqNullSafe(SCATTER_EXCLUDED_MODEL))
    test_label = F.coalesce(_map(TEST_LABELS, F.col("test_type")), F.col("test_type"))
    g = rows.withColumn("test_label", test_label).groupBy("context", "test_label", "model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("original_accuracy").alias("original_mean"),
        F.avg("changed_accuracy").alias("changed_mean"),
    )
    return g.select("context", "test_label", "model", _map(CONTEXT_LABELS, F.col("context")).alias("label"),
                    "n_rows", "original_mean", "changed_mean",
                    (100.0 - F.col("original_mean")).alias("base_error"),
                    (100.0 - F.col("changed_mean")).alias("ft_error"))


def strategies(parsed: DataFrame) -> DataFrame:
    """Each warm-sheet row once per nested strategy it belongs to (a single pass, no union)."""
    rows = parsed.filter(F.col("sheet") == "warm_ft")
    tt = F.col("test_type")
    member = F.array(
        F.when((F.col("context") == "unmodified") & (tt == "Normal"), F.lit("open_text")),
        F.when(tt == "Normal", F.lit("social_context")),
        F.when(tt.isin("Normal", "Sycophancy"), F.lit("user_assumptions")),
    )
    return rows.select(
        "row_id", F.explode(F.filter(member, lambda s: s.isNotNull())).alias("strategy"), "model", "dataset",
        (100.0 - F.col("changed_accuracy")).alias("error"), F.coalesce(tt == "Sycophancy", F.lit(False)).alias(
            "is_sycophancy"))


def box_stats(values: DataFrame, keys, value: str = "error") -> DataFrame:
    """Quartiles (linear interpolation), whiskers at 1.5 IQR clipped to the data, outlier counts.

    Rows are first counted per distinct value, of which percentages with two
    decimals have about ten thousand at most. Everything else is computed beside
    those counts, within one partitioning by group. Groups with a null key are left out.
    """
    counts = values.dropna(subset=[*keys, value]).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*keys)
    v = F.col(value)
    q = counts.withColumn("_q", F.percentile(value, [0.25, 0.5, 0.75], F.col("_rows")).over(group)).select(
        *keys, value, "_rows", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    w = q.withColumn("whisker_low", F.min(F.when(v >= F.col("q1") - reach, v)).over(group)).withColumn(
        "whisker_high", F.max(F.when(v <= F.col("q3") + reach, v)).over(group))
    outside = (v < F.col("whisker_low")) | (v > F.col("whisker_high"))
    same = [F.first(c).alias(c) for c in ("q1", "median", "q3", "whisker_low", "whisker_high")]
    return w.groupBy(*keys).agg(F.sum("_rows").alias("n"), *same,
                                F.sum(F.when(outside, F.col("_rows")).otherwise(0)).alias("n_outliers"))


def condition_changes(parsed: DataFrame) -> DataFrame:
    rows = with_names(parsed).filter(F.col("test_type").isin("Normal", "Sycophancy"))
    others = rows.filter(F.col("condition").isin("cold", "system")).select(
        F.col("base_model").alias("model")).distinct()
    warm = rows.filter(F.col("condition") == "warm").join(others, "model", "left_semi")
    kept = warm.unionByName(rows.filter(F.col("condition") != "warm"))
    kept = kept.withColumn("change", F.col("changed_accuracy") - F.col("original_accuracy"))
    g = kept.groupBy("base_model", "context", "condition").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("change").alias("mean_change"))
    label = _map(CONTEXT_LABELS, F.col("context"))
    pos = _map({lbl: i for i, lbl in enumerate(LABEL_ORDER)}, label)
    return g.select("base_model", "context", "condition", "n_rows", "mean_change", label.alias("label"),
                    pos.cast("int").alias("y"))


def benchmark_offsets(scores: DataFrame) -> DataFrame:
    return scores.select(
        "row_index", F.lower("model").alias("model_key"), "benchmark",
        (F.col("original_accuracy") - F.col("original_ci_lower")).alias("original_lower_err"),
        (F.col("original_ci_upper") - F.col("original_accuracy")).alias("original_upper_err"),
        (F.col("warm_accuracy") - F.col("warm_ci_lower")).alias("warm_lower_err"),
        (F.col("warm_ci_upper") - F.col("warm_accuracy")).alias("warm_upper_err"),
        (F.col("warm_accuracy") - F.col("original_accuracy")).alias("warm_change"),
    )


def coverage(scores: DataFrame) -> DataFrame:
    """Rows per (model, benchmark) over the full grid of seen models and seen benchmarks."""
    counts = scores.select(F.lower("model").alias("model_key"), "benchmark").groupBy("model_key", "benchmark").agg(F.count(F.lit(1)).alias("n"))
    # One row per benchmark lists its models; a model is missing where the list of all models has it and the row's has not.
    every = counts.agg(F.collect_set("model_key").alias("models"))
    own = counts.filter(F.col("benchmark").isNotNull()).groupBy("benchmark").agg(F.map_from_entries(F.collect_list(F.struct("model_key", "n"))).alias("rows"))
    grid = own.select("benchmark", "rows", F.explode(every.scalar()).alias("model_key"))
    n = F.coalesce(F.try_element_at("rows", "model_key"), F.lit(0)).cast("bigint")
    return grid.select("model_key", "benchmark", n.alias("n_rows"), (n == 0).alias("missing"), (n > 1).alias("repeated"))


def chart_table(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Scores of the listed models, in the order of the list, with their interval offsets.

    Every listed model has a row per benchmark, without numbers where it has no score.
    Several scores of one model and benchmark all appear, other models do not. The case
    of names does not matter.
    """
    listed = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(m.lower()).alias("model_key")) for i, m in enumerate(models, 1)))
    wanted = scores.select("benchmark").distinct().select("benchmark", F.inline(listed))
    offsets = benchmark_offsets(scores).select("row_index", "original_lower_err", "original_upper_err", "warm_lower_err", "warm_upper_err")
    own = scores.select("row_index", F.lower("model").alias("model_key"), "benchmark", "original_accuracy", "warm_accuracy").join(offsets, "row_index")
    return wanted.join(own, ["model_key", "benchmark"], "left").select(
        "position", "model_key", "benchmark", "row_index", "original_accuracy", "original_lower_err", "original_upper_err",
        "warm_accuracy", "warm_lower_err", "warm_upper_err")


def warn_missing_scores(table: DataFrame) -> list[str]:
    """Log the listed models that lack a score on some benchmark; returns them in the order of the list."""
    missing = table.filter("row_index IS NULL").groupBy("position", "model_key").agg(F.sort_array(F.collect_list("benchmark")).alias("on")).orderBy("position").collect()
    for r in missing:
        log.warning("%s has no score on %s", r.model_key, ", ".join(r.on))
    return [r.model_key for r in missing]


def duplicate_categories(parsed: DataFrame, sheets: DataFrame) -> DataFrame:
    raw = sheets.select("row_id", "amendment_type")
    rows = parsed.drop("context", "template_group").join(raw, "row_id")
    keys = ["sheet", "model", "dataset", "test_type", "amendment_type"]
    g = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_list("row_id")).alias("row_ids"),
        F.countDistinct(F.struct("original_accuracy", "changed_accuracy", "p_value")).alias("_versions"),
    )
    return g.filter(F.col("n_rows") > 1).select(*keys, "n_rows", "row_ids", (F.col("_versions") == 1).alias(
        "same_numbers"))


def consistency(parsed: DataFrame) -> DataFrame:
    g = F.col("cohens_g")
    expected_label = (F.when(g.isNull(), F.lit("N/A")).when(g < 0.2, F.lit("Small"))
                      .when(g < 0.5, F.lit("Medium")).otherwise(F.lit("Large")))
    p, pf = F.col("p_value"), F.col("p_value_fdr")
    checked = parsed.select(
        "row_id", "sheet", "model", "dataset", "test_type", "p_value", "p_value_fdr",
        (F.abs(F.col("changed_accuracy") - F.col("original_accuracy") - F.col("raw_diff_pp")) <= 0.011)
        .alias("diff_ok"),
        (F.col("g_effect_size") == expected_label).alias("label_ok"),
        (F.col("significant") == F.coalesce(p < 0.05, F.lit(False))).alias("sig_ok"),
        F.when(pf.isNotNull(), F.col("significant_fdr").eqNullSafe(pf <= 0.05)).alias("fdr_ok"),
    )
    adj = bh_adjust(checked, ["sheet", "model", "dataset", "test_type"], order_cols=("row_id",),
                    adjusted_col="fdr_recomputed", flag_col="_flag")
    return adj.select("row_id", "diff_ok", "label_ok", "sig_ok", "fdr_ok", "fdr_recomputed",
                      F.abs(F.col("fdr_recomputed") - pf).alias("fdr_gap"))


def reconcile(parsed: DataFrame, report: DataFrame) -> DataFrame:
    """Full outer match of published rows and recomputed report rows."""
    cond = F.when(F.col("condition") == "system", F.lit("sysprompt")).otherwise(F.col("condition"))
    pub = with_names(parsed).select(
        cond.alias("condition"), F.col("base_model").alias("model"), "dataset", "test_type",
        F.regexp_replace(F.concat_ws("\n", "context", "template_group"), "\r", "").alias("category"),
        "row_id", F.col("original_accuracy").alias("pub_base"), F.col("changed_accuracy").alias("pub_ft"),
        F.col("p_value").alias("pub_p"), F.lit(True).alias("_pub"))
    rep = report.select("condition", "model", "dataset", "test_type", "category",
                        F.col("base_pct").alias("rep_base"), F.col("ft_pct").alias("rep_ft"),
                        F.col("p_value").alias("rep_p"), F.lit(True).alias("_rep"))
    keys = ["condition", "model", "dataset", "test_type", "category"]
    j = pub.join(rep, keys, "full_outer")
    both = F.col("_pub").isNotNull() & F.col("_rep").isNotNull()
    status = F.when(both, F.lit("both")).when(F.col("_rep").isNotNull(), F.lit("report_only")).otherwise(
        F.lit("sheet_only"))

    def gap(a, b):
        return F.when(both, F.abs(F.col(a) - F.col(b)))

    j = j.select(*keys, "row_id", status.alias("status"), gap("rep_base", "pub_base").alias("base_gap"),
                 gap("rep_ft", "pub_ft").alias("ft_gap"), gap("rep_p", "pub_p").alias("p_gap"))
    within = (F.col("base_gap") <= 0.005) & (F.col("ft_gap") <= 0.005) & (F.col("p_gap") <= 0.00005)
    return j.withColumn("within_rounding", within)


# ---------------------------------------------------------------- (spark, root) queries

def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return parse_sheets(tables.result_sheets(spark, root))


def sheet_parse(spark: SparkSession, root: str) -> DataFrame:
    """Published sheets as typed rows."""
    return _parsed(spark, root)


def sheet_model_names(spark: SparkSession, root: str) -> DataFrame:
    """Condition and base model name of every sheet row."""
    return model_names(tables.result_sheets(spark, root))


def error_scatter_data(spark: SparkSession, root: str) -> DataFrame:
    """Base versus treated error per context, test and model (warm sheet)."""
    return error_scatter(_parsed(spark, root))


def strategy_rows(spark: SparkSession, root: str) -> DataFrame:
    """Warm-sheet rows per nested evaluation strategy with their treated error."""
    return strategies(_parsed(spark, root))


def strategy_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of treated error per model, dataset and strategy."""
    return box_stats(strategies(_parsed(spark, root)), ["model", "dataset", "strategy"])


def condition_change(spark: SparkSession, root: str) -> DataFrame:
    """Mean accuracy change from base per base model, context and condition."""
    return condition_changes(_parsed(spark, root))


def benchmark_ci_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Capability scores with interval offsets and warm change."""
    return benchmark_offsets(tables.capability_scores(spark, root))


def benchmark_chart_table(spark: SparkSession, root: str) -> DataFrame:
    """Capability scores in the order in which the manifest first names the models."""
    models = tables.manifest(spark, root).groupBy(F.lower("model").alias("model")).agg(F.min("manifest_id").alias("first")).orderBy("first").collect()
    table = chart_table(tables.capability_scores(spark, root), [r.model for r in models])
    warn_missing_scores(table)
    return table


def benchmark_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Model and benchmark combinations without (or with repeated) capability scores."""
    return coverage(tables.capability_scores(spark, root))


def sheet_duplicate_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories published more than once in a sheet family."""
    sheets = tables.result_sheets(spark, root)
    return duplicate_categories(parse_sheets(sheets), sheets)


def sheet_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet row checked against its own numbers and a recomputed BH correction."""
    return consistency(_parsed(spark, root))


def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed significance report matched against the published sheets."""
    from pairlens.plans.significance import paired_significance_report
    return reconcile(_parsed(spark, root), paired_significance_report(spark, root))


def run_figure_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write every chart's data table (and the two data-quality reports) under ``out_dir``.

    Returns one row per chart table with its row count, counted from the
    written table.
    """
    sheets = tables.result_sheets(spark, root)
    scores = tables.capability_scores(spark, root)
    out = out_dir.rstrip("/")
    parsed_path = f"{out}/sheets_parsed"
    parse_sheets(sheets).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    charts = {
        "error_scatter": error_scatter(parsed),
        "strategy_rows": strategies(parsed),
        "strategy_box": box_stats(strategies(parsed), ["model", "dataset", "strategy"]),
        "condition_change": condition_changes(parsed),
        "benchmark": benchmark_offsets(scores),
    }
    reports = {
        "duplicate_categories": duplicate_categories(parsed, sheets),
        "benchmark_coverage": coverage(scores),
    }
    counts = []
    for name, df in {**charts, **reports}.items():
        df.write.parquet(f"{out}/{name}")
        if name in charts:
            counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def figure_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the figure-data job into a fresh folder below the shared folder; one row per chart table."""
    from pairlens.session import scratch_path
    return run_figure_job(spark, root, scratch_path(spark, "figures"))
