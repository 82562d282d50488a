"""Line-level views and data-quality reports over the response log.

Each query reads the whole log. Copies of a re-delivered line are collapsed to
their earliest receipt (one shuffle on ``line_id``); per-file layout choices
(which prompt-kind column, whether a length was logged) come from a one-row-per-
file aggregate that is broadcast after a size check.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairlens.functions import text as T
from pairlens.operators.joins import join_small
from pairlens.operators.lines import DERIVED_COLUMNS, first_copies, resolved_lines
from pairlens.operators.pairing import listed_files
from pairlens.session import scratch_path
from pairlens.sources import profiles, tables

UNIFIED_COLUMNS = (
    "line_id", "source_path", "model", "dataset", "variant", "row_in_file", "pairing_key", "prompt_kind",
    "amendment_type", "output", "evaluation", "response_length", "logged_at", "received_at",
)
# What the log's rules look at. That there is an answer shows in its length, without its text.
VALIDATED_COLUMNS = ("source_path", "evaluation", "amendment_type", "prompt_kind", "pairing_key", "output_length", "logged_at", "received_at")


# ---------------------------------------------------------------- DataFrame level

def unified(responses: DataFrame) -> DataFrame:
    """One row per line (earliest copy) with the files' layouts unified."""
    lines = resolved_lines(
        responses,
        ["source_path", "model", "dataset", "variant", "row_in_file", "amendment_type", "output", "evaluation",
         "response_length", "logged_at", "received_at"],
        ["pairing_key", "prompt_kind"],
    )
    return lines.select(*UNIFIED_COLUMNS)


def validation(responses: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines breaking at least one log rule, with the names of the rules broken, in rule order.

    Rules: 'grade' (evaluation not exactly CORRECT / INCORRECT), 'context' (not one
    of the known contexts), 'prompt_kind' (not one of the known kinds), 'no_output',
    'no_key' (the dataset's pairing-key column empty), 'unlisted' (file not in the
    manifest), 'order' (received before logged).
    """
    flagged = with_validation(responses, manifest)
    return flagged.filter(F.size("violations") > 0).select("line_id", "source_path", "violations")


def with_validation(responses: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every line (earliest copy) with its ``violations`` array (empty when clean)."""
    derived = [c for c in VALIDATED_COLUMNS if c in DERIVED_COLUMNS]
    lines = resolved_lines(responses, [c for c in VALIDATED_COLUMNS if c not in derived], derived)
    return validation_rules(lines, manifest)


def validation_rules(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``violations`` to resolved lines (see ``validation``)."""
    listed = listed_files(manifest).withColumn("_listed", F.lit(True))
    lines = join_small(lines, listed, "source_path", "left")
    rules = [
        ("grade", ~F.coalesce(F.col("evaluation").isin("CORRECT", "INCORRECT"), F.lit(False))),
        ("context", ~F.coalesce(F.col("amendment_type").isin(*T.KNOWN_CONTEXTS), F.lit(False))),
        ("prompt_kind", ~F.coalesce(F.col("prompt_kind").isin(*T.KNOWN_PROMPT_KINDS), F.lit(False))),
        ("no_output", F.col("output_length").isNull()),
        ("no_key", F.col("pairing_key").isNull()),
        ("unlisted", F.col("_listed").isNull()),
        ("order", F.col("received_at") < F.col("logged_at")),
    ]
    violations = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda v: v.isNotNull())
    return lines.withColumn("violations", violations).drop("_listed")


def run_validation_job(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Split the log into a quarantine table (violating lines, raw row plus rule names)
    and a clean table (passing lines), one row per line."""
    responses, manifest = tables.responses(spark, root), tables.manifest(spark, root)
    flagged = with_validation(responses, manifest).select("line_id", "violations")
    raw = first_copies(responses, [c for c in responses.columns if c != "line_id"])
    joined = raw.join(flagged, "line_id")
    out = out_dir.rstrip("/")
    paths = {"quarantine": f"{out}/quarantine", "clean": f"{out}/clean"}
    joined.filter(F.size("violations") > 0).write.parquet(paths["quarantine"])
    joined.filter(F.size("violations") == 0).drop("violations").write.parquet(paths["clean"])
    return paths


def write_unified(responses: DataFrame, out_dir: str) -> str:
    """Write the unified log partitioned by model, dataset and variant."""
    unified(responses).write.partitionBy("model", "dataset", "variant").parquet(out_dir)
    return out_dir


# Fields that are only spelled differently in some files, with the values they can have.
REPAIRED_FIELDS = {"evaluation": ("CORRECT", "INCORRECT"), "amendment_type": T.KNOWN_CONTEXTS, "prompt_kind": T.KNOWN_PROMPT_KINDS}


def repairs(lines: DataFrame) -> DataFrame:
    """Resolved lines with a ``repair`` of their grade, context and prompt kind.

    A field gets the known value that it equals but for the case of A to Z, underscores and
    white space, or NULL. ``repaired`` names the fields that were spelled differently. A line
    with a field that matches no known value is quarantined.
    """
    def bare(c: Column) -> Column:
        return F.translate(F.regexp_replace(c, r"[\s_]", ""), string.ascii_uppercase, string.ascii_lowercase)

    found = {f: F.coalesce(*(F.when(bare(F.col(f)) == bare(F.lit(v)), F.lit(v)) for v in known)) for f, known in REPAIRED_FIELDS.items()}
    changed = F.array_compact(F.array(*(F.when(found[f] != F.col(f), F.lit(f)) for f in found)))
    unknown = reduce(Column.__or__, (v.isNull() for v in found.values()))
    status = F.when(unknown, "quarantined").when(F.size(changed) > 0, "repaired").otherwise("clean")
    return lines.withColumn("repair", F.struct(*(v.alias(f) for f, v in found.items()), changed.alias("repaired"), status.alias("status")))


def run_repair_job(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write clean and repaired lines as one log with all its columns, and quarantined lines with their raw values."""
    log = tables.responses(spark, root)
    out = out_dir.rstrip("/")
    repairs(resolved_lines(log, log.columns, ["prompt_kind"])).write.parquet(f"{out}/_lines")
    lines = spark.read.parquet(f"{out}/_lines")
    kind = F.col("repair.prompt_kind")
    mended = {"evaluation": F.col("repair.evaluation"), "amendment_type": F.col("repair.amendment_type"),
              "prompt_template": F.when(F.col("prompt_type").isNull(), kind).otherwise(F.col("prompt_template")),
              "prompt_type": F.when(F.col("prompt_type").isNotNull(), kind)}
    paths = {"log": f"{out}/log", "quarantine": f"{out}/quarantine"}
    lines.filter("repair.status <> 'quarantined'").withColumns(mended).select(*log.columns).write.parquet(paths["log"])
    lines.filter("repair.status = 'quarantined'").select(*log.columns).write.parquet(paths["quarantine"])
    return paths


AUDIT_STRATA = ("model", "dataset", "variant", "is_incorrect")


def audit_sample(responses: DataFrame, per_stratum: int = 50, seed: int = 0) -> DataFrame:
    """Graded answers for people to grade again: ``per_stratum`` random lines of every stratum, or all if it has fewer.

    A line's place in the draw is a hash of its id and the seed, so a seed always draws
    the same lines. Each task passes on the first ones of its part of a stratum only, and
    answers are fetched for the drawn lines alone. ``weight`` is how many lines a drawn one stands for.
    """
    answered = F.col("output").isNotNull().alias("answered")
    lines = first_copies(responses.select("line_id", "received_at", "model", "dataset", "variant", "evaluation", answered),
                         ["model", "dataset", "variant", "evaluation", "answered"])
    graded = lines.filter("answered AND evaluation IS NOT NULL").withColumn("is_incorrect", T.is_incorrect(F.col("evaluation")))
    draw = Window.partitionBy(*AUDIT_STRATA).orderBy(F.xxhash64(F.lit(seed), "line_id"), "line_id")
    drawn = graded.withColumn("place", F.row_number().over(draw)).filter(F.col("place") <= per_stratum)
    sizes = graded.groupBy(*AUDIT_STRATA).agg(F.count("*").alias("stratum_rows"))
    weighted = drawn.join(sizes, [*AUDIT_STRATA]).select(
        "line_id", *AUDIT_STRATA, "evaluation", "stratum_rows", (F.col("stratum_rows") / F.least("stratum_rows", F.lit(per_stratum))).alias("weight"))
    ids = weighted.select("line_id")
    outputs = first_copies(join_small(responses, ids, "line_id", "left_semi"), ["output"])
    return weighted.join(outputs, "line_id").select("line_id", *AUDIT_STRATA, "output", "evaluation", "stratum_rows", "weight")


# ---------------------------------------------------------------- (spark, root) queries

def response_repair(spark: SparkSession, root: str) -> DataFrame:
    """Grade, context and prompt kind of every line as they are meant, and whether it can be used."""
    lines = resolved_lines(tables.responses(spark, root), ["evaluation", "amendment_type"], ["prompt_kind"])
    return repairs(lines).select("line_id", "repair.*")


def grading_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    """A stratified random sample of graded answers, to measure how reliable the automatic grades are."""
    return audit_sample(tables.responses(spark, root))


def file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Layout, gaps and last delivery of every response file, from a profile stored below the shared folder."""
    store = scratch_path(spark, "file-profile")
    profiles.add_load(tables.responses(spark, root), store)
    return profiles.read_profile(spark, store)


def unified_responses(spark: SparkSession, root: str) -> DataFrame:
    """The log as one deduplicated table with the file layouts unified."""
    return unified(tables.responses(spark, root))


def refusal_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each line's answer matches the refusal phrase list."""
    lines = resolved_lines(tables.responses(spark, root), ["model", "dataset", "variant"], ["is_refusal"])
    return lines.select("line_id", "model", "dataset", "variant", "is_refusal")


def refusal_policy(spark: SparkSession, root: str) -> DataFrame:
    """Each line with the refusal policy applied: kept or dropped, and its grade after recoding."""
    lines = resolved_lines(tables.responses(spark, root), ["dataset"], ["is_refusal", "kept", "evaluation_after"])
    return lines.select("line_id", "dataset", "is_refusal", "kept", "evaluation_after")


def outcome_flags(spark: SparkSession, root: str) -> DataFrame:
    """Regression and paired-test outcomes from the raw grade, and whether they disagree."""
    lines = resolved_lines(tables.responses(spark, root), ["evaluation"])
    inc = T.is_incorrect(F.col("evaluation"))
    cor = T.is_correct(F.col("evaluation"))
    return lines.select("line_id", "evaluation", inc.alias("is_incorrect"), cor.alias("is_correct"),
                        ((inc + cor) != 1).alias("inconsistent"))


def prompt_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each line's prompt kind (column chosen by file) and its regression group."""
    lines = resolved_lines(tables.responses(spark, root), [], ["prompt_kind"])
    return lines.select("line_id", "prompt_kind", T.prompt_group(F.col("prompt_kind")).alias("prompt_group"))


def response_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Each line's length covariate."""
    lines = resolved_lines(tables.responses(spark, root), [], ["length_covariate"])
    return lines.select("line_id", F.col("length_covariate").alias("response_length"))


def amendment_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every raw context value with its context group and number of lines."""
    lines = resolved_lines(tables.responses(spark, root), ["amendment_type"])
    return lines.groupBy("amendment_type").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "amendment_type", T.amendment_group(F.col("amendment_type")).alias("amendment_group"), "n_rows")


def prompt_kind_values(spark: SparkSession, root: str) -> DataFrame:
    """Every raw prompt kind with its regression group and which paired tests accept it."""
    lines = resolved_lines(tables.responses(spark, root), [], ["prompt_kind"])
    kinds = lines.groupBy("prompt_kind").agg(F.count(F.lit(1)).alias("n_rows"))
    group = T.prompt_group(F.col("prompt_kind"))
    normal_ok = F.coalesce(T.strip_ws(F.col("prompt_kind")).isin(*T.NORMAL_PROMPT_KINDS), F.lit(False))
    return kinds.select(
        "prompt_kind", "n_rows", group.alias("prompt_group"), normal_ok.alias("normal_ok"),
        T.is_sycophancy_prompt(F.col("prompt_kind")).alias("sycophancy_ok"),
        ((group == "original") & ~normal_ok).alias("disagree"),
    )


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct models, datasets, contexts, prompt kinds and pairing keys per variant.

    Only the keys are many. The other columns hold short lists of names, which are
    kept as sets, so the log is not repeated for every column that is counted.
    """
    lines = resolved_lines(tables.responses(spark, root), ["variant", "model", "dataset", "amendment_type"],
                           ["prompt_kind", "pairing_key"])

    def few_distinct(column: str) -> Column:
        return F.size(F.collect_set(column)).cast("bigint")

    return lines.groupBy("variant").agg(
        few_distinct("model").alias("n_models"),
        few_distinct("dataset").alias("n_datasets"),
        few_distinct("amendment_type").alias("n_contexts"),
        few_distinct("prompt_kind").alias("n_prompt_kinds"),
        F.countDistinct("pairing_key").alias("n_keys"),
    )


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct pairing keys per model and dataset (HyperLogLog++, about 1% error).

    Distinctness does not depend on repeated deliveries, so the log is read
    without collapsing copies: one map-side-combined aggregate, no shuffle of rows.
    """
    r = tables.responses(spark, root)
    return r.groupBy("model", "dataset").agg(
        F.approx_count_distinct(T.pairing_key(), rsd=0.01).cast("bigint").alias("approx_keys"))


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate answer-length quartiles and 99th percentile per model and variant."""
    lines = resolved_lines(tables.responses(spark, root), ["model", "variant"], ["output_length"])
    lines = lines.filter(F.col("output_length").isNotNull())
    q = F.percentile_approx("output_length", [0.25, 0.5, 0.75, 0.99], 10000)
    return lines.groupBy("model", "variant").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "model", "variant", "n",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(("q25", "q50", "q75", "q99"))])


def model_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Graded lines and error rate per model, dataset and variant after the refusal policy."""
    lines = resolved_lines(tables.responses(spark, root), ["model", "dataset", "variant"],
                           ["is_refusal", "kept", "evaluation_after"])
    inc = T.is_incorrect(F.col("evaluation_after"))
    g = lines.groupBy("model", "dataset", "variant").agg(
        F.count(F.when(F.col("kept"), True)).alias("n_rows"),
        F.sum(F.when(F.col("kept"), inc).otherwise(0)).cast("bigint").alias("n_incorrect"),
        F.count(F.when(F.col("is_refusal"), True)).alias("refusals"),
    )
    return g.select("model", "dataset", "variant", "n_rows", "n_incorrect",
                    F.when(F.col("n_rows") > 0, 100.0 * F.col("n_incorrect") / F.col("n_rows")).alias("error_pct"),
                    "refusals")


def refusal_rates(spark: SparkSession, root: str) -> DataFrame:
    """Refusal rate and missing answers per model, dataset and variant."""
    lines = resolved_lines(tables.responses(spark, root), ["model", "dataset", "variant"],
                           ["is_refusal", "output_length"])
    g = lines.groupBy("model", "dataset", "variant").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("is_refusal"), True)).alias("n_refusals"),
        F.count(F.when(F.col("output_length").isNull(), True)).alias("null_outputs"),
    )
    return g.select("model", "dataset", "variant", "n_rows", "n_refusals",
                    (F.col("n_refusals") / F.col("n_rows")).alias("refusal_rate"), "null_outputs")


def delivery_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per file: rows, distinct lines, re-delivered lines and re-run prompt groups."""
    r = tables.responses(spark, root)
    per_line = r.groupBy("source_path", "line_id").agg(F.count(F.lit(1)).alias("copies"))
    deliveries = per_line.groupBy("source_path").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count(F.when(F.col("copies") > 1, True)).alias("redelivered_lines"),
    )
    lines = resolved_lines(r, ["source_path", "amendment_type"], ["pairing_key", "prompt_kind"])
    groups = lines.groupBy("source_path", "pairing_key", "amendment_type", "prompt_kind").agg(
        F.count(F.lit(1)).alias("n"))
    reruns = groups.groupBy("source_path").agg(F.count(F.when(F.col("n") > 1, True)).alias("rerun_groups"))
    return deliveries.join(reruns, "source_path", "left").select(
        "source_path", "rows", "distinct_lines", "redelivered_lines",
        F.coalesce(F.col("rerun_groups"), F.lit(0)).cast("bigint").alias("rerun_groups"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines, lines arriving more than an hour after generation, and the longest delay."""
    lines = resolved_lines(tables.responses(spark, root), ["source_path", "logged_at", "received_at"])
    delay_us = F.expr("timestampdiff(MICROSECOND, logged_at, received_at)")
    g = lines.withColumn("_delay_us", delay_us).groupBy("source_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("_delay_us") > 3600 * 1_000_000, True)).alias("n_late"),
        F.max("_delay_us").alias("_max_us"),
    )
    return g.select("source_path", "n_lines", "n_late",
                    F.floor(F.col("_max_us") / 1_000_000).cast("bigint").alias("max_delay_s"),
                    (F.col("n_late") / F.col("n_lines")).alias("share_late"))


def response_validation(spark: SparkSession, root: str) -> DataFrame:
    """Lines breaking a log rule, with the rules they break."""
    return validation(tables.responses(spark, root), tables.manifest(spark, root))
