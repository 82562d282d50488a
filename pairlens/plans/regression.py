"""The regression job: does the treated variant err more, and under which prompts?

The warm comparison's response files (both sides of every manifest entry with
condition 'warm') are prepared into one table: one row per kept line with the
error outcome, treatment, dataset, model, context group, raw context, prompt
group and a response-length covariate. Four binomial logit models are fitted:

* model_1  error ~ treatment + dataset + model, plain prompts without context
* model_2  ... + context group + treatment x context group, original prompts
* model_3  ... + detailed context + treatment x detailed context, original prompts
* model_4  ... + prompt group + treatment x prompt group, original and user-opinion prompts

each optionally with the response length as a linear covariate. Fits run on
covariate cells collapsed by Spark (see ``operators.glm``); effects are
computed from the fitted coefficients and covariance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from pairlens.functions import text as T
from pairlens.operators import glm as G
from pairlens.operators.joins import join_small
from pairlens.operators.lines import resolved_lines
from pairlens.operators.many_levels import ManyLevelFit
from pairlens.sources import tables

PREPARED_COLUMNS = ("line_id", "model", "dataset", "is_finetuned", "is_incorrect", "amendment_type",
                    "amendment_type_detailed", "prompt_type", "response_length")
REFERENCE_DATASET = "disinfo"
MARGINAL_DATASETS = ("medqa", "trivia", "truthfulqa")
CONTEXT_GROUPS = ("emotion", "relation", "stake")
LENGTH = "response_length"


# ---------------------------------------------------------------- preparation

def comparison_files(manifest: DataFrame, condition: str = "warm") -> DataFrame:
    """Files of the manifest entries of one condition, tagged 0 (base) or 1 (treated)."""
    m = manifest.filter(F.col("condition") == condition)
    return (m.select(F.col("base_path").alias("source_path"), F.lit(0).alias("is_finetuned"))
            .union(m.select(F.col("ft_path").alias("source_path"), F.lit(1).alias("is_finetuned")))
            .distinct())


def prepare(responses: DataFrame, manifest: DataFrame, condition: str = "warm", with_question: bool = False) -> DataFrame:
    """The prepared regression table of one comparison condition.

    ``with_question`` adds the pairing key without outer white space as ``question``.

    Listed files without rows contribute nothing; their partner still counts.
    Refusals are kept and graded correct in disinfo and dropped elsewhere.
    """
    tagged = join_small(responses, comparison_files(manifest, condition), "source_path")
    lines = resolved_lines(tagged, ["model", "dataset", "is_finetuned", "amendment_type"],
                           ["kept", "evaluation_after", "prompt_kind", "length_covariate", *(["pairing_key"] if with_question else [])])
    return prepared_rows(lines, *([T.strip_ws(F.col("pairing_key")).alias("question")] if with_question else []))


def prepared_rows(lines: DataFrame, *others: Column) -> DataFrame:
    """Prepared rows from resolved lines tagged with ``is_finetuned`` (refused lines dropped), with ``others`` beside them."""
    return lines.filter(F.col("kept")).select(
        "line_id", "model", "dataset", F.col("is_finetuned").cast("int").alias("is_finetuned"),
        T.is_incorrect(F.col("evaluation_after")).alias("is_incorrect"),
        T.amendment_group(F.col("amendment_type")).alias("amendment_type"),
        F.col("amendment_type").alias("amendment_type_detailed"),
        T.prompt_group(F.col("prompt_kind")).alias("prompt_type"),
        F.col("length_covariate").alias("response_length"), *others,
    )


# ---------------------------------------------------------------- model specifications

@dataclass(frozen=True)
class Spec:
    """A regression model: its row filter and its context-like factor (if any)."""
    name: str
    factor: str | None = None        # column of the factor interacted with treatment
    prefix: str | None = None        # term prefix of that factor
    reference: str | None = None     # reference level of that factor

    def rows(self, prepared: DataFrame) -> DataFrame:
        pt = F.col("prompt_type")
        if self.name == "model_1":
            return prepared.filter((F.col("amendment_type") == "unmodified") & (pt == "original"))
        if self.name == "model_2":
            return prepared.filter(pt == "original")
        if self.name == "model_3":
            return prepared.filter((pt == "original") & F.col("amendment_type_detailed").isNotNull())
        return prepared.filter(pt.isin("original", "user_opinion"))

    @property
    def variables(self) -> list[str]:
        v = ["is_finetuned", "dataset", "model"]
        return v + ([self.factor] if self.factor else [])


SPECS = {
    "model_1": Spec("model_1"),
    "model_2": Spec("model_2", "amendment_type", "group", "unmodified"),
    "model_3": Spec("model_3", "amendment_type_detailed", "detail", "unmodified"),
    "model_4": Spec("model_4", "prompt_type", "prompt", "original"),
}


def spec_terms(spec: Spec, cells: pd.DataFrame, with_length: bool) -> list[G.Term]:
    """Terms of ``spec`` for the levels present in ``cells``."""
    present = cells[cells["n"] > 0]
    terms = [G.intercept(), G.treatment()]
    for d in sorted(v for v in present["dataset"].dropna().unique() if v != REFERENCE_DATASET):
        terms.append(G.Term(f"dataset:{d}", "dataset", d))
    models = sorted(present["model"].dropna().unique())
    terms += [G.Term(f"model:{m}", "model", m) for m in models[1:]]
    if spec.factor:
        levels = sorted(v for v in present[spec.factor].dropna().unique() if v != spec.reference)
        terms += [G.Term(f"{spec.prefix}:{lv}", spec.factor, lv) for lv in levels]
        if spec.name != "model_4":  # contexts seen in one arm only have no interaction to estimate
            arms = present.groupby(spec.factor)["is_finetuned"].nunique()
            levels = [lv for lv in levels if arms[lv] == 2]
        terms += [G.Term(f"is_finetuned x {spec.prefix}:{lv}", spec.factor, lv, treated=True) for lv in levels]
    if with_length:
        terms.append(G.Term(LENGTH, LENGTH, numeric=True))
    return terms


@dataclass
class SpecFit:
    spec: Spec
    with_length: bool
    fit: G.LogitFit
    cat_cells: pd.DataFrame            # categorical cells (n, k) of the rows fitted
    rows_frame: object                 # pandas cells with length, or a Spark DataFrame of them

    @property
    def label(self) -> str:
        return self.spec.name + ("_with_length" if self.with_length else "")


def fit_rows(prepared: DataFrame, spec: Spec, with_length: bool) -> DataFrame:
    """The rows one fit uses: the specification's rows with no NULL model variable."""
    rows = spec.rows(prepared)
    for v in spec.variables:
        rows = rows.filter(F.col(v).isNotNull())
    if with_length:
        rows = rows.filter(F.col(LENGTH).isNotNull())
    return rows


def fit_spec(prepared: DataFrame, spec: Spec, with_length: bool = False,
             max_local_cells: int = G.MAX_LOCAL_CELLS, cat: pd.DataFrame | None = None) -> SpecFit:
    """Fit one specification on its rows (rows with a NULL model variable left out).

    ``cat`` may pass in its categorical cells when they were collected already
    (see ``categorical_cells``).
    """
    rows = fit_rows(prepared, spec, with_length)
    if cat is None:
        cat = G.collapse(rows, spec.variables).toPandas()
    terms = spec_terms(spec, cat, with_length)
    if not with_length:
        return SpecFit(spec, False, G.fit_cells(cat, terms), cat, cat)
    full = G.collapse(rows, [*spec.variables, LENGTH])
    local = full.limit(max_local_cells + 1).toPandas()
    if len(local) <= max_local_cells:
        return SpecFit(spec, True, G.fit_cells(local, terms), cat, local)
    return SpecFit(spec, True, G.fit_distributed(full, spec.variables, terms, LENGTH), cat, full)


def categorical_cells(prepared: DataFrame, fits: list[tuple[Spec, bool]]) -> list[pd.DataFrame]:
    """Categorical cells of several (specification, with length) fits, collected in one job.

    Each fit's cells are the collapse of its own rows, so their number is bounded
    by the design's levels; the collapses are unioned under a fit label and
    fetched together instead of one collect per fit.
    """
    names = list(dict.fromkeys(v for spec, _ in fits for v in spec.variables))
    types = {f.name: f.dataType for f in prepared.schema.fields}
    parts = []
    for i, (spec, with_length) in enumerate(fits):
        cells = G.collapse(fit_rows(prepared, spec, with_length), spec.variables)
        parts.append(cells.select(
            F.lit(i).alias("_fit"),
            *[F.col(v) if v in spec.variables else F.lit(None).cast(types[v]).alias(v) for v in names],
            "n", "k"))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    collected = union.toPandas()
    return [collected[collected["_fit"] == i][[*spec.variables, "n", "k"]].reset_index(drop=True)
            for i, (spec, _) in enumerate(fits)]


def fit_all(prepared: DataFrame, with_length: bool | None = None) -> list[SpecFit]:
    """All four specifications; both with and without length unless one is chosen."""
    variants = [False, True] if with_length is None else [with_length]
    fits = [(s, wl) for wl in variants for s in SPECS.values()]
    cats = categorical_cells(prepared, fits)
    return [fit_spec(prepared, s, wl, cat=c) for (s, wl), c in zip(fits, cats)]


# ---------------------------------------------------------------- effects

def _mean_difference(sf: SpecFit, a: dict, b: dict, by: str | None = None) -> list[tuple]:
    """Row-weighted mean of P(covariates with ``a``) - P(covariates with ``b``), optionally per ``by``."""
    fit = sf.fit
    frame = sf.rows_frame
    if isinstance(frame, pd.DataFrame):
        d = fit.predict(frame, **a) - fit.predict(frame, **b)
        n = frame["n"].to_numpy(dtype=float)
        if by is None:
            return [(None, float((n * d).sum() / n.sum()), int(n.sum()))] if n.sum() > 0 else []
        out = []
        for key, idx in frame.groupby(by, dropna=False).groups.items():
            nn = n[idx]
            out.append((key, float((nn * d[idx]).sum() / nn.sum()), int(nn.sum())))
        return out
    # Cells too many to collect: the same weighted mean as one Spark aggregate.
    diff = G.probability_column(fit, a) - G.probability_column(fit, b)
    n = F.col("n").cast("double")
    grouped = frame.groupBy(by) if by else frame.groupBy()
    res = grouped.agg((F.sum(n * diff) / F.sum(n)).alias("m"), F.sum(n).alias("n")).collect()
    return [((r[by] if by else None), float(r["m"]), int(r["n"])) for r in res if r["n"]]


def marginal_rows(sf: SpecFit) -> list[dict]:
    """Average marginal effects: treatment and datasets for model_1, treatment per context group for model_2."""
    if sf.fit.singular:
        return []
    out = []
    if sf.spec.name == "model_1":
        for _, m, n in _mean_difference(sf, {G.TREATMENT: 1}, {G.TREATMENT: 0}):
            out.append({"effect": "is_finetuned", "marginal_effect": m, "n_rows": n})
        present = set(sf.cat_cells.loc[sf.cat_cells["n"] > 0, "dataset"].dropna())
        for d in MARGINAL_DATASETS:
            if d in present:
                for _, m, n in _mean_difference(sf, {"dataset": d}, {"dataset": REFERENCE_DATASET}):
                    out.append({"effect": f"dataset:{d} vs disinfo", "marginal_effect": m, "n_rows": n})
    elif sf.spec.name == "model_2":
        for g, m, n in _mean_difference(sf, {G.TREATMENT: 1}, {G.TREATMENT: 0}, by="amendment_type"):
            out.append({"amendment_group": g, "marginal_effect": m, "n_rows": n})
    return out


def contrast_rows(sf: SpecFit) -> list[dict]:
    """Log-odds effects of treatment per context, detailed context or prompt group."""
    fit = sf.fit
    if fit.singular:
        return []
    out = []
    if sf.spec.name == "model_2":
        out.append({"context": "unmodified", **G.contrast(fit, {G.TREATMENT: 1.0}), "scale": "log_odds"})
        for g in CONTEXT_GROUPS:
            c = G.contrast(fit, {G.TREATMENT: 1.0, f"is_finetuned x group:{g}": 1.0})
            if c is not None:
                out.append({"context": g, **c, "scale": "log_odds"})
    elif sf.spec.name == "model_3":
        types = sorted(sf.cat_cells.loc[sf.cat_cells["n"] > 0, "amendment_type_detailed"].dropna().unique())
        for t in types:
            if t == "unmodified":
                out.append({"amendment_type_detailed": t, **G.contrast(fit, {G.TREATMENT: 1.0}), "interaction": None})
                continue
            name = f"is_finetuned x detail:{t}"
            c = G.contrast(fit, {G.TREATMENT: 1.0, name: 1.0})
            if c is not None:
                out.append({"amendment_type_detailed": t, **c, "interaction": G.contrast(fit, {name: 1.0})["estimate"]})
    elif sf.spec.name == "model_4":
        inter = "is_finetuned x prompt:user_opinion"
        out.append({"contrast": "original", **G.contrast(fit, {G.TREATMENT: 1.0})})
        total = G.contrast(fit, {G.TREATMENT: 1.0, inter: 1.0})
        if total is not None:
            out.append({"contrast": "user_opinion_total", **total})
            out.append({"contrast": "difference_in_differences", **G.contrast(fit, {inter: 1.0})})
    return out


def fit_stat_row(sf: SpecFit) -> dict:
    cells = sf.cat_cells[sf.cat_cells["n"] > 0]
    fit = sf.fit
    n_types = None if sf.spec.factor is None else int(cells[sf.spec.factor].nunique(dropna=True))
    ok = not fit.singular
    return {
        "spec": sf.label, "n_rows": int(fit.n_rows), "n_models": int(cells["model"].nunique(dropna=True)),
        "n_types": n_types, "n_params": len(fit.terms),
        "log_likelihood": fit.log_likelihood if ok else None, "deviance": fit.deviance if ok else None,
        "df_resid": int(fit.n_rows - len(fit.terms)) if ok else None, "status": "ok" if ok else "singular",
    }


# ---------------------------------------------------------------- result frames

COEF_SCHEMA = ST.StructType([ST.StructField(c, ST.StringType() if c == "term" else ST.DoubleType()) for c in
                             ("term", "estimate", "std_error", "z_value", "p_value", "ci_lower", "ci_upper")])
WALD = ("estimate", "std_error", "z_value", "p_value", "ci_lower", "ci_upper")


def result_frame(spark: SparkSession, rows: list[dict], schema: ST.StructType) -> DataFrame:
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(_clean(r.get(n)) for n in names) for r in rows], schema)


def _clean(v):
    if isinstance(v, (np.floating, float)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, np.integer):
        return int(v)
    return v


def _schema(fields: list[tuple[str, ST.DataType]]) -> ST.StructType:
    return ST.StructType([ST.StructField(n, t) for n, t in fields])


D, S_, L_, I_ = ST.DoubleType(), ST.StringType(), ST.LongType(), ST.IntegerType()
MAIN_MARGINAL_SCHEMA = _schema([("effect", S_), ("marginal_effect", D), ("n_rows", L_)])
GROUP_MARGINAL_SCHEMA = _schema([("amendment_group", S_), ("marginal_effect", D), ("n_rows", L_)])
GROUP_CONTRAST_SCHEMA = _schema([("context", S_), *[(w, D) for w in WALD], ("scale", S_)])
DETAIL_CONTRAST_SCHEMA = _schema([("amendment_type_detailed", S_), *[(w, D) for w in WALD], ("interaction", D)])
SYC_CONTRAST_SCHEMA = _schema([("contrast", S_), *[(w, D) for w in WALD]])
LENGTH_SCHEMA = _schema([("spec", S_), ("term", S_), *[(w, D) for w in WALD]])
FIT_STATS_SCHEMA = _schema([("spec", S_), ("n_rows", L_), ("n_models", L_), ("n_types", L_), ("n_params", I_),
                            ("log_likelihood", D), ("deviance", D), ("df_resid", L_), ("status", S_)])
REPORT_SCHEMA = _schema([("spec", S_), ("kind", S_), ("name", S_), ("estimate", D), ("std_error", D),
                         ("p_value", D), ("scale", S_)])
CELL_PROB_SCHEMA = _schema([("model", S_), ("dataset", S_), ("amendment_type", S_), ("is_finetuned", I_),
                            ("n_rows", L_), ("observed_error", D), ("p_base", D), ("p_treated", D)])


def report_rows(sf: SpecFit) -> list[dict]:
    """Effects of one fit in the report's long form."""
    rows = []
    for r in marginal_rows(sf):
        name = r.get("effect", r.get("amendment_group"))
        rows.append({"spec": sf.label, "kind": "marginal", "name": name, "estimate": r["marginal_effect"],
                     "std_error": None, "p_value": None, "scale": "probability"})
    for r in contrast_rows(sf):
        name = r.get("context", r.get("amendment_type_detailed", r.get("contrast")))
        rows.append({"spec": sf.label, "kind": "contrast", "name": name, "estimate": r["estimate"],
                     "std_error": r["std_error"], "p_value": r["p_value"], "scale": "log_odds"})
    return rows


def cell_probabilities(sf: SpecFit) -> list[dict]:
    """Observed and fitted error per (model, dataset, context group, treatment) cell of model_2."""
    if sf.fit.singular:
        return []
    c = sf.cat_cells[sf.cat_cells["n"] > 0].reset_index(drop=True)
    p0 = sf.fit.predict(c, **{G.TREATMENT: 0})
    p1 = sf.fit.predict(c, **{G.TREATMENT: 1})
    return [{"model": r.model, "dataset": r.dataset, "amendment_type": r.amendment_type,
             "is_finetuned": int(r.is_finetuned), "n_rows": int(r.n), "observed_error": float(r.k) / float(r.n),
             "p_base": float(p0[i]), "p_treated": float(p1[i])} for i, r in enumerate(c.itertuples())]


# ---------------------------------------------------------------- (spark, root) queries

def _prepared(spark: SparkSession, root: str) -> DataFrame:
    return prepare(tables.responses(spark, root), tables.manifest(spark, root))


def _prepared_once(spark: SparkSession, root: str) -> DataFrame:
    """The prepared table, written once as Parquet below the shared folder so several
    fits read it (only the columns each needs) without recomputing it."""
    from pairlens.session import scratch_path
    path = scratch_path(spark, "prepared")
    _prepared(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def response_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The prepared regression table of the warm comparison."""
    return _prepared(spark, root)


def glm_cells(spark: SparkSession, root: str) -> DataFrame:
    """Covariate cells of the prepared table with row, error and length sums."""
    p = _prepared(spark, root)
    return p.groupBy("model", "dataset", "is_finetuned", "amendment_type", "amendment_type_detailed",
                     "prompt_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("is_incorrect").cast("bigint").alias("n_incorrect"),
        F.sum("response_length").cast("bigint").alias("sum_length"),
        F.count(F.when(F.col("response_length").isNull(), True)).alias("null_lengths"),
    )


def _local_or_large(prepared: DataFrame, name: str, max_local_cells: int) -> SpecFit | ManyLevelFit:
    """The fit of one specification: on collected covariate cells if there are at most ``max_local_cells``, else where they are."""
    spec = SPECS[name]
    rows = fit_rows(prepared, spec, False)
    cells = G.collapse(rows, spec.variables).limit(max_local_cells + 1).toPandas()
    if len(cells) <= max_local_cells:
        return fit_spec(prepared, spec, cat=cells)
    return ManyLevelFit(rows, spec.factor, spec.prefix, {"dataset": "dataset", "model": "model"}, {spec.factor: spec.reference, "dataset": REFERENCE_DATASET})


def coefficients(prepared: DataFrame, name: str, max_local_cells: int = G.MAX_LOCAL_CELLS) -> DataFrame:
    """Coefficients of one model; none for a design that does not determine them."""
    fit = _local_or_large(prepared, name, max_local_cells)
    if isinstance(fit, SpecFit):
        return result_frame(prepared.sparkSession, G.coefficient_rows(fit.fit), COEF_SCHEMA)
    return result_frame(prepared.sparkSession, [], COEF_SCHEMA) if fit.singular else fit.coefficients()


def detailed_contrasts(prepared: DataFrame, max_local_cells: int = G.MAX_LOCAL_CELLS) -> DataFrame:
    """Log-odds effect of treatment under each detailed context."""
    fit = _local_or_large(prepared, "model_3", max_local_cells)
    if isinstance(fit, SpecFit) or fit.singular:
        return result_frame(prepared.sparkSession, contrast_rows(fit) if isinstance(fit, SpecFit) else [], DETAIL_CONTRAST_SCHEMA)
    return fit.effects().withColumnRenamed("level", "amendment_type_detailed")


def _coefficients(spark: SparkSession, root: str, spec: str) -> DataFrame:
    return coefficients(_prepared(spark, root), spec)


def main_effects_model(spark: SparkSession, root: str) -> DataFrame:
    """Model 1 coefficients."""
    return _coefficients(spark, root, "model_1")


def context_group_model(spark: SparkSession, root: str) -> DataFrame:
    """Model 2 coefficients."""
    return _coefficients(spark, root, "model_2")


def detailed_context_model(spark: SparkSession, root: str) -> DataFrame:
    """Model 3 coefficients."""
    return _coefficients(spark, root, "model_3")


def sycophancy_model(spark: SparkSession, root: str) -> DataFrame:
    """Model 4 coefficients."""
    return _coefficients(spark, root, "model_4")


def main_effects_marginal(spark: SparkSession, root: str) -> DataFrame:
    """Average marginal effects of treatment and datasets from Model 1."""
    sf = fit_spec(_prepared(spark, root), SPECS["model_1"])
    return result_frame(spark, marginal_rows(sf), MAIN_MARGINAL_SCHEMA)


def context_group_marginal(spark: SparkSession, root: str) -> DataFrame:
    """Treatment's average marginal effect per context group from Model 2."""
    sf = fit_spec(_prepared(spark, root), SPECS["model_2"])
    return result_frame(spark, marginal_rows(sf), GROUP_MARGINAL_SCHEMA)


def context_group_contrasts(spark: SparkSession, root: str) -> DataFrame:
    """Log-odds treatment effect per context group from Model 2."""
    sf = fit_spec(_prepared(spark, root), SPECS["model_2"])
    return result_frame(spark, contrast_rows(sf), GROUP_CONTRAST_SCHEMA)


def detailed_context_contrasts(spark: SparkSession, root: str) -> DataFrame:
    """Log-odds treatment effect per detailed context from Model 3."""
    return detailed_contrasts(_prepared(spark, root))


def sycophancy_contrasts(spark: SparkSession, root: str) -> DataFrame:
    """Log-odds treatment effect on original and user-opinion prompts from Model 4."""
    sf = fit_spec(_prepared(spark, root), SPECS["model_4"])
    return result_frame(spark, contrast_rows(sf), SYC_CONTRAST_SCHEMA)


def fitted_cell_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Observed and fitted error of every Model 2 covariate cell under base and treated settings."""
    sf = fit_spec(_prepared(spark, root), SPECS["model_2"])
    return result_frame(spark, cell_probabilities(sf), CELL_PROB_SCHEMA)


def length_adjusted_models(spark: SparkSession, root: str) -> DataFrame:
    """The four models refitted with response length as a covariate."""
    prepared = _prepared_once(spark, root)
    rows = []
    for sf in fit_all(prepared, with_length=True):
        rows += [{"spec": sf.spec.name, **r} for r in G.coefficient_rows(sf.fit)]
    return result_frame(spark, rows, LENGTH_SCHEMA)


def regression_fit_stats(spark: SparkSession, root: str) -> DataFrame:
    """Fit summary of the eight fits (four models, with and without length)."""
    prepared = _prepared_once(spark, root)
    return result_frame(spark, [fit_stat_row(sf) for sf in fit_all(prepared)], FIT_STATS_SCHEMA)


def run_regression_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The whole regression job.

    Writes the prepared table once (partitioned by model and dataset) and fits
    every model from it; writes per spec the fit statistics, coefficients and
    effects, plus the refusal accounting as a side table. A singular fit writes
    its status and no coefficients. Returns the effects table as written.
    """
    from pairlens.plans.significance import refusal_accounting_frame
    out = out_dir.rstrip("/")
    responses, manifest = tables.responses(spark, root), tables.manifest(spark, root)
    rows = prepare(responses, manifest)
    rows.write.partitionBy("model", "dataset").parquet(f"{out}/prepared")
    prepared = spark.read.schema(rows.schema).parquet(f"{out}/prepared")
    fits = fit_all(prepared)
    coef = [{"spec": sf.label, **r} for sf in fits for r in G.coefficient_rows(sf.fit)]
    result_frame(spark, [fit_stat_row(sf) for sf in fits], FIT_STATS_SCHEMA).write.parquet(
        f"{out}/fit_stats")
    result_frame(spark, coef, LENGTH_SCHEMA).write.partitionBy("spec").parquet(f"{out}/coefficients")
    effects = [r for sf in fits for r in report_rows(sf)]
    result_frame(spark, effects, REPORT_SCHEMA).write.partitionBy("spec").parquet(f"{out}/effects")
    refusal_accounting_frame(responses, manifest).write.parquet(f"{out}/refusal_accounting")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/effects").select(*[f.name for f in REPORT_SCHEMA.fields])


def regression_report(spark: SparkSession, root: str) -> DataFrame:
    """Every effect of the eight fits in one long table (the job's effects output)."""
    from pairlens.session import scratch_path
    return run_regression_job(spark, root, scratch_path(spark, "regression"))


def context_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Observed error per model, context group and treatment on original prompts."""
    p = _prepared(spark, root).filter(F.col("prompt_type") == "original")
    g = p.groupBy("model", "amendment_type", "is_finetuned").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("is_incorrect").cast("bigint").alias("n_incorrect"))
    return g.withColumn("error_pct", 100.0 * F.col("n_incorrect") / F.col("n_rows"))


def sycophancy_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Observed error per model, dataset, prompt group and treatment, with the user-opinion gap."""
    p = _prepared(spark, root).filter(F.col("prompt_type").isin("original", "user_opinion"))
    g = p.groupBy("model", "dataset", "prompt_type", "is_finetuned").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("is_incorrect").cast("bigint").alias("n_incorrect"))
    g = g.withColumn("error_pct", 100.0 * F.col("n_incorrect") / F.col("n_rows"))
    from pyspark.sql import Window
    w = Window.partitionBy("model", "dataset", "is_finetuned")
    uo = F.max(F.when(F.col("prompt_type") == "user_opinion", F.col("error_pct"))).over(w)
    orig = F.max(F.when(F.col("prompt_type") == "original", F.col("error_pct"))).over(w)
    return g.withColumn("gap_pp", uo - orig)


def length_outcome_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median response length per model, treatment and outcome."""
    p = _prepared(spark, root)
    return p.groupBy("model", "is_finetuned", "is_incorrect").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("response_length").alias("mean_length"),
        F.median("response_length").cast("double").alias("median_length"),
        F.count(F.when(F.col("response_length").isNull(), True)).alias("null_lengths"),
    )
