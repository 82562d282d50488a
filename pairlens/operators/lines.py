"""Line-level operators over the response log.

The log may deliver a line twice (same ``line_id``, received again a few
seconds later) and files have different layouts: a column a file lacks is NULL
in all its rows. These operators collapse copies, resolve the per-file layout
choices and derive the per-line outcome and covariate columns that every
analysis uses.

Shuffles: per-file facts are a map-side-combined aggregate with one row per
file, joined back by broadcast after a size check (no shuffle of the log).
Derived values are computed on the scan side, so collapsing copies (one shuffle
on ``line_id``, groups of one or two rows, never skewed) moves only the narrow
columns a job asks for, never the answer text unless requested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlens.functions import text as T
from pairlens.operators.joins import join_small


def first_copies(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per ``line_id`` carrying ``columns`` of its earliest received copy.

    ``received_at`` may be among ``columns``; it is then the earliest receipt.
    Lines without a receipt time (files read directly) are kept; a copy with a
    receipt time is preferred to one without.
    """
    wanted = [c for c in dict.fromkeys(columns) if c != "line_id"]
    payload = list(dict.fromkeys([*wanted, "received_at"]))
    order = F.struct(F.col("received_at").isNull(), F.col("received_at"))
    picked = responses.groupBy("line_id").agg(F.min_by(F.struct(*payload), order).alias("_first"))
    return picked.select("line_id", *[F.col(f"_first.{c}").alias(c) for c in wanted])


def file_profile(responses: DataFrame) -> DataFrame:
    """Per file, which optional columns it carries (non-NULL in at least one row)."""
    return responses.groupBy("source_path").agg(
        F.max(F.col("prompt_type").isNotNull()).alias("has_prompt_type"),
        F.max(F.col("response_length").isNotNull()).alias("has_response_length"),
        F.max(T.pairing_key().isNotNull()).alias("has_pairing_key"),
    )


def prompt_kind() -> Column:
    """Prompt kind: prompt_type where the file carries that column, else prompt_template."""
    return F.when(F.col("has_prompt_type"), F.col("prompt_type")).otherwise(F.col("prompt_template"))


def response_length_covariate() -> Column:
    """The logged length where the file carries one (NULL stays NULL); else the answer's
    length in code points, where a missing answer counts as the three letters of 'nan'."""
    return F.when(F.col("has_response_length"), F.col("response_length")).otherwise(
        F.coalesce(F.length(F.col("output")).cast("bigint"), F.lit(3).cast("bigint"))
    )


def _derived() -> dict[str, Column]:
    keep_ds = F.col("dataset").isin(*T.REFUSAL_KEPT_DATASETS)
    refusal = T.is_refusal(F.col("output"))
    return {
        "prompt_kind": prompt_kind(),
        "pairing_key": T.pairing_key(),
        "length_covariate": response_length_covariate(),
        "has_pairing_key": F.col("has_pairing_key"),
        "is_refusal": refusal,
        "kept": ~(refusal & ~keep_ds),
        "evaluation_after": F.when(refusal & keep_ds, F.lit("CORRECT")).otherwise(F.col("evaluation")),
        "output_length": F.length(F.col("output")).cast("bigint"),
    }


DERIVED_COLUMNS = ("prompt_kind", "pairing_key", "length_covariate", "has_pairing_key",
                   "is_refusal", "kept", "evaluation_after", "output_length")


def resolved_lines(responses: DataFrame, columns: Sequence[str], derived: Sequence[str] = (), profile: DataFrame | None = None) -> DataFrame:
    """Distinct lines (earliest copy) with raw ``columns`` and ``derived`` columns.

    ``profile`` may pass in what ``file_profile`` says of the files, for example from a
    stored table; without it the log is read once more to find out.

    Derived columns, computed before copies are collapsed:

    * ``prompt_kind``      prompt_type where the file carries it, else prompt_template
    * ``pairing_key``      the raw key column of the row's dataset
    * ``length_covariate`` logged length where the file has one, else answer length
    * ``has_pairing_key``  whether the row's file has its pairing key in any row
    * ``is_refusal``, ``kept``, ``evaluation_after``  the refusal policy
    * ``output_length``    answer length in code points (NULL for no answer)
    """
    exprs = _derived()
    unknown = [d for d in derived if d not in exprs]
    if unknown:
        raise ValueError(f"unknown derived columns: {unknown}")
    raw = [c for c in dict.fromkeys(columns) if c not in ("line_id", "received_at")]
    src = responses
    if any(d in ("prompt_kind", "length_covariate", "has_pairing_key") for d in derived):
        src = join_small(responses, file_profile(responses) if profile is None else profile, "source_path", "left")
    projected = src.select(
        "line_id", "received_at", *raw, *[exprs[d].alias(d) for d in derived]
    )
    keep = [*raw, *derived]
    if "received_at" in columns:
        keep.append("received_at")
    return first_copies(projected, keep)
