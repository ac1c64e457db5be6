"""Corpus mixing to target weights by iterative proportional fitting (raking) on DataFrames."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    regexp_count,
    sequence,
    sha2,
    shiftrightunsigned,
    to_json,
    when,
    xxhash64,
)

from thermcast.llm.texts import text_or_empty
from thermcast.llm.topics import DEFAULT_NUM_TOPICS, with_topics
from thermcast.llm.workspace import Workspace, left_join_results, checkpoint_result
from thermcast.session import broadcast_if_small

log = logging.getLogger(__name__)

# Raking has stalled once the relative change in error between iterations falls below this value.
_STALL_THRESHOLD = 1e-3


@dataclass(frozen=True)
class Tempered:
    """Target shares proportional to token count ** ``power``: 1 is unchanged, 0 is uniform."""

    power: float


Target = Mapping[str | None, float] | Tempered


def _token_count() -> Column:
    return regexp_count(text_or_empty(), lit(r"\S+"))


def compute_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_budget: float | None = None,
    seed: int = 0,
    tolerance: float = 1e-4,
    counted_in: str | None = None,
) -> DataFrame:
    """Add ``n_tokens``, ``rate``, ``miss`` and ``copies`` to ``docs`` (doc_id, text, targets).

    ``targets`` maps each column to the desired share of whitespace-delimited tokens for each of its
    values. Weights need not sum to 1. Unlisted values get zero weight, and the share of a listed
    value with no tokens is redistributed to the others. Null is treated as a regular value.
    ``counted_in`` names a column of precomputed token counts to use, e.g. from a tokenizer.

    ``rate`` is a document's expected number of copies, raked with no iteration limit until every
    marginal is within ``tolerance`` of its target. If conflicting targets stall convergence, a
    warning is logged and the last column's target is met. ``miss`` is the sum of the relative
    errors of the document's marginals in the final iteration. Without a ``token_budget``, the
    mixture is the largest that repeats no document, and rates are probabilities. ``copies`` is
    sampled from a hash of the seed, ID and text, so retries and duplicate rows get the same result.
    Documents whose combination of values has no tokens get rate 0 and a null ``miss``. Texts are
    never truncated, and empty input produces empty output.
    """
    if not targets:
        raise ValueError("name at least one column to balance")
    cell = array(*(col(name).cast("string") for name in targets))
    n_tokens = (coalesce(counted_in, lit(0)) if counted_in else _token_count()).cast(
        "long"
    )
    with Workspace(docs.sparkSession) as workspace:
        cells = docs.groupBy(cell.alias("cell")).agg(F.sum(n_tokens).alias("tokens"))
        cells = workspace.table(cells.filter(col("tokens") > 0))
        cells = _with_targets(cells, list(targets.values()))
        cells = _rake(workspace, cells, len(targets), tolerance)
        share_per_token = col("share") / col("tokens")
        if token_budget is None:
            rate = share_per_token / lit(cells.agg(F.max(share_per_token)).first()[0])
        else:
            rate = share_per_token * token_budget
        rates = checkpoint_result(
            cells.select(
                _cell_key(col("cell")).alias("key"), rate.alias("rate"), "miss"
            )
        )

    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2**53
    base_copies = floor("rate")
    return (
        left_join_results(docs, _cell_key(cell), broadcast_if_small(rates), "key")
        .withColumns({"n_tokens": n_tokens, "rate": coalesce("rate", lit(0.0))})
        .withColumn(
            "copies",
            base_copies + (uniform_draw < col("rate") - base_copies).cast("long"),
        )
    )


def balance_mixture(
    docs: DataFrame, power: float = 0.7, n_topics: int = DEFAULT_NUM_TOPICS
) -> DataFrame:
    """Run ``compute_mixture`` with tempered targets for source, lang and a learned ``topic``."""
    targets = dict.fromkeys(("source", "lang", "topic"), Tempered(power))
    # Count tokens before joining the topics so that the aggregation does not shuffle the text.
    docs_with_counts = docs.withColumn("n_tokens", _token_count())
    return compute_mixture(
        with_topics(docs_with_counts, n_topics), targets, counted_in="n_tokens"
    )


def materialize_sample(mixture: DataFrame) -> DataFrame:
    """Explode each ``compute_mixture`` row into ``copies`` rows, numbered by ``copy``."""
    copy_number = explode(sequence(lit(1), "copies"))
    return mixture.filter(col("copies") > 0).withColumn("copy", copy_number)


def _cell_key(cell: Column) -> Column:
    """Return a fixed-width join key that distinguishes nulls from empty strings."""
    return sha2(to_json(cell), 256)


def _with_marginal(cells: DataFrame, axis: int, measure_col: str) -> DataFrame:
    """Add ``margin``, the sum of ``measure_col`` over cells with the same value on ``axis``."""
    keyed_cells = cells.withColumn("value", F.slice("cell", axis + 1, 1))
    return keyed_cells.join(
        keyed_cells.groupBy("value").agg(F.sum(measure_col).alias("margin")), "value"
    )


def _with_targets(cells: DataFrame, targets: list[Target]) -> DataFrame:
    """Keep cells with positive weight on every axis and add ``target_N``, the axis N target."""

    def get_weight(axis: int, target: Target, tokens_col: str) -> Column:
        if isinstance(target, Tempered):
            return F.pow(tokens_col, lit(target.power))
        if min(target.values(), default=-1) < 0:
            raise ValueError("a target needs weights, and none may be negative")
        value = col("cell")[axis]
        weight_cases = (
            when(value.eqNullSafe(lit(name).cast("string")), float(share))
            for name, share in target.items()
        )
        return coalesce(*weight_cases, lit(0.0))

    for axis, target in enumerate(targets):
        cells = cells.filter(get_weight(axis, target, "tokens") > 0)
    cells_with_targets = cells
    for axis, target in enumerate(targets):
        marginals = _with_marginal(cells, axis, "tokens")
        weighted = marginals.withColumn("weight", get_weight(axis, target, "margin"))
        total_weight = (
            weighted.select("value", "weight")
            .distinct()
            .agg(F.sum("weight"))
            .first()[0]
        )
        shares = weighted.select(
            "cell", (col("weight") / lit(total_weight)).alias(f"target_{axis}")
        )
        cells_with_targets = cells_with_targets.join(shares, "cell")
    return cells_with_targets


def _rake(
    workspace: Workspace, cells: DataFrame, n_axes: int, tolerance: float
) -> DataFrame:
    """Add each cell's ``share`` of the mixture by iteratively scaling to each axis's targets."""
    cells = workspace.table(cells.withColumn("share", col("tokens").cast("double")))
    error = math.inf
    while True:
        cells = cells.withColumn("miss", lit(0.0))
        for axis in range(n_axes):
            factor = col(f"target_{axis}") / col("margin")
            updates = {
                "share": col("share") * factor,
                "miss": col("miss") + F.abs(factor - 1),
            }
            cells = (
                _with_marginal(cells, axis, "share")
                .withColumns(updates)
                .drop("value", "margin")
            )
        cells = workspace.table(cells)
        prev_error, (max_error, error) = (
            error,
            cells.selectExpr("max(miss)", "sum(miss * share)").first(),
        )
        if max_error is None or max_error <= tolerance:
            return cells
        if math.isclose(error, prev_error, rel_tol=_STALL_THRESHOLD):
            log.warning(
                "the targets contradict each other, and are missed by up to %.3g",
                max_error,
            )
            return cells
