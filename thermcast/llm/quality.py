"""Document quality filtering by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, exp, lit, log, pmod

from thermcast.llm.kneser_ney import TrigramModel, text_hash
from thermcast.llm.workspace import Workspace, left_join_results, checkpoint_result
from thermcast.session import broadcast_if_small

_FOLDS = 5
_STEPS_PER_NAT = 1000


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.995,
    tolerance: float = 1.2,
    min_examples: int = 20,
) -> DataFrame:
    """Add ``perplexity``, ``max_perplexity`` and ``keep`` to ``docs`` (doc_id, text, lang).

    A Kneser-Ney model is trained on 80% of the texts in ``trusted_ids`` (doc_id). The other 20%
    are held out for calibration: each language's threshold is the ``quantile`` of its held-out
    perplexities, multiplied by ``tolerance``. Duplicate texts always fall in the same split.

    A language with fewer than ``min_examples`` held-out texts falls back to the global threshold;
    null is treated as a separate language. With no held-out texts there is no threshold, and all
    documents are kept. Null text is scored as empty, and duplicate rows get identical results.
    Texts are never truncated, and empty input produces empty output.
    """
    trusted_ids = broadcast_if_small(
        checkpoint_result(trusted_ids.select("doc_id").distinct())
    )
    is_held_out = pmod(text_hash(), lit(_FOLDS)) == 0
    with Workspace(docs.sparkSession) as workspace:
        train_docs = docs.join(trusted_ids, "doc_id", "left_semi").filter(~is_held_out)
        scored = TrigramModel.train(train_docs, workspace.path()).score(docs)
        examples = scored.join(trusted_ids, "doc_id", "left_semi").filter(is_held_out)
        examples = workspace.table(
            examples.select(_language_key(), text_hash(), "perplexity").distinct()
        )
        thresholds = _quantiles_by_language(examples, quantile).filter(
            col("examples") >= min_examples
        )
        thresholds = checkpoint_result(thresholds.drop("examples"))
        global_row = _quantiles_by_language(
            examples.withColumn("language", lit("")), quantile
        ).first()

    threshold = (
        coalesce("max_perplexity", lit(global_row and global_row.max_perplexity))
        * tolerance
    )
    return (
        left_join_results(scored, _language_key(), thresholds, "language")
        .withColumn("max_perplexity", threshold)
        .withColumn(
            "keep", coalesce(col("perplexity") <= col("max_perplexity"), lit(True))
        )
    )


def _language_key() -> Column:
    return coalesce("lang", lit("")).alias("language")


def _quantiles_by_language(examples: DataFrame, quantile: float) -> DataFrame:
    """Return each language's example count and perplexity quantile, rounded up by at most 0.1%.

    The quantile is computed from a histogram to avoid shuffling a language's values to one task.
    """
    log_bucket = ceil(log("perplexity") * _STEPS_PER_NAT).alias("step")
    language_window = Window.partitionBy("language")
    return (
        examples.groupBy("language", log_bucket)
        .count()
        .withColumn("so_far", F.sum("count").over(language_window.orderBy("step")))
        .withColumn("examples", F.sum("count").over(language_window))
        .filter(col("so_far") >= quantile * col("examples"))
        .groupBy("language", "examples")
        .agg(exp(F.min("step") / _STEPS_PER_NAT).alias("max_perplexity"))
    )
