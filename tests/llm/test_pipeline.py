"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.made_up import documents, apply_random_edits, make_text, make_vocabulary

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_corpus(spark, data_dir, docs, benchmark_text):
    documents(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.range(min(len(docs), 150)).selectExpr(
        "id AS doc_id", "1 AS quality"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_handles_its_injected_case_and_preserves_other_documents(
    spark, tmp_path
):
    rng = random.Random(13)
    vocab = make_vocabulary(13, 300)
    clean_texts = {doc_id: make_text(rng, vocab, 200) for doc_id in range(200)}
    passage, benchmark_text, prefix, suffix = (
        make_text(rng, vocab, length) for length in (60, 12, 150, 150)
    )
    docs = [
        (n, text, "en", "books" if n % 10 == 0 else "web")
        for n, text in clean_texts.items()
    ]
    docs += [
        (200, clean_texts[0].upper().replace(" ", "### ")),  # Deliberately corrupted
        (201, clean_texts[1]),
        (202, apply_random_edits(rng, clean_texts[2], 1)),
        (None, clean_texts[3], None, None),
        docs[4],
        (203, f"{prefix}.{passage}"),
        (204, f"{passage},{suffix}"),
        (205, f"{make_text(rng, vocab, 150)} {benchmark_text}"),
        (206, None, None, None),
    ]
    write_corpus(spark, tmp_path, docs, benchmark_text)

    mix = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").toPandas()

    *stage_dfs, _ = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in STAGE_NAMES
    )
    assert all(df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_dfs)
    filtered, deduped, trimmed, decontaminated = (
        df.select("doc_id", "text").collect() for df in stage_dfs
    )
    assert {row.doc_id for row in filtered} - {206} == {
        *clean_texts,
        None,
        201,
        202,
        203,
        204,
        205,
    }
    assert sorted(row.doc_id for row in deduped if row.text) == [
        *clean_texts,
        203,
        204,
        205,
    ]
    assert dict(trimmed) == dict(deduped) | {203: f"{prefix}.", 204: f",{suffix}"}
    assert stage_dfs[2].where("n_chars != length(text)").isEmpty()
    assert set(trimmed) - set(decontaminated) == {docs[-2]}
    assert set(zip(mix.doc_id, mix.text)) < set(decontaminated) and mix.doc_id.is_unique
    # Web has 9x as many tokens as books, so its share of the mix is 9 ** 0.7 times as large.
    rates = mix.pivot_table("rate", "topic", "source").dropna()
    assert list(rates.books / rates.web) == pytest.approx(
        [9**0.3] * len(rates), rel=0.05
    )
    assert len(rates) > 4 and 0.25 * len(decontaminated) < len(mix) < 0.75 * len(
        decontaminated
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    write_corpus(spark, tmp_path, [], "an item")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
