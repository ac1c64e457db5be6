"""Readers for the corpus tables: documents, labels, benchmark, pages and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id


def read(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{table_name}.parquet")


def read_trusted_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the doc_id of each document labelled as good quality."""
    return (
        read(spark, corpus_dir, "labels").filter(col("quality") == 1).select("doc_id")
    )


def read_repartitioned_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read documents for expensive per-row work, repartitioning only if cores would be idle."""
    docs = read(spark, corpus_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    non_empty_partitions = docs.select(spark_partition_id()).distinct().count()
    return docs if non_empty_partitions >= num_cores else docs.repartition(num_cores)
