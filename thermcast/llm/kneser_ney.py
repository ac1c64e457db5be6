"""An interpolated, modified Kneser-Ney trigram model with counts sharded across the cluster.

Counts are never pruned and the vocabulary size is unbounded. Only the most frequent words are
broadcast. The remaining (tail) words stay in a table and are joined to the texts that use them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    exp,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from thermcast.llm import trigram_shards as shards
from thermcast.llm.arrays import (
    Batches,
    slice_batches,
    to_list_array,
    lengths_to_offsets,
    ranges,
    find_runs,
)
from thermcast.llm.packs import pack, unpack
from thermcast.llm.texts import text_or_empty
from thermcast.llm.tokens import WORD_AND_PUNCTUATION_CLASSES, tokenize
from thermcast.llm.trigram_shards import (
    LAST,
    MIDDLE,
    NgramCounts,
    NgramOrder,
    TailWords,
    UnigramModel,
    Vocabulary,
)
from thermcast.llm.workspace import (
    Workspace,
    left_join_results,
    checkpoint_result,
    step_settings,
    write_table,
)
from thermcast.session import broadcast_if_small

# Three word IDs in this range fit in a single integer, which is fastest to sort and look up.
BROADCAST_WORDS = 2**21 - shards.FIRST_WORD

_WORDS_SCHEMA = "number long, hash long, count long"
_PACKS_SCHEMA = "shard long, ngrams binary, counts binary"
_COUNTS_SCHEMA = f"{_PACKS_SCHEMA}, tally array<long>"
_REQUESTS_SCHEMA = "shard long, batch long, ngrams binary, predecessors binary, texts array<long>, lengths binary"
_RESPONSES_SCHEMA = "batch long, texts array<long>, lengths binary, surprise binary"
_SUMS_SCHEMA = "text_hash long, surprise long, tokens long"

# Sum log-probabilities as fixed-point integers so results do not depend on summation order.
_UNITS_PER_NAT = 2**20
_REQUESTS_PER_TASK = 8
_LOAD_SAMPLE_FRACTION = 0.02
_NGRAMS_PER_BATCH = 1 << 19

# Responses are routed by batch ID. If a retried task splits its rows into different batches,
# Spark must recompute everything derived from the previous attempt.
_SHUFFLE_CHECKSUM_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def text_hash() -> Column:
    return xxhash64(text_or_empty())


class TrigramModel:
    """A trigram model stored as ``summary``, ``words``, ``bigrams`` and ``trigrams`` tables.

    Tokens are case-sensitive runs of punctuation or of other visible characters. Out-of-vocabulary
    words are modelled as a single class and share its probability equally.
    """

    def __init__(self, spark: SparkSession, model_dir: str):
        self._spark = spark
        self._summary = spark.read.parquet(f"{model_dir}/summary").first()
        self._words = spark.read.parquet(f"{model_dir}/words")
        in_tail = col("number") >= self._summary.first_of_tail
        self._common = self._words.filter(~in_tail)
        self._tail = self._words.filter(in_tail)
        self._tables = [
            spark.read.parquet(f"{model_dir}/{name}")
            for name in ("bigrams", "trigrams")
        ]

    @classmethod
    def train(
        cls,
        corpus: DataFrame,
        model_dir: str,
        min_count: int = 2,
        shard_tokens: int = 1_000_000,
        broadcast_words: int = BROADCAST_WORDS,
    ) -> TrigramModel:
        """Count all n-grams in the ``text`` column of ``corpus`` and write them to a new directory.

        The vocabulary contains every word seen at least ``min_count`` times. ``shard_tokens`` sets
        the workload per task and ``broadcast_words`` caps the broadcast vocabulary; neither affects
        the probabilities. An empty corpus gives every token the same probability.
        """
        spark = corpus.sparkSession
        corpus = corpus.select("text")
        with Workspace(spark) as workspace:
            word_counts = corpus.mapInArrow(_count_words, "hash long, n long").groupBy(
                "hash"
            )
            word_counts = workspace.table(word_counts.agg(F.sum("n").alias("count")))
            common, tail, summary = _split_vocabulary(
                word_counts, corpus.count(), min_count, broadcast_words
            )
            vocab_bc = spark.sparkContext.broadcast(
                (*common, summary["tail_tokens"], shard_tokens)
            )
            first_tail_id = common.shape[1]
            # Build the rows on executors; a local DataFrame needs one driver object per word.
            words = spark.range(first_tail_id).mapInArrow(
                partial(_list_words, vocab_bc), _WORDS_SCHEMA
            )
            if summary["tail_tokens"]:
                # Materialize the generated IDs so that all later steps see the same values.
                word_id = monotonically_increasing_id() + first_tail_id
                tail = workspace.table(tail.withColumn("number", word_id))
                corpus, words = _with_tail_words(
                    corpus, tail, vocab_bc, workspace
                ), words.unionByName(tail)

            by_shard = corpus.mapInArrow(
                partial(_partition_trigrams, vocab_bc), _PACKS_SCHEMA
            ).groupBy("shard")
            trigrams = write_table(
                by_shard.applyInArrow(_make_merge_fn(None), _COUNTS_SCHEMA),
                f"{model_dir}/trigrams",
            )
            by_shard = trigrams.mapInArrow(
                partial(_partition_bigrams, vocab_bc), _PACKS_SCHEMA
            ).groupBy("shard")
            bigrams = write_table(
                by_shard.applyInArrow(_make_merge_fn(vocab_bc), _COUNTS_SCHEMA),
                f"{model_dir}/bigrams",
            )

            continuations = bigrams.mapInArrow(
                partial(_count_continuations, vocab_bc), "number long, n long"
            )
            continuations = continuations.groupBy("number").agg(
                F.sum("n").alias("predecessors")
            )
            words = words.join(continuations, "number", "left")
            write_table(words.fillna({"predecessors": 0}), f"{model_dir}/words")
        summary |= {"shard_tokens": shard_tokens, "first_of_tail": first_tail_id}
        summary = {name: lit(value) for name, value in summary.items()}
        write_table(
            spark.range(1).withColumns(summary).drop("id"), f"{model_dir}/summary"
        )
        vocab_bc.destroy()
        return cls(spark, model_dir)

    def score(self, docs: DataFrame, passes: int = 3) -> DataFrame:
        """Add the per-token ``perplexity`` of each full ``text``, including the end-of-text token.

        Each token is routed to the shard that holds the counts for its context. Shards are
        processed in ``passes`` groups. Each pass rereads the texts, but scratch space is divided by
        the number of passes. Null text is scored as empty, using only the end-of-text probability.
        """
        tail_tokens = self._summary.tail_tokens
        shard_tokens = self._summary.shard_tokens
        vocab_bc, unigrams_bc, n_shards = self._send_common_words()
        passes = min(passes, n_shards)
        lookup_fn = _make_lookup_fn(
            unigrams_bc,
            list(map(_estimate_discounts, self._tables)),
            self._summary.rare_words,
        )
        texts = docs.select(text_hash().alias("text_hash"), "text")
        ngram_counts = (
            self._tables[0]
            .withColumn("n", lit(2))
            .union(self._tables[1].withColumn("n", lit(3)))
        )

        with Workspace(self._spark) as workspace, step_settings(
            self._spark, _SHUFFLE_CHECKSUM_CONF
        ):
            if tail_tokens:
                texts = _with_tail_words(texts, self._tail, vocab_bc, workspace)
            replicas = workspace.table(
                _estimate_replicas(texts, vocab_bc, shard_tokens)
            )
            replicas = broadcast_if_small(replicas, n_shards)
            partial_sums = []
            for pass_index in range(passes):
                requests = texts.mapInArrow(
                    partial(_build_requests, vocab_bc, pass_index, passes),
                    _REQUESTS_SCHEMA,
                )
                pass_counts = ngram_counts.filter(col("shard") % passes == pass_index)
                responses = _salt_and_replicate(
                    requests, pass_counts, replicas
                ).applyInArrow(lookup_fn, _RESPONSES_SCHEMA)
                partial_sums.append(
                    workspace.table(
                        responses.groupBy("batch").applyInArrow(
                            _sum_responses, _SUMS_SCHEMA
                        )
                    )
                )
            cross_entropy = col("surprise") / col("tokens") / _UNITS_PER_NAT
            totals = _aggregate_by_text(reduce(DataFrame.union, partial_sums))
            scores = checkpoint_result(
                totals.select("text_hash", exp(cross_entropy).alias("perplexity"))
            )
        vocab_bc.destroy()
        unigrams_bc.destroy()
        return left_join_results(docs, text_hash(), scores, "text_hash")

    def _send_common_words(self) -> tuple[Broadcast, Broadcast, int]:
        """Return vocabulary and unigram broadcasts and the shard count, without caching them."""
        columns = _collect_matrix(
            self._common.select("number", "hash", "count", "predecessors")
        )
        order = columns[0].argsort()
        for column in columns:
            column[:] = column[order]
        _, hashes, counts, predecessors = columns
        tail_tokens = self._summary.tail_tokens
        shard_tokens = self._summary.shard_tokens
        n_shards = -(-(int(np.maximum(counts, 1).sum()) + tail_tokens) // shard_tokens)
        broadcast = self._spark.sparkContext.broadcast
        vocab_bc = broadcast((hashes, counts, tail_tokens, shard_tokens))
        return vocab_bc, broadcast(self._unigrams(predecessors)), n_shards

    def _unigrams(self, predecessors: np.ndarray) -> UnigramModel:
        capped = least("predecessors", lit(5))
        counts_of_counts = (count_if(capped == count) for count in range(6))
        total, *counts_of_counts = self._words.agg(
            F.sum("predecessors"), *counts_of_counts
        ).first()
        return UnigramModel(predecessors, counts_of_counts, total)


def _collect_matrix(df: DataFrame) -> np.ndarray:
    """Collect a bounded integer DataFrame as a matrix with one row per column, copying it once."""
    table = df.toArrow()
    matrix = np.empty((table.num_columns, table.num_rows), np.int64)
    offset = 0
    for batch in table.to_batches():
        for row, column in zip(matrix, batch.columns):
            row[offset : offset + len(batch)] = column.to_numpy()
        offset += len(batch)
    return matrix


def _split_vocabulary(
    word_counts: DataFrame, n_texts: int, min_count: int, broadcast_words: int
) -> tuple[np.ndarray, DataFrame, dict[str, int]]:
    """Return common-word hashes and counts (most frequent first), tail words and summary stats."""
    histogram = word_counts.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    counts, n_words = (
        c.to_numpy() for c in histogram.sort_by([("count", "descending")]).columns
    )
    is_rare = counts < min_count
    in_tail = ~is_rare & (n_words.cumsum() > broadcast_words)
    summary = {
        "rare_words": int(n_words[is_rare].sum()),
        "tail_tokens": int(counts[in_tail] @ n_words[in_tail]),
    }
    vocab_words = word_counts.filter(col("count") >= min_count)
    is_common = col("count") > int(counts[in_tail].max(initial=0))
    common = _collect_matrix(vocab_words.filter(is_common).select("hash", "count"))
    common = common.take(np.lexsort((common[0], -common[1])), axis=1)
    reserved = [[0] * shards.FIRST_WORD, [counts[is_rare] @ n_words[is_rare], n_texts]]
    return np.hstack((reserved, common)), vocab_words.filter(~is_common), summary


def _with_tail_words(
    texts: DataFrame, tail: DataFrame, vocab_bc: Broadcast, workspace: Workspace
) -> DataFrame:
    """Add a ``tail`` column listing the tail words in each text, or null if there are none."""

    def extract_uncommon_words(batches: Batches) -> Batches:
        vocabulary = Vocabulary(*vocab_bc.value)
        for batch in slice_batches(batches, "text"):
            hashes, rows = vocabulary.uncommon(batch["text"])
            occurrences = pa.table(
                {"text_hash": batch["text_hash"].take(rows), "hash": hashes}
            )
            yield from occurrences.group_by(occurrences.column_names).aggregate(
                []
            ).to_batches()

    keyed_texts = texts.select(text_hash().alias("text_hash"), "text")
    occurrences = keyed_texts.mapInArrow(
        extract_uncommon_words, "text_hash long, hash long"
    ).join(tail, "hash")
    word = struct(*tail.drop("count").columns)
    tail_by_text = workspace.table(
        occurrences.groupBy("text_hash").agg(collect_set(word).alias("tail"))
    )
    # Avoid a broadcast join: these arrays use far more memory than their file size suggests.
    return workspace.table(
        left_join_results(texts, text_hash(), tail_by_text.hint("merge"), "text_hash")
    )


def _list_words(vocab_bc: Broadcast, batches: Batches) -> Batches:
    hashes, counts, *_ = vocab_bc.value
    for batch in batches:
        word_ids = batch["id"].to_numpy()
        yield pa.record_batch(
            {"number": word_ids, "hash": hashes[word_ids], "count": counts[word_ids]}
        )


def _count_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        hashes = (
            tokenize(batch["text"], WORD_AND_PUNCTUATION_CLASSES)
            .hashes()
            .view(np.int64)
        )
        yield pa.record_batch(pc.value_counts(hashes).flatten(), names=["hash", "n"])


def _partition_trigrams(vocab_bc: Broadcast, batches: Batches) -> Batches:
    vocabulary = Vocabulary(*vocab_bc.value)
    for batch in slice_batches(batches, "text"):
        trigrams, shard_ids, _ = vocabulary.trigrams(batch)
        rows, counts = shards.distinct(trigrams)
        yield NgramCounts(trigrams.take(rows, axis=0), counts).packed(shard_ids[rows])


def _iter_shard_tables(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the ID and unpacked n-grams of each stored shard."""
    for batch in batches:
        for row, shard in enumerate(batch["shard"].to_pylist()):
            yield shard, shards.unpack_ngrams(batch["ngrams"].slice(row, 1))


def _partition_bigrams(vocab_bc: Broadcast, batches: Batches) -> Batches:
    """Count each bigram's distinct predecessors and emit to every shard its first word spans."""
    vocabulary = Vocabulary(*vocab_bc.value)
    for _, trigrams in _iter_shard_tables(batches):
        bigrams = shards.drop_first_word(trigrams)
        rows, counts = shards.distinct(bigrams)
        bigrams = bigrams.take(rows, axis=0)
        first_shards, spans = vocabulary.shards_of(bigrams[:, MIDDLE])
        # Emit in chunks, since a word that spans many shards has its bigrams replicated to each.
        for start, size in zip(
            *find_runs(lengths_to_offsets(spans)[:-1] // _NGRAMS_PER_BATCH)
        ):
            chunk = np.arange(start, start + size)
            replicated = chunk.repeat(spans[chunk])
            yield NgramCounts(bigrams[replicated], counts[replicated]).packed(
                ranges(first_shards[chunk], spans[chunk])
            )


def _primary_shard_mask(
    vocabulary: Vocabulary, bigrams: np.ndarray, shard: int
) -> np.ndarray:
    """Return a mask of the bigrams whose first shard is ``shard``, to avoid counting replicas."""
    return vocabulary.shards_of(bigrams[:, MIDDLE])[0] == shard


def _make_merge_fn(bigram_vocab_bc: Broadcast | None):
    def merge(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        table = NgramCounts.merged(batches)
        counts = table.counts
        if bigram_vocab_bc:
            counts = counts[
                _primary_shard_mask(
                    Vocabulary(*bigram_vocab_bc.value), table.ngrams, shard
                )
            ]
        counts_of_counts = pa.array([shards.counts_of_counts(counts)])
        yield table.packed(np.full(len(table.ngrams), shard)).append_column(
            "tally", counts_of_counts
        )

    return merge


def _count_continuations(vocab_bc: Broadcast, batches: Batches) -> Batches:
    vocabulary = Vocabulary(*vocab_bc.value)
    for shard, bigrams in _iter_shard_tables(batches):
        last_words = bigrams[_primary_shard_mask(vocabulary, bigrams, shard), LAST]
        yield pa.record_batch(
            pc.value_counts(last_words).flatten(), names=["number", "n"]
        )


def _estimate_discounts(table: DataFrame) -> np.ndarray:
    return shards.discounts(
        table.agg(*(F.sum(col("tally")[k]) for k in range(4))).first()
    )


def _build_requests(
    vocab_bc: Broadcast, pass_index: int, passes: int, batches: Batches
) -> Batches:
    """Yield one lookup request per batch and shard: trigrams, text hashes and trigrams per text.

    Trigrams that end in a tail word also carry that word's unigram continuation count.
    """
    vocabulary = Vocabulary(*vocab_bc.value)
    for batch_index, batch in enumerate(slice_batches(batches, "text")):
        trigrams, shard_ids, rows = vocabulary.trigrams(batch)
        selected = np.flatnonzero(shard_ids % passes == pass_index)
        selected = selected[shards.argsort_by_shard(shard_ids[selected])]
        text_starts, lengths = find_runs(
            shard_ids[selected] * batch.num_rows + rows[selected]
        )
        shard_starts, n_texts = find_runs(shard_ids[selected[text_starts]])
        requested = trigrams.take(selected, axis=0)
        in_tail = requested[:, LAST] >= vocabulary.first_of_tail
        predecessors = TailWords(batch).predecessors(requested[in_tail, LAST])
        yield pa.record_batch(
            {
                "shard": shard_ids[selected[text_starts[shard_starts]]],
                "batch": np.full(
                    len(shard_starts),
                    (TaskContext.get().partitionId() << 32) + batch_index,
                ),
                "ngrams": shards.pack_ngrams(
                    requested, np.add.reduceat(lengths, shard_starts)
                ),
                "predecessors": pack(
                    predecessors, np.add.reduceat(in_tail, text_starts[shard_starts])
                ),
                "texts": to_list_array(
                    batch["text_hash"].take(rows[selected[text_starts]]), n_texts
                ),
                "lengths": pack(lengths, n_texts),
            }
        )


def _estimate_replicas(
    texts: DataFrame, vocab_bc: Broadcast, shard_tokens: int
) -> DataFrame:
    """Estimate how many tasks each shard needs. Sampling affects only load balancing."""

    def count_shard_lookups(batches: Batches) -> Batches:
        vocabulary = Vocabulary(*vocab_bc.value)
        for batch in slice_batches(batches, "text"):
            shard_ids = vocabulary.trigrams(batch)[1]
            yield pa.record_batch(
                pc.value_counts(shard_ids).flatten(), names=["shard", "n"]
            )

    sampled = texts.sample(_LOAD_SAMPLE_FRACTION, seed=0).mapInArrow(
        count_shard_lookups, "shard long, n long"
    )
    n_tasks = ceil(
        F.sum("n") / (_LOAD_SAMPLE_FRACTION * _REQUESTS_PER_TASK * shard_tokens)
    )
    return sampled.groupBy("shard").agg(n_tasks.alias("replicas"))


def _salt_and_replicate(
    requests: DataFrame, ngram_counts: DataFrame, replicas: DataFrame
):
    """Salt each shard's requests and cogroup them with one replica of its counts per salt."""
    n_replicas = coalesce("replicas", lit(1))
    salted = requests.join(replicas, "shard", "left").withColumn(
        "salt", pmod(xxhash64("batch"), n_replicas)
    )
    replicated = ngram_counts.join(replicas, "shard", "left").withColumn(
        "salt", explode(sequence(lit(0), n_replicas - 1))
    )
    grouped_requests, grouped_counts = (
        df.drop("replicas").groupBy("shard", "salt") for df in (salted, replicated)
    )
    return grouped_requests.cogroup(grouped_counts)


def _make_lookup_fn(
    unigrams_bc: Broadcast, discounts: list[np.ndarray], n_rare_words: int
):
    def score_requests(requests: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        bigrams, trigrams = (
            NgramOrder(
                NgramCounts.merged(
                    ngram_counts.filter(pc.field("n") == n).to_batches()
                ),
                discount,
            )
            for n, discount in zip((2, 3), discounts)
        )
        requests, sums = requests.combine_chunks(), []
        for batch in slice_batches(
            requests.to_batches(), "ngrams", 3 * _NGRAMS_PER_BATCH
        ):
            requested = shards.unpack_ngrams(batch["ngrams"])
            probs = unigrams_bc.value.of(
                requested[:, LAST], unpack(batch["predecessors"])
            )
            # Sort the lookups for CPU cache locality.
            order = shards.encode_sort_keys(requested)[0].argsort()
            requested = requested.take(order, axis=0)
            surprisal = np.empty(len(order), dtype=np.int64)
            probs = bigrams.interpolate(shards.drop_first_word(requested), probs[order])
            probs = trigrams.interpolate(requested, probs)
            probs[requested[:, LAST] == shards.UNKNOWN] /= n_rare_words + 1
            surprisal[order] = np.rint(-np.log(probs) * _UNITS_PER_NAT)
            text_surprisal = np.add.reduceat(
                surprisal, lengths_to_offsets(unpack(batch["lengths"]))[:-1]
            )
            sums.append(pack(text_surprisal, batch["texts"].value_lengths().to_numpy()))
        responses = requests.select(["batch", "texts", "lengths"])
        return responses.append_column("surprise", pa.chunked_array(sums, pa.binary()))

    return score_requests


def _sum_responses(answers: pa.Table) -> pa.Table:
    """Sum surprisal and token counts per text over the shard responses for one batch."""
    columns = {
        "text_hash": pc.list_flatten(answers["texts"]),
        "surprise": unpack(answers["surprise"]),
        "tokens": unpack(answers["lengths"]),
    }
    sums = (
        pa.table(columns)
        .group_by("text_hash")
        .aggregate([("surprise", "sum"), ("tokens", "sum")])
    )
    return sums.rename_columns({"surprise_sum": "surprise", "tokens_sum": "tokens"})


def _aggregate_by_text(answers: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("surprise", "tokens")]
    return answers.groupBy("text_hash").agg(*sums)
