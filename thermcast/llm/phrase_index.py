"""A positional inverted index over a corpus, built and searched using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from thermcast.llm.texts import ascii_lower, deduplicate_texts
from thermcast.llm.workspace import (
    Workspace,
    checkpoint_result,
    step_settings,
    write_table,
)
from thermcast.session import broadcast_if_small

_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_LISTS_PER_PHRASE = 3
_SHARDS_PER_FILE = 4


def split_words(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return regexp_extract_all(ascii_lower(text), lit(_WORD_PATTERN), 0)


class PhraseIndex:
    """An index stored as two Parquet tables: the deduplicated ``texts`` and their ``postings``.

    A posting is (term, text_id, position), where the term is a hash of the word. The index is
    sharded by text and each shard is sorted by term, so building it does not shuffle postings and
    the posting lists of frequent words are spread across all shards.
    """

    def __init__(self, spark: SparkSession, index_dir: str):
        self._spark = spark
        self.texts = spark.read.parquet(f"{index_dir}/texts")
        self.postings = spark.read.parquet(f"{index_dir}/postings")

    @classmethod
    def build(cls, docs: DataFrame, index_dir: str) -> PhraseIndex:
        """Index every word of ``docs`` (doc_id, text) in a new directory."""
        texts = write_table(deduplicate_texts(docs), f"{index_dir}/texts")
        exploded_words = posexplode(regexp_extract_all("text", lit(_WORD_PATTERN), 0))
        postings = texts.select(
            "text_id", exploded_words.alias("position", "word")
        ).select(
            xxhash64(ascii_lower(col("word"))).alias("term"), "text_id", "position"
        )
        # Sorting needs about 30 bytes per stored byte of text, so use smaller input partitions.
        num_shards = _SHARDS_PER_FILE * max(1, len(texts.inputFiles()))
        with step_settings(
            docs.sparkSession, {"spark.sql.files.minPartitionNum": str(num_shards)}
        ):
            write_table(postings.sortWithinPartitions("term"), f"{index_dir}/postings")
        return cls(docs.sparkSession, index_dir)

    def word_counts(self) -> DataFrame:
        """Return (digest, n_words) for each text with at least one word."""
        counts = self.postings.groupBy("text_id").agg(count("*").alias("n_words"))
        return self.texts.join(counts, "text_id").select("digest", "n_words")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return (phrase, digest, positions) for every match of each ``phrase`` (a word array).

        A phrase matches where its words appear in order with at most ``slop`` intervening words
        in total. ``positions`` holds the earliest zero-based word positions for a given start.
        The posting lists of the phrase's three rarest terms are shifted by their offsets and
        intersected, and the few remaining candidates are verified against the text.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        with Workspace(self._spark) as workspace:
            phrases = phrases.select("phrase").filter(size("phrase") > 0).distinct()
            phrases = workspace.table(
                phrases.withColumn("phrase_id", monotonically_increasing_id())
            )
            starts = self._intersect(workspace.table(self._rarest_terms(phrases)), slop)
            return checkpoint_result(
                self._verify(starts.join(phrases, "phrase_id"), slop)
            )

    def _lists_of(self, terms: DataFrame, max_terms: int | None = None) -> DataFrame:
        distinct_terms = broadcast_if_small(terms.select("term").distinct(), max_terms)
        return self.postings.join(distinct_terms, "term", "left_semi")

    def _rarest_terms(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's rarest (frequency, offset, term) entries.

        Phrases containing a word that is absent from the corpus are dropped.
        """
        terms = phrases.select(
            "phrase_id", posexplode("phrase").alias("offset", "word")
        )
        terms = terms.withColumn("term", xxhash64("word"))
        term_counts = terms.join(
            self._lists_of(terms).groupBy("term").count(), "term", "left"
        )
        entry = struct(coalesce("count", lit(0)).alias("frequency"), "offset", "term")
        rarest = F.slice(sort_array(collect_list(entry)), 1, _LISTS_PER_PHRASE)
        query_plans = term_counts.groupBy("phrase_id").agg(rarest.alias("rarest"))
        return query_plans.filter(col("rarest")[0]["frequency"] > 0)

    def _intersect(self, query_plans: DataFrame, slop: int) -> DataFrame:
        """Return the (phrase_id, text_id, start) candidates that match all the rarest terms."""
        n_phrases = query_plans.count()
        shifted_position = explode(sequence(col("position") - slop, col("position")))

        def select_term_at_rank(rank: int) -> DataFrame:
            entry = coalesce(get("rarest", rank), col("rarest")[0]).alias("entry")
            entries = query_plans.select("phrase_id", entry)
            return entries.select("phrase_id", "entry.offset", "entry.term")

        rarest_postings = self.postings.join(
            broadcast_if_small(select_term_at_rank(0), n_phrases), "term"
        )
        starts = rarest_postings.withColumn("position", shifted_position).select(
            "phrase_id", "text_id", (col("position") - col("offset")).alias("start")
        )
        for terms in map(select_term_at_rank, range(1, _LISTS_PER_PHRASE)):
            term_postings = self._lists_of(terms, n_phrases).withColumn(
                "position", shifted_position
            )
            starts = (
                starts.join(broadcast_if_small(terms, n_phrases), "phrase_id")
                .withColumn("position", col("start") + col("offset"))
                .join(term_postings, ["text_id", "position", "term"], "left_semi")
                .select("phrase_id", "text_id", "start")
            )
        return starts.filter(col("start") >= 0)

    def _verify(self, starts: DataFrame, slop: int) -> DataFrame:
        candidates_by_text = starts.groupBy("text_id").agg(
            collect_set(struct("phrase", "start")).alias("candidates")
        )
        # Exploding keeps Catalyst from inlining the split into the loop over the candidates.
        words = explode(array(split_words(col("text")))).alias("words")
        matches = transform(
            "candidates",
            lambda candidate: struct(
                candidate["phrase"].alias("phrase"),
                _match_phrase_positions(
                    col("words"), candidate["phrase"], candidate["start"], slop
                ).alias("positions"),
            ),
        )
        return (
            self.texts.join(candidates_by_text, "text_id")
            .select("digest", "candidates", words)
            .select("digest", inline(matches))
            .filter(size("positions") == size("phrase"))
        )


def _match_phrase_positions(
    words: Column, phrase: Column, start: Column, slop: int
) -> Column:
    """Return the word positions of the longest phrase prefix that matches in order at ``start``."""

    def extend_match(matched: Column, position: Column) -> Column:
        is_anchored = (size(matched) > 0) | (position == start)
        is_next_word = get(words, position) == get(phrase, size(matched))
        return when(
            is_anchored & is_next_word, array_append(matched, position)
        ).otherwise(matched)

    search_range = sequence(start, start + size(phrase) + (slop - 1))
    return aggregate(search_range, array().cast("array<int>"), extend_match)
