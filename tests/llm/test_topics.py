import random
from collections import Counter

from tests.llm.made_up import documents, sorted_tuples, make_text, make_vocabulary
from thermcast.llm.topics import with_topics


def test_recovers_synthetic_topics_regardless_of_partitioning(spark):
    rng = random.Random(2)
    shared_vocab = make_vocabulary(20, 200)
    topic_vocabs = [make_vocabulary(seed, 80) for seed in range(4)]
    rows = [
        (
            n,
            f"{make_text(rng, shared_vocab, 60)}. {make_text(rng, topic_vocabs[n % 4], 90)}",
        )
        for n in range(400)
    ]
    long_doc = (401, make_text(rng, topic_vocabs[1], 200_000))
    uppercase_doc = (402, rows[2][1].upper())
    edge_cases = [(None, None, None), (500, "", None), (501, "?!", "")]
    docs_df = documents(spark, [*rows, long_doc, uppercase_doc, rows[0], *edge_cases])

    actual, repartitioned = (
        with_topics(df, 4).select("doc_id", "topic", "key").collect()
        for df in (docs_df, docs_df.repartition(5))
    )

    assert len(actual) == 406 and sorted_tuples(actual) == sorted_tuples(repartitioned)
    assert {row[1:] for row in actual} == {(topic, "mine") for topic in (1, 2, 3, 4)}
    topic_by_doc = {row.doc_id: row.topic for row in actual}
    top_pair_counts = dict(
        Counter((n % 4, topic_by_doc[n]) for n in range(400)).most_common(4)
    )
    topic_by_label = dict(top_pair_counts.keys())
    assert (
        len(set(topic_by_label.values())) == 4 and sum(top_pair_counts.values()) >= 390
    )
    assert (
        topic_by_doc[401] == topic_by_label[1] and topic_by_doc[402] == topic_by_doc[2]
    )
    assert topic_by_doc[None] == topic_by_doc[500]
