import random
import re

import pytest

from tests.llm.made_up import documents, sorted_tuples, make_text, make_vocabulary
from thermcast.llm.decontamination import detect_contamination
from thermcast.llm.phrase_index import PhraseIndex

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(docs, items, window):
    for doc_id, text in docs:
        doc_words, hit_positions, matched_ids = words(text), set(), set()
        for item_id, item in ((item_id, words(item)) for item_id, item in items):
            size = min(window, len(item))
            ngrams = [item[i : i + size] for i in range(len(item) - size + 1)]
            for start in (
                i
                for i in range(len(doc_words))
                if size and doc_words[i : i + size] in ngrams
            ):
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
        yield doc_id, len(doc_words), len(hit_positions), sorted(
            matched_ids - {None}
        ), bool(hit_positions)


def test_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    vocabulary = make_vocabulary(1, 12, "abÉé1")
    items = [(n, make_text(rng, vocabulary, rng.randint(3, 12))) for n in range(12)]
    items += [
        (None, "nameless item"),
        (20, None),
        (21, " ?! "),
        (22, "Solo"),
        items[0],
        (1, "x y"),
    ]
    docs = [(n, make_text(rng, vocabulary, rng.randint(1, 90))) for n in range(40)]
    docs += [
        (40, None),
        (41, ""),
        (None, "a NAMELESS_item"),
        (42, "solo, SOLO; éSolo"),
        docs[3],
    ]
    docs += [
        (3, "X-Y"),
        (43, make_text(rng, vocabulary, 20_000)),
        (44, items[2][1].upper()),
    ]

    flagged_df = detect_contamination(
        documents(spark, docs), spark.createDataFrame(items, ITEMS_SCHEMA), window=4
    )

    assert sorted_tuples(flagged_df.select(RESULT_COLUMNS).collect()) == sorted_tuples(
        brute_force_contamination(docs, items, 4)
    )
    assert flagged_df.select("digest", "link").distinct().collect() == [
        ("mine", "mine")
    ]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index"))
    texts = ["a b c d", "a x b c y d", "a a b x x x c d", "d c b a"]
    PhraseIndex.build(documents(spark, list(enumerate(texts))), index_dir)
    return PhraseIndex(spark, index_dir)


@pytest.mark.parametrize(
    "slop, expected",
    [(0, [[0, 1, 2, 3]]), (3, [[0, 1, 2, 3], [0, 2, 3, 5], [1, 2, 6, 7]])],
)
def test_persisted_index_matches_phrases_within_slop(spark, index, slop, expected):
    phrases = spark.createDataFrame(
        [(list("abcd"),), (["absent"],)], "phrase array<string>"
    )
    assert (
        sorted(row.positions for row in index.search(phrases, slop).collect())
        == expected
    )


def test_empty_benchmark_flags_no_documents(spark, index):
    docs = documents(spark, [(0, "a b c d")])
    items = spark.createDataFrame([], ITEMS_SCHEMA)
    assert detect_contamination(docs, items, index=index).select(
        RESULT_COLUMNS
    ).collect() == [(0, 4, 0, [], False)]
