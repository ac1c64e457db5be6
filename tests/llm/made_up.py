"""Generators for small synthetic test corpora."""

import random
import string

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "digest link label keeper key text_id count start cell value language text_hash keep score"
    " spans n_words n_shingles rate copies perplexity address payload host rule vector shard"
).split()


def make_vocabulary(seed, size, alphabet=string.ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(size)]


def make_text(rng, words, length):
    """Generate text by sampling words with Zipf-like frequencies, as in natural language."""
    return " ".join(
        rng.choices(words, [1 / (rank + 2) for rank in range(len(words))], k=length)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "xx", f"x{rng.randrange(10**6)}"]
        )
    return " ".join(words)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS))


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows, plus conflicting columns."""
    full_rows = [
        (*row, "en", "web")[:4] if len(row) == 2 else (*row, "web")[:4] for row in rows
    ]
    df = spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or 0) for row in full_rows], DOCUMENTS_SCHEMA
    )
    return with_conflicting_columns(df.coalesce(3))


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def make_tokenizer_texts():
    """Return prose, random noise, pre-tokenizer edge cases, a duplicate and very long texts."""
    rng = random.Random(11)
    words = make_vocabulary(11, 300)
    noise_chars = "ab Z'sdtl  \t\n\r\x00\x1c\x85\xa0  .,09٣\xb2\xe9́中\U0001f600"
    return [
        None,
        "",
        " ",
        "a ",
        "  two  spaces   and three \n\n end  ",
        "It's they'RE 've we'll 12345 3.14",
        "<|endoftext|> <s>plain</s> <unk> <0x41>",
        "a lower block ▁ of its own",
        "\U00031350's \U0001e4f1's newer letters and digits",
        "said twice",
        "said twice",
        "a" * 20_001,
        " " * 5_000 + "x" + "-=" * 3_000,
        "".join(rng.choices(string.ascii_lowercase, k=3_000)),
        make_text(rng, words, 60_000),
        *(make_text(rng, words, 50) for _ in range(20)),
        *("".join(rng.choices(noise_chars, k=rng.randint(1, 40))) for _ in range(300)),
    ]
