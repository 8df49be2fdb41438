"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

DOC_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Names that collide with the operators' output or intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "score",
    "fingerprint",
    "root",
    "count",
    "blob",
    "spans",
    "key",
    "label",
    "shard",
    "ids",
    "block",
    "a.b`c",
)


def generate_text(seed, num_words, vocab_size=2000):
    """Generate text from synthetic words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        make_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def make_word(word_id):
    syllables = ["ka", "lo", "mi", "né", "su", "ta", "vo", "ri", "ße", "pu"]
    return "".join(syllables[int(digit)] for digit in str(word_id))


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "One"),
    (5, "ÉCOLE École   漢字 😀 a\x00b"),
    (6, "the same row twice"),
    (6, "the same row twice"),
    (7, "one id with two texts"),
    (7, "and here is the other of them"),
    (None, "a text without an id"),
    (-(2**63), "the smallest id there is"),
    (8, generate_text("long", 250_000)),
    (9, "x" * 50_000),
]


def documents(spark, rows, clashing=False, partitions=3):
    """Build a DataFrame from (doc_id, text) rows, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    table = pa.table(list(zip(*rows)) or [[], []], schema=DOC_SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def sorted_rows(rows):
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
