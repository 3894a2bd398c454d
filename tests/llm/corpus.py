"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "id",
        "text_hash",
        "Size",
        "shard",
        "slot",
        "range",
        "key",
        "kept",
        "votes",
        "spans",
    ),
    *(
        "n_words",
        "col",
        "node",
        "group",
        "cell",
        "origin",
        "target",
        "score",
        "ids",
        "a.b",
        "x y",
    ),
)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random words and stop words that pass the quality rules."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and", "to", "in"])
            if i % 3 == 1
            else "".join(
                rng.choices(string.ascii_lowercase + "éü", k=rng.randint(3, 9))
            )
        )
        for i in range(n_words)
    ]
    return " ".join(
        f"{word}." if i % 12 == 11 else word for i, word in enumerate(words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}at{i}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "no break İstanbul ΟΔΟΣ é \x00\x1c\x85 日本語 😀😀 <|endoftext|> it's 3.5",
    "a" * 3000,
    "ha " * 700,
    generate_prose(1, 30_000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    table = pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "text": text,
                "source": source[0] if source else "web",
                "n_chars": None if text is None else len(text),
            }
            for doc_id, text, *source in rows
        ],
        pa.schema(
            {
                "doc_id": pa.int64(),
                **dict.fromkeys(["text", "lang", "source"], pa.string()),
                "n_chars": pa.int64(),
            }
        ),
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
