"""Ready-made queries over a folder with ``documents.parquet`` and ``pages.parquet``.

Each applies one operator with its production settings to a whole table. Where the operator's real
output is bulky, the query reports sizes and checksums by which two runs can be compared.
"""

import posixpath
from collections.abc import Sequence
from importlib.resources import files
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tidelex.llm import (
    minhash,
    mixing,
    packing,
    passages,
    quality,
    sharding,
    token_files,
)
from tidelex.llm.frames import text_or_empty
from tidelex.llm.license_signatures import SIGNATURES
from tidelex.llm.licenses import scan_licenses
from tidelex.llm.tokenizing import tokenize
from tidelex.llm.wrappers import extract_articles
from tidelex.support.scratch import create_scratch_path

N_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
BASE_PHRASES = ("mit license", "apache license", "general public license")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``sf_dir``."""
    return spark.read.parquet(posixpath.join(sf_dir, "documents.parquet"))


def get_query_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL for a query. Only queries expressible in SQL have one."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def weigh_in_turn(sources: Sequence[mixing.Source]) -> dict[mixing.Source, int]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts, filter decision and probability of being high quality."""
    return quality.score_quality(read_documents(spark, sf_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return offsets, counts and checksums."""
    output_dir = create_scratch_path(spark, "tokens")
    token_files.write_token_files(tokenize(read_documents(spark, sf_dir)), output_dir)
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 4,096-token sequences."""
    return packing.pack_documents(tokenize(read_documents(spark, sf_dir))).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset"),
    )


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight shards balanced by byte size.

    Adding a shard recomputes every shard boundary, so ``grown_shard`` is always null.
    """
    docs = read_documents(spark, sf_dir).select(
        "doc_id", "text", crc32(text_or_empty()).alias("text_crc32")
    )
    return sharding.assign_shards(docs, N_SHARDS).select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law")),
        *("shard", "slot", lit(None).cast("int").alias("grown_shard")),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count ``taken`` from each document, with round-robin source weights 5, 2, 1."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text", "source")
    n_sampled_words = col("size") * col("n_copies")
    return mixing.plan_mix(docs, weigh_in_turn).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "n_copies",
    )


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = spark.read.parquet(posixpath.join(sf_dir, "pages.parquet"))
    return extract_articles(pages).withColumn("n_chars", length("text").cast("long"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a 0.8 similarity threshold."""
    groups = minhash.near_duplicate_groups(
        read_documents(spark, sf_dir), shingle_words=2
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document.

    The three :data:`BASE_PHRASES` are always counted and labeled, even within a more specific name.
    """
    base_ranks = [
        rank
        for rank, signature in enumerate(SIGNATURES)
        if signature.pattern in BASE_PHRASES
    ]
    base_detections = F.filter(
        "detections", lambda detection: detection["rank"].isin(base_ranks)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start"]).alias("first_word"),
        array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(concat(base_detections["label"], "licenses")).alias("labels"),
        "score",
    )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's duplicate spans (100+ bytes) and hash the remaining text."""
    docs_with_spans = passages.with_repeated_spans(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return docs_with_spans.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(passages.strip_spans(col("text"), col("spans")), 256).alias("kept_sha256"),
    )
