"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Nulls, duplicate rows and other edge cases are handled as
documented by each stage's operator in ``tidelex.llm``; empty input always produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tidelex.llm.frames import checkpoint_step
from tidelex.llm.minhash import drop_near_duplicates
from tidelex.llm.mixing import mix_sources
from tidelex.llm.packing import pack_documents
from tidelex.llm.passages import remove_repeated_passages
from tidelex.llm.quality import filter_quality
from tidelex.llm.queries import read_documents, weigh_in_turn
from tidelex.llm.tokenizing import tokenize
from tidelex.support.files import Location
from tidelex.support.scratch import dropping_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate group (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of at least 100 bytes and drop documents left empty."""
    return remove_repeated_passages(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match source weights that cycle through 5, 2 and 1."""
    return mix_sources(docs, weigh_in_turn)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4,096-token sequences and return the pieces."""
    return pack_documents(tokenize(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


@dropping_steps()
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with dropping_steps():
            docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the Parquet folder to create")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    Location(spark, args.output).require_absent()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
