"""Test each pipeline stage on a corpus with injected data quality issues."""

from collections import Counter

import corpus_pipeline
from tests.llm.brute_force import token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)
from tidelex.support.scratch import materialize


def test_each_stage_produces_expected_output(spark):
    passage = generate_prose(99, 60)
    clean_rows = [
        (n, generate_prose(n, 200), "large" if n % 10 else "few") for n in range(10, 50)
    ]
    clean_rows += [
        (None, generate_prose(7, 200), None),
        (50, generate_prose(8, 30_000), "large"),
    ]
    low_quality_rows = [
        (100 + n, text)
        for n, text in enumerate(EDGE_CASE_TEXTS[:5] + EDGE_CASE_TEXTS[6:8])
    ]
    low_quality_rows += [(110, generate_prose(5, 80).replace(" ", "### "))]
    duplicate_rows = [
        clean_rows[0],
        (200, clean_rows[1][1]),
        (201, replace_random_words(clean_rows[2][1], 0, 2)),
    ]
    shared_passage_rows = [
        (
            n,
            f"{generate_prose(n, 100)} {passage} {generate_prose(-n - 9, 100)}",
            "large",
        )
        for n in (300, 301)
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, clean_rows + low_quality_rows + duplicate_rows + shared_passage_rows
        )
    )
    columns, outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, ""))
        outputs.append(docs_df.collect())
    filtered, deduplicated, trimmed, mixed, pieces = outputs

    def count_docs(rows: list) -> Counter:
        return Counter(row[:2] for row in rows)

    assert count_docs(filtered) == count_docs(
        clean_rows + duplicate_rows + shared_passage_rows
    )
    assert count_docs(deduplicated) == count_docs(clean_rows + shared_passage_rows)
    assert count_docs(trimmed) == count_docs(
        [
            *clean_rows,
            shared_passage_rows[0],
            (301, generate_prose(301, 100) + generate_prose(-310, 100)),
        ]
    )
    assert {
        count
        for (doc_id, _), count in count_docs(mixed).items()
        if doc_id in (10, 20, 30, 40)
    } == {3}
    packed_token_counts = Counter()
    expected_token_counts = Counter()
    for piece in pieces:
        packed_token_counts[piece.doc_id] += piece.length
    for row in mixed:
        expected_token_counts[row.doc_id] += len(token_ids(row.text))
    assert packed_token_counts == expected_token_counts


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "pieces")])
    assert spark.read.parquet(str(tmp_path / "pieces")).collect() == []
