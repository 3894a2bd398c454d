"""Test tokenization, the Stream VByte codec, and lossless token file round trips."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import token_ids, tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tidelex.llm import queries, stream_vbyte
from tidelex.llm.token_files import read_token_files, write_token_files
from tidelex.llm.tokenizing import select_encoder, tokenize


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_optimized_encoders_match_reference_tokenizer(vocabulary):
    reference_tokenizer = tokenizer(vocabulary)
    encode = select_encoder(reference_tokenizer)
    fragments = st.sampled_from(
        [*"aZÉßµªÿİΣ'.,!&s1 \n\v\x1c\xa0́😀", "<|endoftext|>", "'ll"]
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(st.lists(fragments).map("".join) | st.text(), min_size=1, max_size=4)
    )
    def assert_token_ids_match(texts):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encode(pa.array(texts)).to_pylist()
        ]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_token_ids_match()


def test_stream_vbyte_matches_published_layout():
    numbers = np.array([1, 256, 65_536, 2**24, 255])
    control, data, sizes = stream_vbyte.encode(numbers, np.array([5]))
    assert control.tobytes() == bytes([0b11_10_01_00, 0])
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255]
    assert sizes.tolist() == [11]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), min_size=1), min_size=1))
def test_stream_vbyte_round_trips(sequences):
    numbers = np.concatenate(sequences)
    counts = np.array(list(map(len, sequences)))
    control, data, _ = stream_vbyte.encode(numbers, counts)
    assert stream_vbyte.decode(control, data, counts).tolist() == numbers.tolist()


def test_token_files_preserve_all_rows_in_doc_id_order(spark, tmp_path):
    rows = [(None, "last"), (7, "twin"), (7, "twin"), (-(2**62), "first")]
    rows += [(1000 - 13 * n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(2**40 + n, generate_prose(n, 200)) for n in range(30)]
    output_dir = str(tmp_path / "out")
    docs_df = with_conflicting_columns(documents(spark, rows))
    write_token_files(tokenize(docs_df), output_dir, file_tokens=5000)

    rows.sort(key=lambda row: (row[0] is None, row[0]))
    expected = [token_ids(text) for _, text in rows]
    start_offsets = list(accumulate(map(len, expected[:-1]), initial=0))
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected

    files = sorted(Path(output_dir, "tokens").glob("*.parquet"))
    assert len(files) > 3
    assert (
        pa.concat_tables(map(pq.read_table, files))["start"].to_pylist()
        == start_offsets
    )
    frequencies = Counter(token for ids in expected for token in ids)
    ranked_tokens = sorted(frequencies, key=lambda token: (-frequencies[token], token))
    assert (
        pq.read_table(Path(output_dir, "ranks")).sort_by("rank")["token_id"].to_pylist()
        == ranked_tokens
    )
    with pytest.raises(FileExistsError):
        write_token_files(tokenize(docs_df), output_dir)


def test_token_file_index_matches_sample_data(spark, small_data):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_texts(small_data).items()):
        ids = np.array(token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_index(spark, small_data).collect()) == expected
