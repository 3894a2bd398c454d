"""Convert texts to token ids using a ``tokenizers`` vocabulary."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidelex.llm.batches import lengths_to_offsets, split_words, text_slices
from tidelex.llm.frames import text_or_empty

DEFAULT_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
MAX_CACHED_WORDS = 400_000
ID_TYPE = np.dtype("<u4")

# A plain word is a sequence of these letters, optionally followed by this punctuation.
_LETTERS = "".join(letter for letter in map(chr, range(0x100)) if letter.isalpha())
_PUNCTUATION = ".,;:!?#$%&*"
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}
_PROBE_TEXT = (
    f" It's  42\tcafés,\r\n\n{_LETTERS}{_PUNCTUATION} {' '.join(_LETTERS)}\v\fend. "
)


def tokenize(
    docs: DataFrame, vocabulary_path: str | None = None, eos_id: int = END_ID
) -> DataFrame:
    """Return ``doc_id, n_tokens, ids`` for each row, with ``ids`` packed as little-endian uint32.

    ``eos_id`` is the only special token added, and the only token for a null or empty text.
    ``vocabulary_path`` is a tokenizer JSON file and defaults to ``word_bpe_49k.json`` under
    ``TOKENIZER_DIR``. It is serialized with the tasks, so executors need no local copy. Texts are
    never truncated. Null and duplicate document ids pass through, and other columns are dropped.
    """
    path = vocabulary_path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY
    tokenizer_json = Path(path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = select_encoder(Tokenizer.from_str(tokenizer_json))
        for batch in (
            full_batch[batch_slice]
            for full_batch in batches
            for batch_slice in text_slices(full_batch["text"])
        ):
            ids = pc.binary_join_element_wise(
                encode_texts(batch["text"]), _pack_ids([eos_id]), b""
            )
            n_tokens = (
                pc.binary_length(ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids}
            )

    texts = docs.select(docs["doc_id"].cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, "doc_id long, n_tokens long, ids binary")


def flat_bytes(values: pa.Array) -> np.ndarray:
    """Concatenate the values of a binary column into a flat byte array."""
    return np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), np.uint8)


def binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into binary values of ``lengths`` items; inverse of :func:`flat_bytes`."""
    chunks = (
        values[start:end].tobytes()
        for start, end in pairwise(lengths_to_offsets(lengths))
    )
    return pa.array(chunks, pa.binary(), size=len(lengths))


def select_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as packed token ids.

    A tokenizer that discards whitespace encodes words independently, so each distinct word only
    needs to be encoded once. If normalization only lowercases plain words, they can be passed
    directly to the model. A probe text checks which fast paths match the tokenizer's own output.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    apply_model = tokenizer.model.tokenize

    def encode_text(text: str) -> bytes:
        return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_letters(letters: str) -> bytes:
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        return _pack_ids([token.id for token in apply_model(letters)])

    word_cache = _BoundedCache(encode_text)
    plain_word_cache = _BoundedCache(encode_letters)

    def encode_plain_words_directly(words: pa.Array) -> pa.Array:
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(pc.ascii_rtrim(suffixes, _PUNCTUATION), "")
        prefix_ids = plain_word_cache.look_up(
            pc.if_else(is_plain, pc.utf8_lower(letters), "")
        )
        remainder_ids = word_cache.look_up(pc.if_else(is_plain, suffixes, words))
        return pc.binary_join_element_wise(prefix_ids, remainder_ids, b"")

    for encode_words in (encode_plain_words_directly, word_cache.look_up):
        if _encode_by_word(pa.array([_PROBE_TEXT]), encode_words)[
            0
        ].as_py() == encode_text(_PROBE_TEXT):
            return partial(_encode_by_word, encode_words=encode_words)
    return lambda texts: pa.array(map(encode_text, texts.to_pylist()), pa.binary())


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    distinct_words, indices, offsets = split_words(texts)
    encoded = encode_words(distinct_words).take(indices)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), encoded), b""
    )


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class _BoundedCache(dict):
    """Memoization cache that is cleared when it reaches ``MAX_CACHED_WORDS`` entries."""

    def __init__(self, compute: Callable[[str], bytes]):
        self.compute = compute

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing it on a cache miss."""
        dict_encoded = words.dictionary_encode()
        results = [
            self[word]
            for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        return pa.array(results, pa.binary()).take(dict_encoded.indices)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = result = self.compute(word)
        return result
