"""Suffix-array deduplication: remove every passage that occurs earlier in the corpus.

A suffix array of the whole corpus would not fit on one machine, so it is built in shards:

1. Texts are split into segments, keyed by anchors that co-locate equal windows (see ``segments``).
2. The first shuffle moves anchors and 64-bit digests rather than text. A segment with a unique
   anchor has no duplicates, and among identical segments only the earliest can contain a first
   occurrence.
3. The bytes of the remaining segments are sharded by anchor. A hot anchor, such as one in a very
   common line, is split by resegmenting with progressively smaller strides.
4. Each shard's Burrows-Wheeler transform identifies the windows that are first occurrences. All
   other candidate windows are duplicates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    lag,
    length,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tidelex.llm import batches
from tidelex.llm.burrows_wheeler import flag_first_occurrences
from tidelex.llm.frames import (
    checkpoint_step,
    document_key_columns,
    let,
    unpack_row,
    pack_row,
    text_or_empty,
)
from tidelex.llm.segments import Segments, split_into_segments
from tidelex.support.frames import union_all
from tidelex.support.joins import broadcast_if_small, repartition_for_fanout
from tidelex.support.scratch import dropping_steps

MAX_LENGTH = 1000
SHARD_BYTES = 2**16 - 1
HOT_ANCHOR_BYTES = 2**18
# Successive strides for hot anchors, as fractions of the window size; the last gives a stride of 1.
STRIDE_SHARES = (0.36, 0.09, 0.0)

_DOCUMENT_KEY = ["id", "text_hash"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_POSITION_SCHEMA = "id long, text_hash long, start long"
_SEGMENT_SCHEMA = f"{_POSITION_SCHEMA}, anchor long, loops boolean, content binary"
_SUMMARY_SCHEMA = (
    f"{_POSITION_SCHEMA}, anchor long, digest long, n_windows long, "
    "delegate boolean, contested boolean, copy boolean"
)
_SPAN_TYPE = "array<struct<start:long,end:long>>"


@dropping_steps()
def with_repeated_spans(
    docs: DataFrame, min_length: int = 100, crowded_bytes: int = HOT_ANCHOR_BYTES
) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges ``[start, end)`` that duplicate earlier text.

    A byte is a duplicate if it lies in a substring of ``min_length`` bytes that also occurs in a
    document with a smaller id, or earlier in the same document. Matches never cross document
    boundaries. Null, empty and short texts have no spans. Rows with the same id and text are
    treated as one document and get the same spans. Null ids sort last, and ties on id are broken by
    text hash.

    ``crowded_bytes`` limits the bytes that one anchor can send to a shard and does not affect the
    result. Other columns are preserved. Empty input yields empty output.
    """
    if not 1 <= min_length <= MAX_LENGTH:
        raise ValueError(f"min_length must be from 1 to {MAX_LENGTH}, not {min_length}")
    texts = docs.select(
        *document_key_columns(), text_or_empty().cast("binary").alias("content")
    )
    candidates = checkpoint_step(_find_candidate_segments(texts, min_length))
    segments = _get_unresolved_segments(texts, candidates, min_length)
    first_occurrences = (
        repartition_for_fanout(
            _split_hot_anchors(segments, min_length, crowded_bytes), "anchor"
        )
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_first_windows, window=min_length),
            f"{_POSITION_SCHEMA}, n_windows long",
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_list(struct("start", "n_windows")).alias("firsts"))
    )
    spans_udf = arrow_udf(
        lambda *runs: _compute_repeated_spans(*runs, min_length), _SPAN_TYPE
    )
    spans = checkpoint_step(
        candidates.join(first_occurrences, _DOCUMENT_KEY, "left").select(
            *_DOCUMENT_KEY,
            spans_udf("suspects", coalesce("firsts", array())).alias("spans"),
        )
    )
    rows = docs.select(pack_row(), *document_key_columns()).join(
        spans, _DOCUMENT_KEY, "left"
    )
    return unpack_row(rows, spans=coalesce("spans", array()))


def remove_repeated_passages(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans`, keeping the input columns.

    Characters only partially covered by a span are kept, so texts remain valid UTF-8. Documents
    that lose all their text are dropped; those that were already null or empty are kept as is.
    ``n_chars`` is recomputed if present.
    """
    with_spans = with_repeated_spans(
        docs.select("doc_id", "text", pack_row()), min_length
    )
    text, spans = col("row.text"), col("spans")
    stripped = strip_spans(text, _align_spans_to_characters(text, spans)).cast("string")
    retained_texts = when(size(spans) > 0, array_remove(array(stripped), "")).otherwise(
        array(text)
    )
    cleaned = with_spans.select("row", explode(retained_texts).alias("text"))
    updated_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unpack_row(cleaned, "text", **updated_columns)


def strip_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` outside ``spans``, which must be sorted and disjoint."""

    def concat_gaps(content: Column, ranges: Column) -> Column:
        starts = array_prepend(ranges["end"], lit(0).cast("long"))
        ends = array_append(ranges["start"], length(content).cast("long"))
        gaps = zip_with(
            starts, ends, lambda a, b: content.substr(a + 1, b - a).cast("string")
        )
        return array_join(gaps, "").cast("binary")

    encoded = coalesce(text, lit("")).cast("binary")
    return let(encoded, lambda content: let(spans, partial(concat_gaps, content)))


def _align_spans_to_characters(text: Column, spans: Column) -> Column:
    """Shrink byte spans to the UTF-8 characters that they fully cover."""

    def align_span(content: Column, span: Column) -> Column:
        def snap_to_boundary(position: Column, step: int) -> Column:
            def skip_continuation_byte(offset: Column, _: Column) -> Column:
                is_continuation = substring(content, offset + 1, 1).between(
                    lit(b"\x80"), lit(b"\xbf")
                )
                return when(is_continuation, offset + step).otherwise(offset)

            return aggregate(array_repeat(lit(0), 3), position, skip_continuation_byte)

        start = snap_to_boundary(span["start"], 1)
        end = greatest(start, snap_to_boundary(span["end"], -1))
        return struct(start.alias("start"), end.alias("end"))

    return let(
        text.cast("binary"),
        lambda raw: transform(spans, lambda span: align_span(raw, span)),
    )


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Collect each document's candidate duplicate segments into ``suspects``.

    Candidates are exact duplicates (``copy``) or segments whose anchor may have partial matches
    (``contested``). ``anchor`` is null unless the segment still needs a shard search.
    """
    summaries = texts.mapInArrow(
        partial(_summarize_segments, window=window), _SUMMARY_SCHEMA
    )
    # Each batch has one representative per anchor; the rest are already flagged and spread by hash.
    partition_key = when(col("delegate"), col("anchor")).otherwise(
        xxhash64(*_POSITION_KEY)
    )
    window_spec = Window.partitionBy(partition_key).orderBy("digest", *_POSITION_KEY)
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    digests_differ = F.min("digest").over(full_frame) != F.max("digest").over(
        full_frame
    )
    is_new_position = array(
        *(lag(name).over(window_spec) for name in _POSITION_KEY)
    ) != array(*_POSITION_KEY)
    is_duplicate = (
        lag("digest").over(window_spec).eqNullSafe(col("digest")) & is_new_position
    )
    flagged = summaries.withColumns(
        {
            "contested": F.max("contested").over(full_frame) | digests_differ,
            "copy": col("copy") | is_duplicate,
        }
    )
    anchor = when(~col("copy"), col("anchor")).alias("anchor")
    return (
        flagged.filter(col("contested") | col("copy"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set(struct("start", "n_windows", anchor)).alias("suspects"))
    )


def _summarize_segments(
    rows: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Summarize each segment, flagging duplicates and possible partial matches within its batch."""

    def summarize(segments: Segments) -> tuple[np.ndarray, ...]:
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, segments.contents), np.uint64
        )
        n_windows = np.fromiter(map(len, segments.contents), np.int64) - window + 1
        return (
            segments.owners,
            segments.starts,
            segments.anchors,
            digests,
            n_windows,
            segments.loops,
        )

    for batch in rows:
        for row_slice in batches.text_slices(batch["content"], 4 * batches.SLICE_BYTES):
            texts = batch[row_slice].sort_by(
                [(name, "ascending") for name in _DOCUMENT_KEY]
            )
            texts = texts.filter(
                batches.flag_run_starts(*(texts[n].to_numpy() for n in _DOCUMENT_KEY))
            )
            summaries = list(
                map(summarize, split_into_segments(texts["content"], window))
            )
            if not summaries:
                continue
            columns = [np.concatenate(column) for column in zip(*summaries)]
            order = np.lexsort((columns[3], columns[2]))
            doc_indices, starts, anchors, digests, n_windows, loops = (
                c[order] for c in columns
            )
            is_representative = batches.flag_run_starts(anchors)
            is_new_content = batches.flag_run_starts(anchors, digests)
            needs_search = loops | (is_new_content & ~is_representative)
            anchor_needs_search = np.logical_or.reduceat(
                needs_search, np.flatnonzero(is_representative)
            )
            yield pa.record_batch(
                {
                    **{name: texts[name].take(doc_indices) for name in _DOCUMENT_KEY},
                    "start": starts,
                    "anchor": anchors,
                    "digest": digests.view(np.int64),
                    "n_windows": n_windows,
                    "delegate": is_representative,
                    "contested": anchor_needs_search[is_representative.cumsum() - 1],
                    "copy": ~is_new_content,
                }
            )


def _get_unresolved_segments(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return one row per candidate segment that needs a shard search, including its bytes."""
    unresolved = candidates.select(
        *_DOCUMENT_KEY,
        F.filter("suspects", lambda segment: segment["anchor"].isNotNull()).alias(
            "wanted"
        ),
    ).filter(size("wanted") > 0)

    def extract_segment(content: Column, segment: Column) -> Column:
        return struct(
            segment["start"].alias("start"),
            segment["anchor"].alias("anchor"),
            lit(True).alias("loops"),
            content.substr(
                segment["start"] + 1, segment["n_windows"] + window - 1
            ).alias("content"),
        )

    segments = let(
        col("content"),
        lambda raw: transform("wanted", lambda segment: extract_segment(raw, segment)),
    )
    return texts.join(unresolved, _DOCUMENT_KEY).select(
        *_DOCUMENT_KEY, inline(segments)
    )


def _split_hot_anchors(segments: DataFrame, window: int, max_bytes: int) -> DataFrame:
    """Deduplicate segments, keeping the earliest, and resegment until no hot anchors remain.

    At a stride of 1, each anchor corresponds to a single string.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        dedup_key = ["anchor", "loops", "content"]
        first_positions = df.groupBy(dedup_key).agg(
            F.min(struct(*_POSITION_KEY)).alias("place")
        )
        return checkpoint_step(first_positions.select("place.*", *dedup_key))

    within_limit, segments = [], deduplicate(segments)
    for fraction in STRIDE_SHARES:
        anchor_sizes = segments.groupBy("anchor").agg(
            F.sum(length("content")).alias("load")
        )
        hot_anchors = broadcast_if_small(
            anchor_sizes.filter(col("load") > max_bytes).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        within_limit.append(segments.join(hot_anchors, "anchor", "left_anti"))
        resegment = partial(
            _resegment, window=window, stride=max(1, round(fraction * window))
        )
        segments = deduplicate(
            segments.join(hot_anchors, "anchor", "left_semi").mapInArrow(
                resegment, _SEGMENT_SCHEMA
            )
        )
    return union_all([*within_limit, segments])


def _resegment(
    rows: Iterator[pa.RecordBatch], window: int, stride: int
) -> Iterator[pa.RecordBatch]:
    """Split segments by ``stride`` and deduplicate within each batch, keeping the earliest."""
    for batch in rows:
        batch, seen = (
            batch.sort_by([(name, "ascending") for name in _POSITION_KEY]),
            set(),
        )
        for segments in split_into_segments(batch["content"], window, stride):
            is_new = []
            for content in segments.contents:
                is_new.append(content not in seen)
                seen.add(content)
            columns = {
                **{name: batch[name].take(segments.owners) for name in _DOCUMENT_KEY},
                "start": batch["start"].to_numpy()[segments.owners] + segments.starts,
                "anchor": segments.anchors,
                "loops": segments.loops,
                "content": pa.array(segments.contents, pa.binary()),
            }
            yield pa.record_batch(columns).filter(is_new)


def _find_first_windows(
    rows: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are first occurrences. Input must be sorted by anchor."""
    for batch in batches.rebatch_by_group(rows, "anchor"):
        n_windows = (
            pc.binary_length(batch["content"]).to_numpy().astype(np.int64) - window + 1
        )
        batch = batch.append_column("n_windows", pa.array(n_windows))
        is_group_start = batches.flag_run_starts(batch["anchor"].to_numpy())
        is_unique = (
            is_group_start
            & np.roll(is_group_start, -1)
            & ~batch["loops"].to_numpy(zero_copy_only=False)
        )
        yield batch.select([*_POSITION_KEY, "n_windows"]).filter(is_unique)

        batch = batch.filter(~is_unique)
        sizes = n_windows[~is_unique] + window - 1
        bounds = np.append(np.flatnonzero(is_group_start[~is_unique]), len(batch))
        anchor_sizes = np.diff(batches.lengths_to_offsets(sizes)[bounds])
        for shard in batches.slices_by_size(anchor_sizes, SHARD_BYTES):
            yield _search_shard(batch[bounds[shard.start] : bounds[shard.stop]], window)


def _search_shard(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the runs of windows that are first occurrences in one shard.

    Segments are concatenated in corpus order, so the first occurrence in the shard is the earliest.
    """
    segments = segments.sort_by([(name, "ascending") for name in _POSITION_KEY])
    text = np.frombuffer(
        b"".join(segments["content"].to_numpy(zero_copy_only=False)), np.uint8
    )
    n_windows = segments["n_windows"].to_numpy()
    offsets = batches.lengths_to_offsets(n_windows + window - 1)
    eligible = np.zeros(len(text), dtype=bool)
    eligible[batches.expand_ranges(offsets[:-1], n_windows)] = True
    positions = np.flatnonzero(flag_first_occurrences(text, eligible, window))
    segment_indices = np.searchsorted(offsets, positions, "right") - 1
    run_starts = np.flatnonzero(
        batches.flag_run_starts(segment_indices, positions - np.arange(len(positions)))
    )
    segment_indices = segment_indices[run_starts]
    return pa.record_batch(
        {
            **{name: segments[name].take(segment_indices) for name in _DOCUMENT_KEY},
            "start": segments["start"].to_numpy()[segment_indices]
            + positions[run_starts]
            - offsets[segment_indices],
            "n_windows": np.diff(run_starts, append=len(positions)),
        }
    )


def _compute_repeated_spans(
    candidates: pa.Array, first_occurrences: pa.Array, window: int
) -> pa.Array:
    """Return, per document, the byte spans of candidate windows that are not first occurrences."""

    def iter_document_runs(lists: pa.Array) -> Iterator[list[list[int]]]:
        starts, counts = (
            lists.flatten().field(n).to_numpy() for n in ("start", "n_windows")
        )
        runs = np.column_stack((starts, starts + counts))
        offsets = batches.lengths_to_offsets(lists.value_lengths().to_numpy())
        return (runs[first:last].tolist() for first, last in pairwise(offsets))

    spans = []
    for candidate_runs, first_runs in zip(
        iter_document_runs(candidates), iter_document_runs(first_occurrences)
    ):
        repeated = np.zeros(max(end for _, end in candidate_runs) + window, dtype=bool)
        for start, end in candidate_runs:
            repeated[start:end] = True
        for start, end in first_runs:
            repeated[start:end] = False
        for end in batches.find_true_runs(repeated)[1]:
            repeated[end : end + window - 1] = True
        spans.append(
            list(zip(*(bounds.tolist() for bounds in batches.find_true_runs(repeated))))
        )
    return pa.array(
        spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
