"""Finding licence statements in texts with ordered signature rules, by built-in functions only.

A text is reduced to its words, so that case, punctuation and line breaks do not matter. Only the
signatures that have a keyword among these words are tried. Where detections overlap, one that lies
inside a longer one is suppressed, and of the rest the one that comes later in the order of the
rules. Each row is scanned by itself: nothing is shuffled.
"""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tidelex.llm.frames import let, unpack_row, pack_row, text_or_empty
from tidelex.llm.license_signatures import SIGNATURES, Signature

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_TYPE = "struct<rank:int,label:string,confidence:double,keywords:array<string>,regex:string>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add ``n_words``, all ``detections``, the ``licenses`` that stand, and a ``score``.

    A detection has the ``start`` and exclusive ``end`` of its words, from 0, its signature's
    ``rank`` in ``signatures``, ``label`` and ``confidence``, and whether it is ``suppressed``.
    ``licenses`` lists the labels of the others, sorted, and ``score`` is their greatest confidence.
    A null or empty text has no words, no detections and the score 0. Repeated rows get the same
    result. Texts are scanned whole. Other columns are carried, but for those with these four names,
    and no rows give no rows.
    """
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)

    def scan(words: Column) -> Column:
        detections = let(
            sort_array(_detect_licenses(words, signatures)), _resolve_overlaps
        )
        return struct(
            size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    found = let(regexp_extract_all(lowered, lit(WORD), 0), scan)
    standing = F.filter("detections", lambda detection: ~detection["suppressed"])
    return unpack_row(
        docs.select(pack_row(), inline(array(found))),
        "n_words",
        "detections",
        licenses=sort_array(array_distinct(standing["label"])),
        score=coalesce(array_max(standing["confidence"]), lit(0.0)),
    )


def _detect_licenses(words: Column, signatures: Sequence[Signature]) -> Column:
    """Words are numbered, as in ``7:mit 8:license``, so that a match tells its own place."""
    rules = [
        {
            "rank": rank,
            "label": signature.label,
            "confidence": signature.confidence,
            "keywords": signature.keywords,
            "regex": r" \d++:(?:"
            + signature.pattern.replace(" ", r"(?: \d++:)")
            + r")(?!\S)",
        }
        for rank, signature in enumerate(signatures)
    ]
    keywords = sorted(
        {keyword for signature in signatures for keyword in signature.keywords}
    )

    def matches(rule: Column, numbered: Column) -> Column:
        def describe(match: Column) -> Column:
            start = substring_index(match, ":", 1).cast("long")
            end = start + regexp_count(match, lit(" "))
            about = (rule[name].alias(name) for name in ("rank", "label", "confidence"))
            return struct(start.alias("start"), end.alias("end"), *about)

        return transform(regexp_extract_all(numbered, rule["regex"], 0), describe)

    def try_rules(present: Column) -> Column:
        table = from_json(lit(json.dumps(rules)), f"array<{_RULE_TYPE}>")
        gated = F.filter(table, lambda rule: arrays_overlap(rule["keywords"], present))
        with_numbers = transform(words, lambda word, at: concat_ws(":", at, word))
        numbered = concat(lit(" "), array_join(with_numbers, " "))
        found = let(
            numbered, lambda text: transform(gated, lambda rule: matches(rule, text))
        )
        return when(size(present) > 0, flatten(found)).otherwise(array())

    return let(
        array_distinct(F.filter(words, lambda word: word.isin(keywords))), try_rules
    )


def _resolve_overlaps(detections: Column) -> Column:
    """Add ``suppressed`` to detections that are sorted by their start."""

    def contains(rival: Column, own: Column) -> Column:
        is_longer = rival["end"] - rival["start"] > own["end"] - own["start"]
        return (
            is_longer & (rival["start"] <= own["start"]) & (own["end"] <= rival["end"])
        )

    def outranks(rival: Column, own: Column) -> Column:
        overlaps = (rival["start"] < own["end"]) & (own["start"] < rival["end"])
        return overlaps & ~rival["suppressed"] & (rival["rank"] < own["rank"])

    def resolve(reach: Column) -> Column:
        unjudged = transform(
            detections, lambda own: own.withField("suppressed", lit(False))
        )
        return _suppress(_suppress(unjudged, reach, contains), reach, outranks)

    # A signature starts at most once per word, so rivals are never further apart in the list than
    # this. A text with very many detections then still takes linear time.
    longest = array_max(transform(detections, lambda own: own["end"] - own["start"]))
    return let(
        (longest * size(array_distinct(detections["rank"]))).cast("int"), resolve
    )


def _suppress(
    detections: Column, reach: Column, beats: Callable[[Column, Column], Column]
) -> Column:
    def judge_all(ordered: Column) -> Column:
        def judge(own: Column, place: Column) -> Column:
            last = least(place + reach, size(ordered) - 1)
            nearby = sequence(greatest(place - reach, lit(0)), last)
            beaten = exists(nearby, lambda other: beats(ordered[other], own))
            return own.withField("suppressed", own["suppressed"] | beaten)

        return transform(ordered, judge)

    return let(detections, judge_all)
