"""Signatures for detecting license statements, in priority order.

They are maintained by hand in ``license_signatures.txt``, whose header documents the format.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files


@dataclass(frozen=True)
class Signature:
    """A regex over lowercase, single-space-separated words, with keywords used as a prefilter."""

    label: str
    confidence: float
    keywords: tuple[str, ...]
    pattern: str


_SHORTHANDS = {
    "<L>": "licen[sc]e",
    "<V>": "(?:version |ver |v ?)?",
    "<LATER>": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "<FSF>": "(?:as published by the free software foundation )?(?:either )?",
    "<SPDX>": "spdx license identifier",
    "<CC>": "creative commons",
    "<NC>": "non ?commercial",
    "<ND>": "no ?deriv(?:s|atives?)(?: works)?",
    "<SA>": "share ?alike",
    # A long clause. Punctuation is stripped, so an unbounded gap would span unrelated sentences.
    " <GAP>": r"(?: \S+){0,20}?",
}


def parse_signatures(text: str) -> Iterator[Signature]:
    """Parse signatures from text in the ``license_signatures.txt`` format."""
    confidence = 1.0
    for line in map(str.strip, text.splitlines()):
        if header := re.fullmatch(r"\[confidence (\S+)\]", line):
            confidence = float(header[1])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            for shorthand, expansion in _SHORTHANDS.items():
                pattern = pattern.replace(shorthand, expansion)
            yield Signature(label, confidence, tuple(keywords.split(",")), pattern)


SIGNATURES = tuple(
    parse_signatures(
        (files(__package__) / "license_signatures.txt").read_text(encoding="utf-8")
    )
)
