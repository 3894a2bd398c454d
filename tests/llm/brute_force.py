"""Brute-force reference implementations of the text operators, for small inputs."""

import os
import re
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

from tokenizers import Tokenizer


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@cache
def tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


def token_ids(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_components(
    texts: dict[int, str | None], width: int
) -> dict[int, int]:
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    inverted_index, edges = defaultdict(list), []
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        for other_id, n_common in overlaps.items():
            if 100 * n_common >= 80 * (
                len(shingles) + len(shingle_sets[other_id]) - n_common
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return find_component_roots(texts, edges)


def repeated_spans(
    texts: dict[int, str | None], length: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            window = content[start : start + length]
            if window in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    content = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del content[start:end]
    return bytes(content)
