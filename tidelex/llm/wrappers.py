"""Extract articles from web pages using wrapper induction.

Pages from the same host share a template. Their trees are aligned with simple tree matching (Yang,
"Identifying Syntactic Differences Between Two Programs", 1991) into a tree of *slots*. Text that
is constant in a slot across pages is boilerplate; slots with varying text hold the content. Since
adverts and comments also vary, the article is the region containing most of the host's varying
text, excluding elements that the markup identifies as boilerplate (``Node.furniture``).

Each page is parsed once, in the task that reads it. A host's distinct outlines (page structures)
are aligned in cohorts, and the resulting templates are merged hierarchically until one remains.
Text frequencies and lengths are then aggregated per slot over all pages of the host, so rare
layouts are learnt as well as common ones.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    every,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidelex.llm.batches import text_slices
from tidelex.llm.frames import checkpoint_step
from tidelex.llm.page_trees import PROSE_TAGS, TEXT, Node, parse_page
from tidelex.support.joins import broadcast_if_small, repartition_for_fanout
from tidelex.support.scratch import dropping_steps

# Approximate number of distinct outlines or templates to align per cohort.
COHORT_PAGES = 32
# Above this count, siblings with the same label are treated as a list and share one slot.
MAX_SEPARATE_SIBLINGS = 8
# Text is boilerplate if it appears in this fraction of a slot's pages and meets a minimum page
# count: two if the slot never varies, more if the slot also contains varying text.
CONSTANT_SHARE = 0.9
MIN_PAGES_ALONE, MIN_PAGES_AMONG_OTHERS = 2, 5
# Minimum fraction of its parent's varying text for an element to be selected as the article. The
# lower threshold applies to an <article>, or an element with a headline and paragraphs.
REGION_SHARE, ARTICLE_SHARE = 0.6, 0.25

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
)
_ARTICLES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)
# `place` is a slot's breadth-first index within an outline. `path` is a hash of the host and the
# labels from the root to that slot.
_OUTLINE_NODE_TYPE = pa.struct({"parent": pa.int32(), "path": pa.int64()})
_BLOCK_TYPE = pa.struct(
    {
        "place": pa.int32(),
        "text": pa.int64(),
        "is_repeat": pa.bool_(),
        "n_shown": pa.int32(),
        "n_unlinked": pa.int32(),
        "counts_in": pa.list_(pa.int32()),
    }
)
_PARSED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "host": pa.int64(),
        "digest": pa.int64(),
        "tree": pa.string(),
        "places": pa.list_(_OUTLINE_NODE_TYPE),
        "n_nodes": pa.list_(pa.int32()),
        "blocks": pa.list_(_BLOCK_TYPE),
        "n_all": pa.int64(),
    }
)
_ALIGNED_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "host": pa.int64(),
        "outline": pa.int64(),
        "place": pa.int32(),
        "parent": pa.int32(),
        "path": pa.int64(),
    }
)

# Matched children of two slots, as (left index, right index, matching of their children).
Matching = list[tuple[int, int, "Matching"]]


def extract_articles(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id, url, text`` for each input row of ``page_id, url, html``.

    The text contains the article's blocks, including the headline, one per line in page order, with
    character references decoded and whitespace collapsed. It is empty if the page has no article or
    its HTML is null or empty. A page with no host, or the only page of its host, is extracted using
    its own markup alone. Duplicate pages each get their text and do not cause it to be classified
    as boilerplate. Pages are not truncated, other columns are ignored, and empty input returns
    no rows.
    """
    host = regexp_extract(lower("url"), _HOST_PATTERN, 1)
    digest = xxhash64("page_id", "url", "html")
    rows = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        when(host != "", xxhash64(host)).otherwise(digest).alias("host"),
        digest.alias("digest"),
        make_valid_utf8(coalesce(col("html"), lit(""))).alias("html"),
    )
    parsed = checkpoint_step(
        rows.mapInArrow(_parse_pages, from_arrow_schema(_PARSED_SCHEMA)).withColumns(
            {"page": monotonically_increasing_id(), "outline": xxhash64("places")}
        )
    )
    return (
        parsed.join(_compute_host_verdicts(parsed, cohort_pages), "outline", "left")
        .select("page_id", "url", "host", "tree", "verdicts")
        .mapInArrow(_extract_pages, from_arrow_schema(_ARTICLES_SCHEMA))
    )


def extract_host_articles(pages: Sequence[str]) -> list[str]:
    """Induce a wrapper from a small set of pages from one host and extract their articles."""
    trees = list(map(parse_page, pages))
    wrapper = Wrapper.induce(trees)
    return list(map(wrapper.article_text, trees))


@dataclass(eq=False)
class Slot:
    """A position in the template and the nodes aligned to it on each page."""

    label: str
    fillers: dict[int, list[Node]]
    children: list["Slot"]

    @classmethod
    def outline(cls, page_index: int, nodes: list[Node]) -> "Slot":
        """Build a page's slot tree. Paragraphs, items and other repeated siblings share a slot."""
        children = [child for node in nodes for child in node.children]
        label_counts = Counter(child.label for child in children)
        groups = defaultdict(list)
        for child in children:
            is_repeated = (
                child.tag in PROSE_TAGS
                or label_counts[child.label] > MAX_SEPARATE_SIBLINGS
            )
            groups[child.label if is_repeated else child].append(child)
        return cls(
            nodes[0].label,
            {page_index: nodes},
            [cls.outline(page_index, g) for g in groups.values()],
        )

    def absorb(self, other: "Slot", matching: Matching) -> None:
        """Merge another slot tree into this one, inserting unmatched slots in order."""
        self.fillers.update(other.fillers)
        merged, next_left, next_right = [], 0, 0
        for left_idx, right_idx, child_matching in matching:
            self.children[left_idx].absorb(other.children[right_idx], child_matching)
            merged += (
                other.children[next_right:right_idx]
                + self.children[next_left : left_idx + 1]
            )
            next_left = left_idx + 1
            next_right = right_idx + 1
        self.children = merged + other.children[next_right:] + self.children[next_left:]

    def bottom_up(self) -> Iterator["Slot"]:
        """Yield all slots in post-order (children before their parent)."""
        for child in self.children:
            yield from child.bottom_up()
        yield self

    def top_down(self) -> list[tuple[int | None, "Slot"]]:
        """Return ``(parent index, slot)`` for all slots in breadth-first order."""
        slots = [(None, self)]
        for index, (_, slot) in enumerate(slots):
            slots += [(index, child) for child in slot.children]
        return slots


def match_trees(left: Slot, right: Slot) -> tuple[int, Matching]:
    """Return ``(size, matching)`` for the maximum matching preserving labels, order and parents."""
    if left.label != right.label:
        return 0, []
    shared_labels = {child.label for child in left.children} & {
        child.label for child in right.children
    }
    left_children, right_children = (
        [
            (index, child)
            for index, child in enumerate(slot.children)
            if child.label in shared_labels
        ]
        for slot in (left, right)
    )
    row = [(1, [])] * (len(right_children) + 1)
    for left_idx, left_child in left_children:
        prev_row, row = row, row[:1]
        for column, (right_idx, right_child) in enumerate(right_children):
            skipped = (
                row[-1]
                if row[-1][0] >= prev_row[column + 1][0]
                else prev_row[column + 1]
            )
            size, child_matching = match_trees(left_child, right_child)
            prev_size, pairs = prev_row[column]
            is_better = prev_size + size > skipped[0]
            row.append(
                (prev_size + size, [*pairs, (left_idx, right_idx, child_matching)])
                if is_better
                else skipped
            )
    return row[-1]


class Wrapper:
    """An article extractor that uses per-node statistics from aligned pages."""

    def __init__(self):
        self._constant: set[Node] = set()
        # Characters of varying text under each node: its own count, and its slot's mean over all pages.
        self._own: dict[Node, int] = {}
        self._usual: dict[Node, float] = {}

    @classmethod
    def induce(cls, trees: Sequence[Node]) -> "Wrapper":
        """Induce a wrapper for a host whose pages are all in memory."""
        template = Slot("body", {}, [])
        for page_index, tree in enumerate(trees):
            outline = Slot.outline(page_index, [tree])
            template.absorb(outline, match_trees(template, outline)[1])
        wrapper = cls()
        page_weights = _compute_page_weights(trees)
        for slot in template.bottom_up():
            if slot.label == TEXT:
                wrapper._constant.update(_find_constant_blocks(slot, page_weights))
            nodes = [
                node for page_nodes in slot.fillers.values() for node in page_nodes
            ]
            sizes = list(map(wrapper._varying_chars, nodes))
            wrapper._own.update(zip(nodes, sizes))
            wrapper._usual.update(dict.fromkeys(nodes, sum(sizes) / len(nodes)))
        return wrapper

    def record(self, node: Node, is_constant: bool, mean_chars: float) -> None:
        """Record host-level statistics for a node. Its children must be recorded first."""
        if is_constant:
            self._constant.add(node)
        self._own[node], self._usual[node] = self._varying_chars(node), mean_chars

    def article_text(self, tree: Node) -> str:
        """Return the varying text in the article region of a page known to this wrapper."""
        blocks = (
            node
            for part in self._region(tree)
            for node in part.walk()
            if node.tag == TEXT
        )
        return "\n".join(block.text for block in blocks if block not in self._constant)

    def _varying_chars(self, node: Node) -> int:
        if node.furniture or node in self._constant:
            return 0
        if node.tag == TEXT:
            return node.n_chars - node.n_link_chars
        return sum(self._own[child] for child in node.children)

    def _region(self, tree: Node) -> Iterator[Node]:
        """Yield any headlines preceding the article element, then the element itself."""

        def weight(node: Node) -> tuple[float, int]:
            return self._usual[node], self._own[node]

        def get_varying_tags(node: Node) -> set[str]:
            return {
                descendant.tag for descendant in node.walk() if self._own[descendant]
            }

        article = max(
            (n for n in tree.walk() if n.tag == "article"), key=weight, default=None
        )
        if article and self._usual[article] >= ARTICLE_SHARE * self._usual[tree]:
            yield article
            return
        region = tree
        while parts := [child for child in region.children if self._own[child]]:
            total = sum(self._usual[part] for part in parts)
            article_candidates = [
                part
                for part in parts
                if self._usual[part] >= ARTICLE_SHARE * total
                and get_varying_tags(part) >= {"h1", "p"}
            ]
            best = max(article_candidates or parts, key=weight)
            is_dominant = (
                article_candidates or self._usual[best] >= REGION_SHARE * total
            )
            if not is_dominant or any(_is_continuation(part, best) for part in parts):
                break
            yield from (
                part
                for part in parts[: parts.index(best)]
                if "h1" in get_varying_tags(part)
            )
            region = best
        yield region


def _is_continuation(part: Node, best: Node) -> bool:
    """Return whether ``part`` is prose or a similar section, implying ``best`` is only a fragment."""
    if part is best:
        return best.tag in PROSE_TAGS
    is_similar = (part.tag, part.names) == (best.tag, best.names)
    return part.tag in PROSE_TAGS - {"h1"} or (
        is_similar and (best.names != "" or best.tag == "section")
    )


def _compute_page_weights(trees: Sequence[Node]) -> list[float]:
    """Return page weights: zero for duplicates of earlier pages, reduced for near-duplicates."""
    seen, weights = set(), []
    for tree in trees:
        blocks = {node.text for node in tree.walk()}
        n_new = sum(map(len, blocks - seen))
        n_total = sum(map(len, blocks))
        weights.append(1.0 if 3 * n_new > n_total else 3 * n_new / max(n_total, 1))
        seen |= blocks
    return weights


def _find_constant_blocks(slot: Slot, page_weights: Sequence[float]) -> Iterator[Node]:
    support: dict[str, float] = defaultdict(float)
    for page_index, blocks in slot.fillers.items():
        for text in {block.text for block in blocks}:
            support[text] += page_weights[page_index]
    min_support = CONSTANT_SHARE * sum(
        page_weights[page_index] for page_index in slot.fillers
    )
    is_constant_slot = min(support.values()) >= min_support
    min_support = max(
        min_support, MIN_PAGES_ALONE if is_constant_slot else MIN_PAGES_AMONG_OTHERS
    )
    for blocks in slot.fillers.values():
        yield from (block for block in blocks if support[block.text] >= min_support)


@dropping_steps()
def _compute_host_verdicts(parsed: DataFrame, cohort_pages: int) -> DataFrame:
    """Return ``outline, verdicts``, a distributed :meth:`Wrapper.induce` for hosts of any size.

    Each verdict holds a slot index (``place``), its mean number of varying characters (``usual``)
    and the hashes of its constant texts (``constants``).
    """
    slots = _assign_host_slots(parsed, cohort_pages)
    pages = (
        parsed.join(slots, "outline")
        .join(_compute_duplicate_weights(parsed), "page", "left")
        .withColumn("evidence", coalesce("evidence", lit(1)))
    )
    slot_totals = broadcast_if_small(
        pages.select("evidence", inline(arrays_zip("slots", "n_nodes")))
        .groupBy(col("slots").alias("slot"))
        .agg(F.sum("evidence").alias("total"), F.sum("n_nodes").alias("n_nodes"))
    )
    blocks = pages.select("slots", "evidence", inline("blocks")).withColumn(
        "slot", get("slots", "place")
    )
    constants = _find_constant_texts(blocks, slot_totals)
    mean_chars = (
        blocks.where((col("n_unlinked") > 0) & (F.size("counts_in") > 0))
        .withColumn(
            "counts_in", transform("counts_in", lambda index: get("slots", index))
        )
        .join(constants, "slot", "left")
        .where(isnull("constants") | ~array_contains("constants", col("text")))
        .select(explode("counts_in").alias("slot"), "n_unlinked")
        .groupBy("slot")
        .agg(F.sum("n_unlinked").alias("n_varying"))
        .join(slot_totals, "slot")
        .select("slot", (col("n_varying") / col("n_nodes")).alias("usual"))
    )
    verdict = struct(
        "place",
        zeroifnull("usual").alias("usual"),
        coalesce("constants", array()).alias("constants"),
    )
    return broadcast_if_small(
        slots.select("outline", posexplode("slots").alias("place", "slot"))
        .join(mean_chars, "slot", "left")
        .join(constants, "slot", "left")
        .where(isnotnull("usual") | isnotnull("constants"))
        .groupBy("outline")
        .agg(collect_list(verdict).alias("verdicts"))
    )


@dropping_steps()
def _assign_host_slots(parsed: DataFrame, cohort_pages: int) -> DataFrame:
    """Return ``outline, slots``, mapping each outline node to its slot in the host's template.

    A node whose path is unique to one outline cannot match anything, so it skips alignment. This
    prevents page-specific markup from accumulating in the template of a large host.
    """
    slot_id = xxhash64("outline", "place")
    outlines = checkpoint_step(parsed.select("host", "outline", "places").distinct())
    nodes = outlines.select(
        "host", "outline", posexplode("places").alias("place", "at")
    ).select("host", "outline", "place", "at.*")
    slots = nodes.select("outline", "place", slot_id.alias("slot"))
    node_struct = struct("place", "parent", "path", slot_id.alias("slot"))
    n_cohorts = ceil(F.count("*") / max(cohort_pages, 2)).alias("n_cohorts")
    members = sort_array(collect_list(struct("outline", "places"))).places
    for level in count():
        paths = nodes.groupBy("path").agg(
            (F.min("outline") < F.max("outline")).alias("shared")
        )
        unaligned = checkpoint_step(
            nodes.join(paths.where("shared"), "path", "left_semi")
            .groupBy("host", "outline")
            .agg(sort_array(collect_list(node_struct)).alias("places"))
        )
        cohort_counts = unaligned.groupBy("host").agg(n_cohorts)
        cohort = xxhash64("host", lit(level), pmod("outline", "n_cohorts"))
        aligned = checkpoint_step(
            repartition_for_fanout(
                unaligned.join(cohort_counts, "host").withColumn("cohort", cohort),
                "cohort",
            )
            .groupBy("cohort", "host")
            .agg(members.alias("members"))
            .mapInArrow(_align_cohorts, from_arrow_schema(_ALIGNED_SCHEMA))
        )
        slots = slots.join(
            aligned.select("slot", slot_id.alias("merged")), "slot", "left"
        ).select("outline", "place", coalesce("merged", "slot").alias("slot"))
        if cohort_counts.where(col("n_cohorts") > 1).isEmpty():
            break
        nodes = aligned.drop("slot").distinct()
    sorted_slots = sort_array(collect_list(struct("place", "slot")))
    return broadcast_if_small(
        slots.groupBy("outline").agg(sorted_slots.slot.alias("slots"))
    )


def _compute_duplicate_weights(parsed: DataFrame) -> DataFrame:
    """Return ``page, evidence`` for pages with a weight below one.

    This is the distributed equivalent of :func:`_compute_page_weights`. The weight is a decimal so
    that sums do not depend on the order of addition.
    """
    new_chars = checkpoint_step(
        parsed.select(
            struct("page_id", "digest", "page").alias("order"), inline("blocks")
        )
        .where(col("n_shown") > 0)
        .groupBy("text")
        .agg(F.min("order").page.alias("page"), F.max("n_shown").alias("n_shown"))
        .groupBy("page")
        .agg(F.sum("n_shown").alias("n_new"))
    )
    page_weight = 3 * zeroifnull("n_new") / greatest("n_all", lit(1))
    return broadcast_if_small(
        parsed.join(new_chars, "page", "left")
        .where(page_weight < 1)
        .select("page", page_weight.cast("decimal(8,7)").alias("evidence"))
    )


def _find_constant_texts(blocks: DataFrame, slot_totals: DataFrame) -> DataFrame:
    """Return ``slot, constants`` as text hashes; a distributed :func:`_find_constant_blocks`."""
    is_common = col("support") >= CONSTANT_SHARE * col("total")
    min_support = when(col("never_varies"), MIN_PAGES_ALONE).otherwise(
        MIN_PAGES_AMONG_OTHERS
    )
    constants = F.filter("common", lambda entry: entry.support >= min_support).text
    return broadcast_if_small(
        blocks.where(~col("is_repeat"))
        .groupBy("slot", "text")
        .agg(F.sum("evidence").alias("support"))
        .join(slot_totals, "slot")
        .groupBy("slot")
        .agg(
            every(is_common).alias("never_varies"),
            collect_list(when(is_common, struct("text", "support"))).alias("common"),
        )
        .select("slot", constants.alias("constants"))
        .where(F.size("constants") > 0)
    )


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed % 2**64) - 2**63


def _parse_pages(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for row_slice in text_slices(batch["html"]):
            page_ids, urls, hosts, digests, markup = (
                batch[row_slice].to_pydict().values()
            )
            parsed_columns = zip(*map(_describe_page, markup, hosts))
            yield pa.record_batch(
                [page_ids, urls, hosts, digests, *parsed_columns], schema=_PARSED_SCHEMA
            )


def _describe_page(html: str, host: int) -> tuple[str, list, list, list, int]:
    """Return a page's JSON tree, without boilerplate elements, and its inputs to host aggregates."""
    tree = parse_page(html)
    node_indices = {node: index for index, node in enumerate(tree.walk())}
    nodes = [None] * len(node_indices)
    outline_nodes = []
    n_nodes = []
    blocks = []
    # A node's varying text counts towards its ancestors' slots, up to the nearest boilerplate element.
    ancestor_slots = {tree: []}
    for slot_index, (parent, slot) in enumerate(Slot.outline(0, [tree]).top_down()):
        outline_nodes.append(
            (
                parent,
                _hash(slot.label, outline_nodes[parent][1] if slot_index else host),
            )
        )
        n_nodes.append(len(slot.fillers[0]))
        seen = set()
        for node in slot.fillers[0]:
            target_slots = [] if node.furniture else [*ancestor_slots[node], slot_index]
            ancestor_slots.update(dict.fromkeys(node.children, target_slots))
            if (index := node_indices.get(node)) is not None:
                child_indices = [
                    node_indices[child]
                    for child in node.children
                    if not child.furniture
                ]
                nodes[index] = (
                    slot_index,
                    node.tag,
                    node.names,
                    node.text,
                    node.n_link_chars,
                    child_indices,
                )
            if node.tag == TEXT:
                text_hash = _hash(node.text, host)
                n_shown = node.n_chars if node in node_indices else 0
                n_unlinked = node.n_chars - node.n_link_chars
                blocks.append(
                    (
                        slot_index,
                        text_hash,
                        text_hash in seen,
                        n_shown,
                        n_unlinked,
                        target_slots,
                    )
                )
                seen.add(text_hash)
    n_total = sum(map(len, {node.text for node in node_indices}))
    return (
        json.dumps(nodes, ensure_ascii=False),
        outline_nodes,
        n_nodes,
        blocks,
        n_total,
    )


def _align_cohorts(cohorts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each cohort's outlines and map every input ``slot`` to its index in the result."""
    for batch in cohorts:
        for cohort, host, members in zip(*batch.columns):
            template, *others = (_rebuild_outline(member.as_py()) for member in members)
            for outline in others:
                template.absorb(outline, match_trees(template, outline)[1])
            keys = host.as_py(), cohort.as_py()
            aligned = [
                (slot_id, *keys, slot_index, parent, int(slot.label))
                for slot_index, (parent, slot) in enumerate(template.top_down())
                for slot_id in slot.fillers
            ]
            yield pa.record_batch(list(zip(*aligned)), schema=_ALIGNED_SCHEMA)


def _rebuild_outline(outline_nodes: list[dict]) -> Slot:
    """Rebuild a slot tree, using path hashes as labels and slot IDs in place of page indices."""
    slots = {}
    for slot_index, parent, path, slot_id in map(dict.values, outline_nodes):
        slots[slot_index] = Slot(str(path), {slot_id: []}, [])
        if slot_index:
            slots[parent].children.append(slots[slot_index])
    return slots[0]


def _extract_pages(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for row_slice in text_slices(batch["tree"]):
            page_ids, urls, *input_columns = batch[row_slice].to_pydict().values()
            texts = list(map(_extract_page, *input_columns))
            yield pa.record_batch([page_ids, urls, texts], schema=_ARTICLES_SCHEMA)


def _extract_page(host: int, tree: str, verdicts: list[dict] | None) -> str:
    slot_stats = {
        slot_index: stats for slot_index, *stats in map(dict.values, verdicts or [])
    }
    wrapper, nodes = Wrapper(), json.loads(tree)
    for index in reversed(range(len(nodes))):
        slot_index, tag, names, text, n_link_chars, child_indices = nodes[index]
        children = [nodes[child_index] for child_index in child_indices]
        nodes[index] = Node(
            tag, tag, False, text, len(text), n_link_chars, names, children
        )
        mean_chars, constants = slot_stats.get(slot_index, (0.0, []))
        wrapper.record(
            nodes[index], bool(constants) and _hash(text, host) in constants, mean_chars
        )
    return wrapper.article_text(nodes[0])
