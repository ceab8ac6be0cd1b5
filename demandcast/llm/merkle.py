"""Document fingerprinting with Merkle trees of four levels: root, sections, paragraphs and sentences.

Equal roots imply identical texts. When roots differ, sections and then paragraphs with matching digests are skipped,
and the remaining sentences locate the edits. Two versions can therefore be diffed using only their trees.

A paragraph is a single line. A section ends at a blank line, or after a paragraph whose digest is a multiple of
eight. These boundaries are content-defined, so inserting a paragraph affects only the section that contains it.
"""

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from demandcast.functions.columns import ColumnOrName, as_column

# The root is a full SHA-256 over untruncated digests. All other nodes store digests truncated to 64 bits.
_BRANCHES = pa.list_(
    pa.struct({"digest": pa.int64(), "first": pa.int32(), "end": pa.int32()})
)
_LEAVES = pa.list_(
    pa.struct({"digest": pa.int64(), "start": pa.int32(), "end": pa.int32()})
)
TREE = pa.struct(
    {
        "root": pa.string(),
        "sections": _BRANCHES,
        "paragraphs": _BRANCHES,
        "sentences": _LEAVES,
    }
)

_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
DIFFERENCE = pa.struct({"likeness": pa.float64(), "removed": _SPANS, "added": _SPANS})

# Domain separation: each level uses its own hash prefix, so text cannot be mistaken for a list of digests.
_AS_SENTENCE = b"\x00"
_AS_PARAGRAPH = b"\x01"
_AS_SECTION = b"\x02"
_AS_ROOT = b"\x03"
_PARAGRAPHS_PER_SECTION = 8
# Sentences are split on exactly one space and paragraphs on one newline, so the leaves uniquely determine the text.
_SENTENCE_GAP = re.compile(" (?<=[.!?] )")
_TREES_PER_BATCH = 256


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of each full text, and its root as ``fingerprint``. Null text is treated as empty.

    All rows, including duplicates, and all other columns are preserved. Existing columns with the same names as the
    outputs are overwritten. Does not trigger a shuffle.
    """
    return docs.withColumn("tree", merkle_tree("text")).withColumn(
        "fingerprint", col("tree.root")
    )


def merkle_tree(text: ColumnOrName) -> Column:
    """Build a text's Merkle tree: a hex-encoded ``root`` plus its ``sections``, ``paragraphs`` and ``sentences``.

    Each node holds a digest and an index range into the level below; for sentences, the range is in code points of the
    text. Null text produces the same tree as an empty string, which has a single empty sentence.
    """

    @arrow_udf(from_arrow_type(TREE))
    def build_trees(texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(offset, _TREES_PER_BATCH)
            for offset in range(0, len(texts), _TREES_PER_BATCH)
        )
        trees = [
            pa.array([_build_tree(text.as_py() or "") for text in batch], TREE)
            for batch in batches
        ]
        return pa.chunked_array(trees, TREE).combine_chunks()

    return build_trees(as_column(text))


def compare_trees(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the spans ``removed`` from the old text and ``added`` to the new one, and a ``likeness`` similarity score.

    The result is null if either tree is null. ``likeness`` is the fraction of both texts, including separators, covered
    by shared sentences. Moving a sentence or paragraph changes the root but produces no removed or added spans.
    Duplicate nodes are matched in document order.
    """

    @arrow_udf(from_arrow_type(DIFFERENCE))
    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_diff_trees, _unpack_trees(old_trees), _unpack_trees(new_trees))),
            DIFFERENCE,
        )

    return compare(as_column(old), as_column(new))


def _build_tree(text: str) -> tuple:
    root_hash = sha256(_AS_ROOT)
    section_hash = sha256(_AS_SECTION)
    sections = []
    paragraphs = []
    sentences = []
    section_start = 0
    end = -1
    for paragraph in text.split("\n"):
        leaves = []
        for sentence in _SENTENCE_GAP.split(paragraph):
            start, end = end + 1, end + 1 + len(sentence)
            leaves.append(sha256(_AS_SENTENCE + sentence.encode()).digest())
            sentences.append((_truncate_digest(leaves[-1]), start, end))
        digest = sha256(_AS_PARAGRAPH + b"".join(leaves)).digest()
        paragraphs.append(
            (_truncate_digest(digest), len(sentences) - len(leaves), len(sentences))
        )
        section_hash.update(digest)
        if (
            digest[-1] % _PARAGRAPHS_PER_SECTION == 0
            or not paragraph.strip()
            or end == len(text)
        ):
            root_hash.update(section_hash.digest())
            sections.append(
                (
                    _truncate_digest(section_hash.digest()),
                    section_start,
                    len(paragraphs),
                )
            )
            section_hash = sha256(_AS_SECTION)
            section_start = len(paragraphs)
    return root_hash.hexdigest(), sections, paragraphs, sentences


def _truncate_digest(digest: bytes) -> int:
    return int.from_bytes(digest[:8], signed=True)


def _unpack_trees(trees: pa.StructArray) -> Iterator[tuple]:
    """Convert trees to tuples via NumPy, since Arrow's built-in conversion allocates a dict for every node."""

    def unpack_level(level: pa.ListArray) -> Iterator[list[tuple]]:
        fields = [field.to_numpy() for field in level.values.flatten()]
        for start, end in pairwise(level.offsets.to_numpy().tolist()):
            yield list(zip(*[field[start:end].tolist() for field in fields]))

    roots, *levels = trees.flatten()
    return zip(roots.to_pylist(), *map(unpack_level, levels))


def _diff_trees(old: tuple, new: tuple) -> tuple | None:
    (old_root, old_nodes, *old_levels), (new_root, new_nodes, *new_levels) = old, new
    if old_root is None or new_root is None:
        return None
    if old_root == new_root:
        return 1.0, [], []
    for old_level, new_level in zip(old_levels, new_levels):
        old_nodes, new_nodes = _children(
            _unmatched(old_nodes, new_nodes), old_level
        ), _children(_unmatched(new_nodes, old_nodes), new_level)
    removed = _spans(_unmatched(old_nodes, new_nodes))
    added = _spans(_unmatched(new_nodes, old_nodes))
    changed_length = sum(end + 1 - start for start, end in removed + added)
    total_length = sum(sentences[-1][2] + 1 for *_, sentences in (old, new))
    return 1 - changed_length / total_length, removed, added


def _children(nodes: Iterator[tuple], child_level: list[tuple]) -> list[tuple]:
    return [child for _, start, end in nodes for child in child_level[start:end]]


def _unmatched(nodes: list[tuple], other_nodes: list[tuple]) -> Iterator[tuple]:
    """Yield the multiset difference of ``nodes`` and ``other_nodes``, compared by digest."""
    digest_counts = Counter(other[0] for other in other_nodes)
    for node in nodes:
        if digest_counts.get(node[0]):
            digest_counts[node[0]] -= 1
        else:
            yield node


def _spans(sentences: Iterator[tuple]) -> list[tuple[int, int]]:
    spans = []
    for _, start, end in sentences:
        if spans and spans[-1][1] + 1 == start:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans
