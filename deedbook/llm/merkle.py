"""Document fingerprints as Merkle trees of sections, paragraphs and sentences.

The leaves cover every character, so two root hashes are equal exactly when the texts are equal.
Edits are located by traversing only the branches that differ, without reading the original texts.

Each line is a paragraph. A section ends at a blank line or at a boundary chosen by paragraph digest
(content-defined chunking), so insertions do not shift sections even in texts without blank lines.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from hashlib import sha256
from typing import NotRequired, TypedDict

import pyarrow as pa
from pyspark.sql import DataFrame

from deedbook.llm.tables import select_texts, sanitize_text
from deedbook.llm.tasks import map_columns
from deedbook.operators.grouping import first_row_per_group
from deedbook.operators.skew import salted_join

_PARAGRAPH_PATTERN = re.compile(r"[^\n]*\n|[^\n]+")
_SENTENCE_PATTERN = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")
_PARAGRAPHS_PER_SECTION = 8
# Domain separation: distinct hash prefixes prevent collisions between leaves and branches.
_LEAF, _BRANCH = b"\x00", b"\x01"


def _node_type(depth: int) -> str:
    children = f", children: ARRAY<{_node_type(depth - 1)}>" if depth else ""
    return f"STRUCT<digest: BINARY, length: BIGINT{children}>"


_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
TREE_TYPE = _node_type(3)
DIFFERENCE_TYPE = f"STRUCT<root: STRING, likeness: DOUBLE, removed: {_SPANS_TYPE}, added: {_SPANS_TYPE}>"


class Node(TypedDict):
    digest: bytes
    length: int
    children: NotRequired[list["Node"]]


# (text offset, node) pairs for a single tree level.
PositionedNodes = list[tuple[int, Node]]


def _build_parent_node(children: list[Node]) -> Node:
    digest = sha256(
        _BRANCH + b"".join([child["digest"] for child in children])
    ).digest()
    length = sum([child["length"] for child in children])
    return {"digest": digest, "length": length, "children": children}


def _build_paragraph_node(line: str) -> Node:
    return _build_parent_node(
        [
            {
                "digest": sha256(_LEAF + sentence.encode()).digest(),
                "length": len(sentence),
            }
            for sentence in _SENTENCE_PATTERN.findall(line)
        ]
    )


def build_tree(
    text: str, build_paragraph: Callable[[str], Node] = _build_paragraph_node
) -> Node:
    sections = [[]]
    for line in _PARAGRAPH_PATTERN.findall(text):
        sections[-1].append(node := build_paragraph(line))
        if line.isspace() or node["digest"][0] % _PARAGRAPHS_PER_SECTION == 0:
            sections.append([])
    return _build_parent_node(
        [_build_parent_node(section) for section in sections if section]
    )


def _iter_unmatched(
    nodes: PositionedNodes, other_nodes: PositionedNodes
) -> Iterator[tuple[int, Node]]:
    digest_counts = Counter([node["digest"] for _, node in other_nodes])
    for start, node in nodes:
        if digest_counts[node["digest"]]:
            digest_counts[node["digest"]] -= 1
        else:
            yield start, node


def _iter_children(nodes: PositionedNodes) -> Iterator[tuple[int, Node]]:
    for start, node in nodes:
        for child in node["children"]:
            yield start, child
            start += child["length"]


def _merge_leaf_spans(leaves: PositionedNodes) -> list[tuple[int, int]]:
    spans = []
    for start, leaf in leaves:
        span_start = spans.pop()[0] if spans and spans[-1][1] == start else start
        spans.append((span_start, start + leaf["length"]))
    return spans


def difference(old: Node, new: Node) -> dict:
    """Return the diff between the `old` and `new` trees as a `DIFFERENCE_TYPE` value.

    `removed` and `added` are the spans found only in the old or only in the new text, as code point
    offsets with exclusive ends. `likeness` is the fraction of both texts outside those spans. It is
    1 for identical texts, including empty ones, and for texts whose parts were only reordered.
    """
    left, right = [(0, old)], [(0, new)]
    for _ in ("sections", "paragraphs", "sentences"):
        left, right = list(_iter_children(left)), list(_iter_children(right))
        left, right = list(_iter_unmatched(left, right)), list(
            _iter_unmatched(right, left)
        )
    changed_length = sum(leaf["length"] for _, leaf in left + right)
    return {
        "root": new["digest"].hex(),
        "likeness": 1 - changed_length / max(old["length"] + new["length"], 1),
        "removed": _merge_leaf_spans(left),
        "added": _merge_leaf_spans(right),
    }


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the hex `root` hash and the full `tree`, to store with a corpus snapshot.

    Null texts are treated as empty.
    """

    def fingerprint_batch(texts: pa.Array) -> Sequence:
        trees = [build_tree(text) for text in texts.to_pylist()]
        return [tree["digest"].hex() for tree in trees], trees

    return map_columns(
        select_texts(docs),
        ["text"],
        fingerprint_batch,
        f"root STRING, tree {TREE_TYPE}",
    )


def locate_edits(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the `difference` for each document whose root changed between two fingerprint tables.

    Documents with a null `doc_id` or present in only one table are omitted. `before_df` is
    deduplicated by `doc_id`, keeping the lowest root.
    """
    deduplicated_df = first_row_per_group(
        before_df.select("doc_id", "root", "tree"), ["doc_id"], "root"
    )
    joined_df = salted_join(
        after_df.select("doc_id", "root", "tree"),
        deduplicated_df.toDF("doc_id", "old_root", "old_tree"),
        ["doc_id"],
        spread_by="root",
    )

    def diff_batch(old_trees: pa.Array, new_trees: pa.Array) -> Sequence:
        return [list(map(difference, old_trees.to_pylist(), new_trees.to_pylist()))]

    changed_df = joined_df.filter("root <> old_root").select(
        "doc_id", "old_tree", "tree"
    )
    edits_df = map_columns(
        changed_df, ["old_tree", "tree"], diff_batch, f"edit {DIFFERENCE_TYPE}"
    )
    return edits_df.select("doc_id", "edit.*")


def compare_versions(
    df: DataFrame, version_cols: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Diff `text` against each of the `version_cols` in the same row, without storing the trees.

    The result contains `keep_cols`, the `root` of `text`, and each version column replaced by its
    `difference` from `text`. Null texts are treated as empty.
    """

    def diff_batch(texts: pa.Array, *versions: pa.Array) -> Sequence:
        # Versions share most of their paragraphs, so cache paragraph hashes within each batch.
        build_paragraph = cache(_build_paragraph_node)
        trees = [build_tree(text, build_paragraph) for text in texts.to_pylist()]
        columns = [[tree["digest"].hex() for tree in trees]]
        for version in versions:
            version_trees = (
                build_tree(text, build_paragraph) for text in version.to_pylist()
            )
            columns.append(list(map(difference, trees, version_trees)))
        return columns

    input_cols = ["text", *version_cols]
    output_schema = ", ".join(
        ["root STRING", *(f"`{name}` {DIFFERENCE_TYPE}" for name in version_cols)]
    )
    texts_df = df.select(
        *keep_cols, *(sanitize_text(name).alias(name) for name in input_cols)
    )
    return map_columns(texts_df, input_cols, diff_batch, output_schema)
