"""Merkle tree fingerprints with four levels: document, section, paragraph and sentence.

Each line is a paragraph. A section ends at an empty line or at a content-defined boundary (about
one paragraph in eight, chosen by hash), so an insertion leaves other sections' hashes unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    min_by,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from cohortlens.llm.frames import bind, to_keyed_documents

# Split long sentences every 256 code points, so unpunctuated text also produces many leaves.
_SENTENCE = r"(?s).{1,256}?(?:(?<=[.!?] )|\z)|.{256}"
_DIGEST_CHARS = 64
# Two of the sixteen possible leading hex digits sort below this threshold.
_SECTION_BOUNDARY_THRESHOLD = "2"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Compute ``doc_id, fingerprint, tree`` for every input row, without a shuffle.

    The fingerprint is the `merkle_tree` root hash, so two match if and only if the texts are equal.
    Null text is treated as empty. Null and duplicate ids pass through, other columns are ignored,
    and empty input produces an empty result.
    """
    trees = to_keyed_documents(docs).select(
        "doc_id", merkle_tree(col("text")).alias("tree")
    )
    return trees.select("doc_id", col("tree.hash").alias("fingerprint"), "tree")


def merkle_tree(text: Column) -> Column:
    """Build a text's tree: ``{hash, sections: [{hash, paragraphs: [{hash, number, sentences}]}]}``.

    Hashes are hex-encoded SHA-256. A sentence is stored as its hash followed by its length in code
    points.
    """
    paragraphs = transform(split(coalesce(text, lit("")), "\n"), _build_paragraph_node)
    return _build_node("sections", bind(paragraphs, _build_sections))


def tree_similarity(left: Column, right: Column) -> Column:
    """Compute the length-weighted Dice coefficient of two trees' distinct sentences.

    The root counts as one extra code point, so the result is 1 if and only if the texts are equal.
    """

    def dice_coefficient(pair: Column) -> Column:
        shared_length = _total_length(array_intersect(pair[0], pair[1]))
        return 2 * shared_length / (_total_length(pair[0]) + _total_length(pair[1]) + 2)

    leaves = array(_distinct_sentences(left), _distinct_sentences(right))
    return when(left["hash"] == right["hash"], 1.0).otherwise(
        bind(leaves, dice_coefficient)
    )


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """Return zero-based indices of paragraphs in ``tree`` added or edited relative to ``other``.

    Equal root hashes short-circuit the comparison, and sections present in both trees are skipped.
    Moving or repeating a paragraph changes the root hash but is not reported.
    """

    def candidate_paragraphs(source: Column, reference: Column) -> Column:
        return flatten(
            _unmatched_nodes(source["sections"], reference["sections"])["paragraphs"]
        )

    changed = sort_array(
        _unmatched_nodes(
            candidate_paragraphs(tree, other), candidate_paragraphs(other, tree)
        )["number"]
    )
    return when(tree["hash"] != other["hash"], changed).otherwise(
        array().cast("array<int>")
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two results of `fingerprint_documents` by id, without needing the texts.

    Returns ``doc_id, likeness, removed, added`` for each id whose root hashes differ; the last two
    are the `changed_paragraphs` of each side. A document missing from one side is compared with an
    empty text. Null ids are excluded. Duplicate ids are deduplicated by keeping the tree with the
    smallest root hash.
    """

    def deduplicate_trees(trees: DataFrame, name: str) -> DataFrame:
        trees_with_id = trees.filter("doc_id IS NOT NULL")
        return trees_with_id.groupBy("doc_id").agg(
            min_by("tree", "fingerprint").alias(name)
        )

    empty_tree = merkle_tree(lit(""))
    pairs = deduplicate_trees(before, "old").join(
        deduplicate_trees(after, "new"), "doc_id", "full"
    )
    pairs = pairs.withColumns(
        {name: coalesce(name, empty_tree) for name in ("old", "new")}
    )
    old, new = col("old"), col("new")
    return pairs.filter(old["hash"] != new["hash"]).select(
        "doc_id",
        tree_similarity(old, new).alias("likeness"),
        changed_paragraphs(old, new).alias("removed"),
        changed_paragraphs(new, old).alias("added"),
    )


def _digest(level: str, hashes: Column) -> Column:
    """Hash the child hashes, prefixed with the level name to prevent collisions across levels."""
    return sha2(concat_ws(",", lit(level), hashes), 256).alias("hash")


def _build_node(level: str, children: Column) -> Column:
    return bind(
        children,
        lambda nodes: struct(_digest(level, nodes["hash"]), nodes.alias(level)),
    )


def _build_paragraph_node(text: Column, number: Column) -> Column:
    def build_struct(leaves: Column) -> Column:
        digest = _digest("sentences", leaves)
        return struct(digest, number.alias("number"), leaves.alias("sentences"))

    return bind(
        transform(regexp_extract_all(text, lit(_SENTENCE), 0), _build_sentence_leaf),
        build_struct,
    )


def _build_sentence_leaf(text: Column) -> Column:
    return concat(sha2(text, 256), length(text).cast("string"))


def _build_sections(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        return (
            (paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD)
            | (size(paragraph["sentences"]) == 0)
            | (paragraph["number"] == size(paragraphs) - 1)
        )

    def split_sections(end_indices: Column) -> Column:
        def build_section(last: Column, i: Column) -> Column:
            first = coalesce(get(end_indices, i - 1) + 1, lit(0))
            return _build_node(
                "paragraphs", F.slice(paragraphs, first + 1, last - first + 1)
            )

        return transform(end_indices, build_section)

    return bind(F.filter(paragraphs, is_section_end)["number"], split_sections)


def _unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Anti-join ``nodes`` with ``other_nodes`` on hash in one sort, keeping the first per hash."""

    def tag_side(side: Column, is_left: bool) -> Column:
        return transform(
            side,
            lambda n: struct(
                n["hash"].alias("hash"), lit(is_left).alias("mine"), n.alias("node")
            ),
        )

    def filter_unmatched(merged: Column) -> Column:
        def is_first_unmatched(entry: Column, i: Column) -> Column:
            return entry["mine"] & ~entry["hash"].eqNullSafe(get(merged, i - 1)["hash"])

        return F.filter(merged, is_first_unmatched)["node"]

    return bind(
        sort_array(concat(tag_side(other_nodes, False), tag_side(nodes, True))),
        filter_unmatched,
    )


def _distinct_sentences(tree: Column) -> Column:
    return array_distinct(flatten(flatten(tree["sections"]["paragraphs"])["sentences"]))


def _total_length(sentences: Column) -> Column:
    def add_length(total: Column, leaf: Column) -> Column:
        return total + substr(leaf, lit(_DIGEST_CHARS + 1)).cast("long")

    return aggregate(sentences, lit(0).cast("long"), add_length)
