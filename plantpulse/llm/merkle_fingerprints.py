"""Merkle fingerprints of documents: equality by root, edits by differing branches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_PARAGRAPHS = 8
# Leaves are pieces of a paragraph; a text begins with finer ones, so short texts have several.
LEAF_CHARS, OPENING_CHARS, OPENING_LEAF_CHARS = 32, 64, 4

# Hexadecimal digits of a node, and of a leaf as the fingerprint shows it.
_NODE, _LEAF = 16, 8
_REST = 2**31 - 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out only once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _node(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(F.xxhash64(value))), _NODE, "0")


def _nodes(branches: Column) -> Column:
    return F.array_join(F.transform(branches, lambda b: F.substring(b, 1, _NODE)), "")


def _pieces(text: Column, chars: int) -> Column:
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{chars}}}"), F.lit(0))


def _paragraph(text: Column, number: Column) -> Column:
    """Node of a paragraph, made of its leaves' hashes, followed by the leaves."""
    opening = F.concat(_pieces(F.substring(text, 1, OPENING_CHARS), OPENING_LEAF_CHARS),
                       _pieces(F.substring(text, OPENING_CHARS + 1, _REST), LEAF_CHARS))
    leaves = F.transform(F.when(number == 0, opening).otherwise(_pieces(text, LEAF_CHARS)), _node)
    return _once(leaves, lambda hashes: F.concat(
        _node(F.array_join(hashes, "")), F.array_join(F.transform(hashes, lambda h: F.substring(h, 1, _LEAF)), "")))


def merkle_tree(text: Column) -> Column:
    """The sections of a text's tree, each with its whole branch; null counts as empty.

    Every level is hashed from the one below: the root from all sections, a section from up
    to eight paragraphs (lines), and a paragraph from its leaves, which are short pieces of its
    text. An edit changes one leaf and the nodes above it. A section is one string: its
    node, then its paragraphs, each with its own node and its leaves.
    """
    def section(paragraphs: Column) -> Column:
        return F.concat_ws(" ", _node(_nodes(paragraphs)), F.array_join(paragraphs, " "))

    return _once(F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), _paragraph), lambda paragraphs: F.transform(
        F.sequence(F.lit(1), F.size(paragraphs), F.lit(SECTION_PARAGRAPHS)),
        lambda i: _once(F.slice(paragraphs, i, SECTION_PARAGRAPHS), section)))


def fingerprint_text(tree: Column) -> Column:
    """A tree as one string: the root, then all branches; equal texts give equal strings."""
    return F.concat_ws(":", F.md5(_nodes(tree)), F.array_join(tree, ":"))


def _paragraphs(sections: Column) -> Column:
    return F.flatten(F.transform(sections, lambda s: F.split(F.substring(s, _NODE + 2, _REST), " ")))


def _leaves(paragraphs: Column) -> Column:
    return F.flatten(F.transform(paragraphs, lambda p: _pieces(F.substring(p, _NODE + 1, _REST), _LEAF)))


def likeness(left: Column, right: Column) -> Column:
    """How much of two trees is the same: 1 for equal texts, 0 if no leaf is.

    Equal branches are left out, level by level; what differs is the share of distinct leaves that
    only one of the trees has, of the tree where that share is larger.
    """
    def only(a: Column, b: Column) -> Column:
        paragraphs, others = _paragraphs(F.array_except(a, b)), _paragraphs(F.array_except(b, a))
        apart = F.array_except(_leaves(F.array_except(paragraphs, others)), _leaves(F.array_except(others, paragraphs)))
        return F.size(apart) / F.greatest(F.lit(1), F.size(F.array_distinct(_leaves(_paragraphs(a)))))

    blank = F.size(_leaves(_paragraphs(left))) * F.size(_leaves(_paragraphs(right))) == 0
    return F.when(left == right, 1.0).when(blank, 0.0).otherwise(1 - F.greatest(only(left, right), only(right, left)))


def changed_sections(left: Column, right: Column) -> Column:
    """Numbers (from 0) of the sections in which two trees differ."""
    both = F.arrays_zip(left.alias("a"), right.alias("b"))
    marked = F.transform(both, lambda s, i: F.when(~s["a"].eqNullSafe(s["b"]), i))
    return F.filter(marked, lambda i: i.isNotNull())


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint documents and their edited versions, and say how alike they are.

    ``versions`` has ``doc_id, text, edited, other``: a text, its edited version, and another text
    to compare it with. Returns per row ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, changed_sections``; ``near_next`` is the likeness to
    the other text and the sections are those that the edit changed. Null texts are empty.
    Each row is judged alone, so null and repeated ids change nothing.
    """
    texts = versions.select("doc_id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited", "other")])
    # Trees are used several times; a one-row generator keeps them from being worked out again.
    trees = texts.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                         F.inline(F.array(F.struct(*[merkle_tree(F.col(c)).alias(c) for c in ("text", "edited", "other")]))))
    tree, edited, other = F.col("text"), F.col("edited"), F.col("other")
    return trees.select("doc_id", "n_chars", "edited_sha256", fingerprint_text(tree).alias("fingerprint"),
                        fingerprint_text(edited).alias("edited_fingerprint"), likeness(tree, edited).alias("near_edited"),
                        likeness(tree, other).alias("near_next"), changed_sections(tree, edited).alias("changed_sections"))
