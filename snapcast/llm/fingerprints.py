"""Merkle trees over the sections and paragraphs of texts.

A text splits into sections at blank lines, into paragraphs at line ends, and into
leaves of up to eight words. Leaves end at words chosen by their own hash, so an edit changes
only the leaves around it; the first words of a paragraph are a leaf each. A paragraph has the SHA-256 of its text, every node above that
of its children, so equal roots mean equal texts; where roots differ, only branches that
differ need a look to find the edit. Leaves have short codes, which serve the likeness only.

- Null text is an empty text; equal texts always have equal trees.
- Everything is a column expression: rows, extra columns and repeated rows stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words that are a leaf of their own at the start of a paragraph, so short ones have leaves to compare.
SINGLE = 16
#: One in so many words ends a leaf after that.
ENDS = 4
#: Up to eight words, to the next end mark (a control character put in after words).
LEAF = r"[^\s\x01]+(?:\s[^\s\x01]+){0,7}"


def merkle_tree(text: Column) -> Column:
    """struct(root, sections: array of (hash, paragraphs: array of (hash, leaves)))."""

    def paragraph(line: Column) -> Column:
        marked = F.transform(F.regexp_extract_all(line, F.lit(r"\S+"), F.lit(0)), lambda word, i: F.when(
            (i < SINGLE) | (F.crc32(word) % ENDS == 0), F.concat(word, F.lit("\x01"))).otherwise(word))
        leaves = F.transform(F.regexp_extract_all(F.array_join(marked, " "), F.lit(LEAF), F.lit(0)), F.crc32)
        return F.struct(F.sha2(line, 256).alias("hash"), leaves.alias("leaves"))

    def section(part: Column) -> Column:
        paragraphs = F.transform(F.split(part, "\n"), paragraph)
        return F.transform(F.array(paragraphs), lambda p: F.struct(F.sha2(F.array_join(p["hash"], ""), 256).alias("hash"), p.alias("paragraphs")))[0]

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section)
    return F.transform(F.array(sections), lambda s: F.struct(
        F.sha2(F.array_join(s["hash"], ""), 256).alias("root"), s.alias("sections")))[0]


def leaves_of(tree: Column) -> Column:
    """The leaves of a tree, each as often as it occurs."""
    return F.flatten(F.transform(tree["sections"], lambda s: F.flatten(s["paragraphs"]["leaves"])))


def fingerprint(tree: Column) -> Column:
    """The tree in text form: root, then the leaves of each paragraph."""
    paragraphs = F.flatten(F.transform(tree["sections"], lambda s: s["paragraphs"]["leaves"]))
    return F.concat_ws("/", tree["root"], F.array_join(F.transform(
        paragraphs, lambda p: F.array_join(F.transform(p, lambda x: F.lpad(F.hex(x), 8, "0")), "")), "."))


def likeness(root: Column, leaves: Column, other_root: Column, other_leaves: Column) -> Column:
    """Share of leaves that two trees have in common, repeated ones counted as often as both have
    them: 1 for equal roots, 0 without a common leaf."""
    # Codes doubled, plus one for the other tree: sorted, equal leaves of both stand together.
    both = F.sort_array(F.concat(F.transform(leaves, lambda x: x * 2), F.transform(other_leaves, lambda x: x * 2 + 1)))

    def step(state: Column, x: Column) -> Column:
        leaf, side = F.shiftright(x, 1), F.lit(1) - 2 * x.bitwiseAND(F.lit(1))
        same = leaf == state["leaf"]
        return F.struct(leaf.alias("leaf"), (F.when(same, state["over"]).otherwise(F.lit(0)) + side).alias("over"),
                        (state["apart"] + F.when(same, F.lit(0)).otherwise(F.abs(state["over"]))).alias("apart"))

    zero = F.lit(0).cast("long")
    start = F.struct(F.lit(-1).cast("long").alias("leaf"), zero.alias("over"), zero.alias("apart"))
    apart = F.aggregate(both, start, step, lambda s: s["apart"] + F.abs(s["over"]))
    return F.when(root == other_root, F.lit(1.0)).otherwise((F.size(both) - apart) / F.greatest(F.size(both), F.lit(1))).cast("double")


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """(section, paragraph) numbers in ``other`` of paragraphs that ``tree`` lacks; sections found
    whole in ``tree`` are passed over."""
    known = F.flatten(F.transform(tree["sections"], lambda s: s["paragraphs"]["hash"]))

    def within(section: Column, i: Column) -> Column:
        numbered = F.transform(section["paragraphs"]["hash"], lambda h, j: F.struct(i.alias("section"), j.alias("paragraph"), h.alias("hash")))
        return F.when(F.array_contains(tree["sections"]["hash"], section["hash"]), F.slice(numbered, 1, 0)).otherwise(
            F.filter(numbered, lambda p: ~F.array_contains(known, p["hash"])))

    return F.transform(F.flatten(F.transform(other["sections"], within)), lambda p: F.struct(p["section"], p["paragraph"]))
