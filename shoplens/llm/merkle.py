"""Merkle-tree fingerprints of documents.

A document is a tree: sections set apart by an empty line, paragraphs (lines) in a section, and
runs of a few words in a paragraph as leaves. A leaf ends after a longer word, so what is inserted
changes only the leaves beside it. The digest of a node covers the digests below it,
so equal roots mean equal texts, and where two trees differ they lead to the edit. Only built-in
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: What sets words apart. Only ASCII, since Java then tests characters with one table look-up.
_GAP = r"\x00-\x20,.;:!?"
#: A leaf: some short words, then one of five characters or more, with what sets it apart. Its
#: parts are bounded, so texts without gaps have leaves too.
LEAF = rf"(?:[^{_GAP}]{{1,4}}[{_GAP}]+){{0,8}}(?:[^{_GAP}]{{1,32}}[{_GAP}]*|[{_GAP}]+)"
#: Marks that end a leaf in scripts without spaces: the ideographic comma and full stop.
_MARKS = "、。"
#: Hexadecimal digits of a leaf's digest that a fingerprint lists.
LEAF_DIGITS = 8
ROOT_DIGITS = 64


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ""), 256)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: the digest of the root, then the leaves in their places.

    ``root/leaves-of-paragraph,leaves-of-paragraph/...``: a slash starts a section and a comma
    sets paragraphs apart. Equal texts have equal fingerprints. NULL counts as empty, and texts
    of any length are covered whole.
    """
    def runs(part: Column) -> Column:
        return F.regexp_extract_all(part, F.lit(LEAF), F.lit(0))

    def paragraph_leaves(paragraph: Column) -> Column:
        marked = paragraph.contains(_MARKS[0]) | paragraph.contains(_MARKS[1])
        parts = F.split(paragraph, f"(?<=[{_MARKS}])", -1)
        found = F.when(marked, F.flatten(F.transform(parts, runs))).otherwise(runs(paragraph))
        return F.transform(found, lambda leaf: F.sha2(leaf, 256))

    sections = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n\n", -1),
        lambda section: F.transform(F.split(section, "\n", -1), paragraph_leaves))

    def assembled(tree: Column) -> Column:
        root = _digest(F.transform(tree, lambda section: _digest(F.transform(section, _digest))))
        listed = F.array_join(F.transform(tree, lambda section: F.array_join(F.transform(
            section, lambda leaves: F.array_join(F.transform(
                leaves, lambda leaf: F.left(leaf, F.lit(LEAF_DIGITS))), "")), ",")), "/")
        return F.concat_ws("/", root, listed)

    # As the element of an array, the tree is built once for both uses.
    return F.element_at(F.transform(F.array(sections), assembled), 1)


def leaves(print_: Column) -> Column:
    """The distinct leaf digests of a fingerprint."""
    return F.array_distinct(F.regexp_extract_all(
        F.substr(print_, F.lit(ROOT_DIGITS + 1)), F.lit(f"[0-9a-f]{{{LEAF_DIGITS}}}"), F.lit(0)))


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are: 1 for equal roots, else the share of common leaves.

    The share is twice the common leaves over the leaves of both, and 0 when either has none.
    """
    def share(both: Column) -> Column:
        common = F.size(F.array_intersect(both["one"], both["other"]))
        return 2.0 * common / F.nullif(F.size(both["one"]) + F.size(both["other"]), F.lit(0))

    # As the element of an array, the leaves are extracted once for all uses.
    found = F.transform(F.array(F.struct(leaves(one).alias("one"), leaves(other).alias("other"))), share)
    root = lambda print_: F.left(print_, F.lit(ROOT_DIGITS))
    return F.when(root(one) == root(other), 1.0).otherwise(F.coalesce(found[0], F.lit(0.0)))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Where ``new`` has paragraphs that ``old`` lacks: array of (section, paragraph) from 0."""
    def sections(print_: Column) -> Column:
        listed = F.split(F.substr(print_, F.lit(ROOT_DIGITS + 2)), "/", -1)
        return F.transform(listed, lambda section: F.split(section, ",", -1))

    known = F.flatten(sections(old))
    return F.flatten(F.transform(sections(new), lambda section, s: F.filter(F.transform(
        section, lambda paragraph, p: F.when(~F.array_contains(known, paragraph), F.struct(
            s.alias("section"), p.alias("paragraph")))), lambda place: place.isNotNull())))
