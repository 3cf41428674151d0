"""Document fingerprints: a Merkle tree over the sections, paragraphs and sentences of a text.

Every sentence has a digest, and every paragraph, section and text the digest of
its parts' digests. Equal roots mean equal texts. Where roots differ, only the
branches that differ need a look to find the edits. All of it is built from
Spark's own functions.

Sections are parted by blank lines, paragraphs by line breaks. A sentence ends
with white space after `.`, `!`, `?` or their full-width forms, and after 400
characters at the latest; the sentences put together are the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_BREAK = r"(?<=\n\n)(?!\n)"
PARAGRAPH_BREAK = r"(?<=\n)"
SENTENCE = r"(?s).{1,400}?(?:(?<=[.!?。！？])\s+|\z)|.{1,400}"


def _node(digests: Column, parts: Column, name: str) -> Column:
    return F.struct(F.sha2(F.array_join(digests, ","), 256).alias("digest"), parts.alias(name))


def merkle_tree(text: Column) -> Column:
    """The tree of a text: a struct of `digest` and `sections`, these of `digest` and `paragraphs`, and so on.

    A sentence is a string of its length in characters, a colon and its SHA-256.
    A null text has the tree of the empty text.
    """
    def sentences(paragraph: Column) -> Column:
        found = F.regexp_extract_all(paragraph, F.lit(SENTENCE), F.lit(0))
        return F.transform(found, lambda s: F.concat(F.length(s).cast("string"), F.lit(":"), F.sha2(s, 256)))

    def paragraphs(section: Column) -> Column:
        return F.transform(F.transform(F.split(section, PARAGRAPH_BREAK), sentences), lambda s: _node(s, s, "sentences"))

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_BREAK), paragraphs)
    return _whole(F.transform(sections, lambda p: _node(p["digest"], p, "paragraphs")))


def _whole(sections: Column) -> Column:
    # An array of one element, transformed, so that the sections are computed once.
    return F.transform(F.array(sections), lambda s: _node(s["digest"], s, "sections"))[0]


def _characters(sentences: Column) -> Column:
    return F.aggregate(sentences, F.lit(0).cast("long"), lambda n, s: n + F.substring_index(s, ":", 1).cast("long"))


def _sentences(tree: Column) -> Column:
    return F.array_distinct(F.flatten(F.flatten(F.transform(tree["sections"], lambda s: s["paragraphs"]["sentences"]))))


def likeness(one: Column, other: Column) -> Column:
    """The share of their characters, 0 to 1, that two trees have in common sentences.

    Equal texts give 1. A sentence that a text repeats counts once.
    """
    a, b = _sentences(one), _sentences(other)
    share = 2.0 * _characters(F.array_intersect(a, b)) / (_characters(a) + _characters(b))
    return F.when(one["digest"] == other["digest"], 1.0).otherwise(F.least(share, F.lit(1.0)))


def first_difference(one: Column, other: Column) -> Column:
    """Where two texts begin to differ: numbers from 1 of the section, the paragraph in it and the sentence in that.

    Each level is compared by its digests, and only the first branch that differs
    is entered. Null for equal texts; where one text ends, the number is that of
    the part it lacks.
    """
    def gap(a: Column, b: Column) -> Column:
        same = F.zip_with(F.coalesce(a, F.array().cast("array<string>")), F.coalesce(b, F.array().cast("array<string>")), lambda x, y: x.eqNullSafe(y))
        return F.greatest(F.array_position(same, False), F.lit(1)).cast("int")

    section = gap(one["sections"]["digest"], other["sections"]["digest"])
    a, b = (F.get(t["sections"], section - 1)["paragraphs"] for t in (one, other))
    paragraph = gap(a["digest"], b["digest"])
    a, b = (F.get(p, paragraph - 1)["sentences"] for p in (a, b))
    place = F.struct(section.alias("section"), paragraph.alias("paragraph"), gap(a, b).alias("sentence"))
    return F.when(one["digest"] != other["digest"], place)


def fingerprint_versions(texts: DataFrame, text: str = "text", edited: str = "edited", following: str = "following") -> DataFrame:
    """Fingerprints of a text and its edited version, and how much the text is like that and like the text that follows.

    Adds `n_chars`, `edited_sha256`, `fingerprint`, `edited_fingerprint`,
    `near_edited`, `near_next` and `edited_at` (see `first_difference`) in place of
    the three texts; columns of these names are replaced. Null texts count as empty.
    """
    made = ("n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "edited_at")
    kept = [F.col(f"`{c}`") for c in texts.columns if c.lower() not in {*made, text.lower(), edited.lower(), following.lower()}]
    trees = texts.select(
        *kept,
        F.coalesce(F.length(text), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce(edited, F.lit("")), 256).alias("edited_sha256"),
        *[merkle_tree(F.col(c)).alias(f"tree of {i}") for i, c in enumerate((text, edited, following))],
    )
    own, new, after = (F.col(f"tree of {i}") for i in range(3))
    return trees.select(
        *kept, "n_chars", "edited_sha256", own["digest"].alias("fingerprint"), new["digest"].alias("edited_fingerprint"),
        likeness(own, new).alias("near_edited"), likeness(own, after).alias("near_next"), first_difference(own, new).alias("edited_at"),
    )
