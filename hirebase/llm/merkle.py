"""Fingerprints of texts as Merkle trees: text, sections, paragraphs, pieces.

A section ends at a blank line, a paragraph at a line break, a piece at the end
of a sentence.  Long sentences are cut where their own words or characters say
so, hence an insertion changes only the pieces around it; where none does, after
96 characters.  At the start of a text pieces end after 8 characters, so that
short texts have pieces to share, too.  Each node's digest is made from the
digests of its children, so equal roots mean equal texts, and where two trees
differ only the differing branches need a look.

The fingerprint is one string: the root's digest, a colon, and the tree below
it, where ``|`` divides sections, ``;`` divides paragraphs and every piece has
eight hexadecimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_END = r"(?<=\n\n)(?!\n)"
PARAGRAPH_END = r"(?<=\n)(?!\n)"
STOPS = ".!?\u3002\uff01\uff1f\uff0e\uff61\u0964\u0965\u061f\u06d4\u1362\u104b\u17d4"
# Java asks the parts of a character class one by one, so a range that settles most characters leads the rare ones.
NO_STOP = rf"[ @-\u061e[^{STOPS}]]"
FREQUENT = r"[\u0e40-\u4eff&&[\u4e00-\u4eff\u306e\u306f\u3092\u0e40-\u0e44]]"
# After words with certain last letters or of seven characters; in scripts without spaces after certain frequent characters.
CUT = rf"(?:(?=\s)(?<=[dry0-4]|\s\S{{7}})\s+|(?<={FREQUENT})\s*)"
PIECE = rf"{NO_STOP}{{24,95}}?{CUT}|{NO_STOP}{{1,96}}[{STOPS}]*\s*|[{STOPS}]+\s*"
OPENING_PIECE = rf"(?<=\A[\s\S]{{0,56}}){NO_STOP}{{1,8}}[{STOPS}]*\s*|" + PIECE
PIECE_DIGITS = 8


def with_fingerprint(docs: DataFrame, text: str, fingerprint: str) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as column ``fingerprint``, replacing one of that name.

    A NULL text has the fingerprint of the empty text.
    """
    sections = F.split(F.coalesce(F.col(text), F.lit("")), SECTION_END)
    pieces = F.transform(sections, lambda section, i: F.transform(
        F.split(section, PARAGRAPH_END), lambda paragraph, j: F.transform(F.regexp_extract_all(
            paragraph, F.when(i + j == 0, OPENING_PIECE).otherwise(PIECE), F.lit(0)), lambda piece: F.sha2(piece, 256))))
    root = F.sha2(F.array_join(F.transform("_pieces", lambda section: F.sha2(F.array_join(F.transform(
        section, lambda paragraph: F.sha2(F.array_join(paragraph, ""), 256)), ""), 256)), ""), 256)
    tree = F.array_join(F.transform("_pieces", lambda section: F.array_join(F.transform(
        section, lambda paragraph: F.array_join(F.transform(
            paragraph, lambda piece: F.substring(piece, 1, PIECE_DIGITS)), "")), ";")), "|")
    return (docs.withColumn("_pieces", pieces)
            .withColumn(fingerprint, F.concat(root, F.lit(":"), tree)).drop("_pieces"))


def root_of(fingerprint: Column) -> Column:
    """The root's digest."""
    return F.substring_index(fingerprint, ":", 1)


def pieces_of(fingerprint: Column) -> Column:
    """The distinct pieces' digests."""
    return F.array_distinct(F.regexp_extract_all(
        F.substring_index(fingerprint, ":", -1), F.lit(f"[0-9a-f]{{{PIECE_DIGITS}}}"), F.lit(0)))


def likeness(left: Column, right: Column) -> Column:
    """Share of pieces that two fingerprints have in common: 1 for equal texts, 0 for nothing shared."""
    shared = F.size(F.array_intersect(pieces_of(left), pieces_of(right)))
    total = F.size(pieces_of(left)) + F.size(pieces_of(right))
    return F.when(root_of(left) == root_of(right), 1.0).otherwise(2.0 * shared / F.greatest(total, F.lit(1)))


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Positions, from 0, of the paragraphs of ``right`` whose branch is not in ``left``."""
    def paragraphs(fingerprint: Column) -> Column:
        return F.split(F.substring_index(fingerprint, ":", -1), "[|;]")

    known = paragraphs(left)
    positions = F.transform(paragraphs(right), lambda branch, i: F.when(~F.array_contains(known, branch), i))
    return F.when(root_of(left) == root_of(right), F.array().cast("array<int>")).otherwise(F.array_compact(positions))
