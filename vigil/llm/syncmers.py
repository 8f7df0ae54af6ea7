"""Document fingerprints from closed syncmers, kept with their places in the text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.llm.tables import bound

#: Words of an anchor, and of the inner pieces that decide whether it is one.
WORDS, INNER = 5, 2
#: Bits for a place while anchors are searched, and for the distance to the anchor before in the result.
PLACE, GAP = 28, 4


def anchors(text: Column) -> Column:
    """All closed syncmers of a text in order: a 32-bit hash, then in the last hex digit the words since the one before.

    A run of five words is a closed syncmer if the smallest hash among its four two-word pieces
    belongs to the first or the last of them.  That depends on the run alone, so an edit changes
    only the anchors that it touches, and at most three words lie between two anchors.  The distances
    give every anchor's place.  A text of one to four words is a single anchor; a null or empty text, or
    one without words, has none.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")

    def from_words(h: Column) -> Column:
        pieces = F.transform(F.slice(h, 1, F.greatest(F.size(h) - 1, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + 1)))
        short = F.when(F.size(h) == 0, F.lit([]).cast("array<bigint>")).otherwise(
            F.array(packed(F.xxhash64(F.array_join(h.cast("array<string>"), " ")), GAP, F.lit(1))))
        return F.when(F.size(h) < WORDS, short).otherwise(bound(pieces, from_pieces))

    def from_pieces(p: Column) -> Column:
        last = WORDS - INNER  # place of the last piece in a run that starts at 0

        def anchor(x: Column, i: Column) -> Column:
            edge = F.least(x, F.get(p, i + last))
            inner = F.least(*(F.get(p, i + k) for k in range(1, last)))
            return F.when(edge <= inner, packed(F.xxhash64(x, F.get(p, i + 2), F.get(p, i + last)), PLACE, i))

        placed = F.filter(F.transform(F.slice(p, 1, F.size(p) - last), anchor), lambda h: h.isNotNull())
        place = lambda h: h.bitwiseAND((1 << PLACE) - 1)
        return bound(placed, lambda all_: F.transform(all_, lambda h, i: F.shiftleft(F.shiftright(h, PLACE), GAP).bitwiseOR(
            place(h) - F.coalesce(place(F.get(all_, i - 1)), F.lit(-1)))))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), from_words)


def packed(h: Column, bits: int, value: Column) -> Column:
    """The upper half of a hash, followed by ``value`` in ``bits`` bits."""
    return F.shiftleft(F.shiftrightunsigned(h, 32), bits).bitwiseOR(value.cast("long"))


def fingerprint(found: Column) -> Column:
    """``anchors`` as text: nine hex digits each, the last one the distance.  Equal texts have equal fingerprints."""
    return F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h), 9, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of common steps between anchors of two texts, given their ``anchors``: 0 to 1; two empty texts are alike.

    A step is an anchor, the distance to the next and that anchor.  Passages match wherever they stand,
    but only where anchors follow each other at the same distances.
    """
    steps = lambda found: bound(found, lambda all_: F.transform(all_, lambda h, i: F.xxhash64(F.shiftright(F.get(all_, i - 1), GAP), h)))

    def share(pair: Column) -> Column:
        return F.size(F.array_intersect(pair[0], pair[1])) / F.size(F.array_union(pair[0], pair[1]))

    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(bound(F.array(steps(a), steps(b)), share))
