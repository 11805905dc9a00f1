"""Additive document fingerprints, implemented with native DataFrame operations.

Each paragraph is hashed to a high-dimensional vector, and a text's fingerprint is the lane-wise sum of
those vectors modulo 2**32. Fingerprints ignore paragraph order but count duplicates, and can be
updated incrementally when a paragraph is inserted or deleted, without rereading the rest of the text.

Each paragraph's lane values are small and zero-centred, so the vectors of different paragraphs are
nearly orthogonal and the cosine similarity of two fingerprints estimates the overlap of their texts.
Fingerprints resist accidental collisions but are not designed to resist collision attacks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.llm.columns import column, let, sanitise_text

NUM_LANES = 128
PARAGRAPH_BREAK = r"\r?\n"

_MODULUS = 2**32
_PARAGRAPH_BITS = 16


def fingerprint(text: Column, paragraph_break: str = PARAGRAPH_BREAK) -> Column:
    """Compute the fingerprint of a text as an array of `NUM_LANES` integers.

    The text is split on the `paragraph_break` regex, and empty paragraphs are ignored. A null or empty
    text has an all-zero fingerprint.
    """
    paragraphs = F.array_remove(F.split(sanitise_text(text), paragraph_break), "")

    def sum_lane(digests: Column, lane: Column) -> Column:
        def add_digest(total: Column, digest: Column) -> Column:
            # Force odd values: they are symmetric around zero, and it takes 2**32 copies of one to wrap to zero.
            return total + F.shiftright(
                F.xxhash64(lane, digest), 64 - _PARAGRAPH_BITS
            ).bitwiseOR(1)

        return F.aggregate(digests, F.lit(0).cast("long"), add_digest, _wrap_to_int32)

    return let(
        F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256))),
        lambda digests: F.transform(
            F.sequence(F.lit(1), F.lit(NUM_LANES)), lambda lane: sum_lane(digests, lane)
        ),
    )


def add_fingerprints(base: Column, delta: Column) -> Column:
    """Update the `base` fingerprint after inserting, at any position, paragraphs with fingerprint `delta`."""
    return F.zip_with(
        base, delta, lambda total, lane: _wrap_to_int32(total.cast("long") + lane)
    )


def subtract_fingerprints(base: Column, delta: Column) -> Column:
    """Update the `base` fingerprint after deleting paragraphs with fingerprint `delta`."""
    return F.zip_with(
        base, delta, lambda total, lane: _wrap_to_int32(total.cast("long") - lane)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the paragraph overlap of two texts from their fingerprints, on a scale from 0 to 1.

    This approximates the cosine similarity of their paragraph counts, with a standard error of at most
    0.09. Equal fingerprints score exactly 1, and an empty text scores 0 against any non-empty text.
    """

    def dot(first: Column, second: Column) -> Column:
        products = F.zip_with(first, second, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    cosine = F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    digits = F.transform(
        lanes,
        lambda lane: F.lpad(F.hex(lane.cast("long").bitwiseAND(_MODULUS - 1)), 8, "0"),
    )
    return F.lower(F.array_join(digits, ""))


def group_fingerprints(
    docs: DataFrame, keys: Sequence[str] = (), *, text_col: str = "text"
) -> DataFrame:
    """Return the `keys` and combined `fingerprint` of each group, or of the whole table if there are no keys.

    Two copies of a corpus have equal fingerprints if they contain the same paragraphs, regardless of how
    those are ordered or split into rows. Lanes are partially aggregated before the shuffle, so groups can
    be of any size. Null is a valid key, duplicate rows are all counted, and an empty table has an all-zero
    fingerprint.
    """
    aliases = [f"key_{i}" for i in range(len(keys))]
    hashed = docs.select(
        *map(column, keys), F.explode(F.array(fingerprint(column(text_col))))
    ).toDF(*aliases, "lanes")
    # Sum as decimals to avoid overflow in large groups.
    sums_sql = ", ".join(
        f"bigint(coalesce(sum(decimal(lanes[{lane}])), 0) % {_MODULUS})"
        for lane in range(NUM_LANES)
    )
    aggregated = hashed.groupBy(*aliases).agg(F.expr(f"array({sums_sql}) AS sums"))
    return aggregated.select(*aliases, F.transform("sums", _wrap_to_int32)).toDF(
        *keys, "fingerprint"
    )


def _wrap_to_int32(total: Column) -> Column:
    """Reduce a long modulo 2**32 to a signed 32-bit integer."""
    return F.shiftright(F.shiftleft(total, 32), 32).cast("int")
