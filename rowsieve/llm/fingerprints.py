"""Homomorphic fingerprints of a text's multiset of paragraphs, with built-in functions only.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo 2**16 in every lane. So
the order of paragraphs doesn't matter, their number of repeats does, and an edit costs only the paragraphs that it
touches. See Bellare and Micciancio, "A new paradigm for collision-free hashing" (Eurocrypt 1997).

The first lanes are uniform, and make equal fingerprints of different multisets vanishingly unlikely, though not
impossible to forge. In the others a paragraph adds or subtracts the root of its length. That makes them a random
projection of the multiset, from which the likeness of two texts can be read without the texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.arrays import total, bind_once

MODULUS = 1 << 16
_UNIFORM_LANES = 16
_SIGN_HASHES = 2
_HASH_BITS = 64
_SIGNED_LANES = _SIGN_HASHES * _HASH_BITS
LANES = _UNIFORM_LANES + _SIGNED_LANES


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text``.

    Null and empty texts have no paragraphs and a fingerprint of zeros, and texts of any length are read whole. Every
    row is kept, repeated ones too, and an empty table stays empty. Other columns pass through, unless they have the
    added name.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as an array of ``LANES`` integers. A paragraph is a line that isn't empty."""
    return _apply_modulus(_sum_paragraph_vectors(text))


def insert(fingerprinted: Column, text: Column) -> Column:
    """The fingerprint after adding the paragraphs of ``text``."""
    return combine_fingerprints(fingerprinted, _sum_paragraph_vectors(text))


def delete(fingerprinted: Column, text: Column) -> Column:
    """The fingerprint after removing the paragraphs of ``text``."""
    return _apply_modulus(
        F.zip_with(fingerprinted, _sum_paragraph_vectors(text), lambda a, b: a - b)
    )


def combine_fingerprints(one: Column, other: Column) -> Column:
    """The fingerprint of two texts together."""
    return _apply_modulus(F.zip_with(one, other, lambda a, b: a + b))


def estimate_similarity(one: Column, other: Column) -> Column:
    """Estimate the share of two texts' characters that lie in common paragraphs, from their fingerprints.

    It is the cosine of the projections, cut off at 0. Equal multisets give exactly 1; otherwise the standard error is
    at most 0.09.
    """

    def projection(lanes: Column) -> Column:
        signed = F.slice(lanes, _UNIFORM_LANES + 1, _SIGNED_LANES)
        return F.transform(
            signed,
            lambda lane: (lane.bitwiseXOR(MODULUS // 2) - MODULUS // 2).cast("long"),
        )

    def cosine(pair: Column) -> Column:
        ab, aa, bb = (
            total(F.zip_with(pair[i], pair[j], lambda a, b: a * b))
            for i, j in ((0, 1), (0, 0), (1, 1))
        )
        return F.least(
            F.greatest(F.try_divide(ab, F.sqrt(aa) * F.sqrt(bb)), F.lit(0.0)),
            F.lit(1.0),
        )

    return F.when(one == other, 1.0).otherwise(
        bind_once(F.array(projection(one), projection(other)), cosine)
    )


def to_hex(fingerprinted: Column) -> Column:
    """Write a fingerprint as four lower-case hex digits per lane."""
    return F.lower(
        F.array_join(
            F.transform(fingerprinted, lambda lane: F.lpad(F.hex(lane), 4, "0")), ""
        )
    )


def from_hex(written: Column) -> Column:
    """The inverse of :func:`to_hex`."""
    return F.transform(
        F.regexp_extract_all(written, F.lit(".{4}"), 0),
        lambda lane: F.conv(lane, 16, 10).cast("int"),
    )


def _sum_paragraph_vectors(text: Column) -> Column:
    paragraphs = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[^\r\n]+"), 0
    )
    zeros = F.array_repeat(F.lit(0).cast("long"), LANES)
    return F.aggregate(
        paragraphs,
        zeros,
        lambda sums, each: F.zip_with(
            sums, _paragraph_vector(each), lambda a, b: a + b
        ),
    )


def _paragraph_vector(paragraph: Column) -> Column:
    def signed_lanes(bound: Column) -> Column:
        def signs(bits: Column) -> Column:
            return F.transform(
                _index_sequence(_HASH_BITS),
                lambda bit: bound.amounts[F.getbit(bits, bit)],
            )

        return F.flatten(F.transform(bound.hashes, signs))

    uniform = F.transform(
        _index_sequence(_UNIFORM_LANES),
        lambda lane: F.xxhash64(lane, paragraph).bitwiseAND(MODULUS - 1),
    )
    hashes = F.array(
        *(
            F.xxhash64(F.lit(_UNIFORM_LANES + number), paragraph)
            for number in range(_SIGN_HASHES)
        )
    )
    amounts = bind_once(
        F.ceil(F.sqrt(F.length(paragraph))), lambda root: F.array(root, -root)
    )
    return F.concat(
        uniform,
        bind_once(
            F.struct(hashes.alias("hashes"), amounts.alias("amounts")), signed_lanes
        ),
    )


def _index_sequence(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))


def _apply_modulus(sums: Column) -> Column:
    return F.transform(sums, lambda lane: lane.bitwiseAND(MODULUS - 1).cast("int"))
