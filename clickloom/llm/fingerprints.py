"""Document fingerprinting with a homomorphic multiset hash of the paragraphs.

Each paragraph's SHA-256 is expanded into a vector of 64 signed 16-bit integers. A fingerprint is
the hex-encoded sum of these vectors modulo 2^32. Addition is commutative and invertible, so
fingerprints ignore paragraph order and can be updated incrementally without the full text. The sums
are also random projections of the paragraph counts, which :func:`fingerprint_similarity` relies on.

Accidental collisions are negligible, but the hash is not cryptographically secure. Everything
here is a column expression: no shuffle and no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_LANES = 64

_MODULUS = 2**32
_LANE_DIGITS = 8
_TERM_BITS = 16


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column. Duplicate rows are preserved and get the same fingerprint."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint(text: Column) -> Column:
    """Return the multiset hash of a text's paragraphs (its non-empty lines).

    A null or empty text has no paragraphs, and its fingerprint is all zeros.
    """
    return _to_hex(_sum_paragraph_vectors(text))


def update_fingerprint(
    old_fingerprint: Column, inserted: Column, deleted: Column
) -> Column:
    """Add the paragraphs of ``inserted`` to a fingerprint and remove those of ``deleted``."""
    delta = F.zip_with(
        _sum_paragraph_vectors(inserted),
        _sum_paragraph_vectors(deleted),
        lambda a, b: a - b,
    )
    return _to_hex(F.zip_with(_from_hex(old_fingerprint), delta, lambda a, b: a + b))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs that two fingerprinted texts share, from 0 to 1.

    This is the Tanimoto coefficient of the vectors. It is 1 only for equal fingerprints, and has a
    standard error of about 0.07.
    """

    def accumulate_lane(acc: Column, lane: Column) -> Column:
        return F.struct(
            (acc["shared"] + lane["a"] * lane["b"]).alias("shared"),
            (acc["apart"] + F.pow(lane["a"] - lane["b"], 2)).alias("apart"),
        )

    def compute_tanimoto(acc: Column) -> Column:
        dot_product = F.greatest(acc["shared"], F.lit(0.0))
        return F.when(acc["apart"] == 0, 1.0).otherwise(
            dot_product / (dot_product + acc["apart"])
        )

    lanes = F.arrays_zip(_from_hex(left).alias("a"), _from_hex(right).alias("b"))
    zeros = F.struct(F.lit(0.0).alias("shared"), F.lit(0.0).alias("apart"))
    return F.aggregate(lanes, zeros, accumulate_lane, compute_tanimoto)


def _sum_paragraph_vectors(text: Column) -> Column:
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_vector(lanes: Column, digest: Column) -> Column:
        return F.transform(
            lanes,
            lambda lane, i: lane + F.shiftright(F.xxhash64(i, digest), 64 - _TERM_BITS),
        )

    return F.aggregate(
        digests, F.array_repeat(F.lit(0).cast("bigint"), NUM_LANES), add_vector
    )


def _to_hex(lanes: Column) -> Column:
    hex_lanes = F.transform(
        lanes, lambda x: F.lpad(F.hex(F.pmod(x, _MODULUS)), _LANE_DIGITS, "0")
    )
    return F.lower(F.array_join(hex_lanes, ""))


def _from_hex(hex_string: Column) -> Column:
    def parse_signed(lane: Column) -> Column:
        half = _MODULUS // 2
        return (F.conv(lane, 16, 10).cast("bigint") + half) % _MODULUS - half

    return F.transform(
        F.regexp_extract_all(hex_string, F.lit(f".{{{_LANE_DIGITS}}}"), 0), parse_signed
    )
