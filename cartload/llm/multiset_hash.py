"""Incremental multiset fingerprints of a document's paragraphs.

Each paragraph is hashed to a wide vector, and a document's vector is their lane-wise sum modulo a
power of two. The hash therefore ignores order but counts duplicates, and can be updated after an
edit from the changed paragraphs alone. The construction is the lattice hash of Bellare and
Micciancio (1997), sized here to resist accidental collisions but not adversarial ones.

A paragraph's 16 identity lanes are uniform modulo 2^32 and distinguish multisets. Its 128
similarity lanes (`LIKENESS_LANES`) are 1 or -1 modulo 2^16, so their sums are random projections
of the paragraph counts.

All operations are per-row column expressions and require no shuffle.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

IDENTITY_LANES, IDENTITY_BITS = 16, 32
LIKENESS_LANES, LIKENESS_BITS = 128, 16
LANES = IDENTITY_LANES + LIKENESS_LANES


def split_paragraphs(text: Column | str) -> Column:
    """Split text into non-empty lines. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), "\n"), "")


def compute_hash_vector(text: Column | str) -> Column:
    """Compute the hash vector of `text` as an array of lanes. Null or empty text yields zeros."""
    return add_paragraphs(array_repeat(lit(0).cast("long"), LANES), text)


def add_paragraphs(vector: Column, text: Column | str) -> Column:
    """Add the paragraphs of `text` to a hash vector."""
    return _accumulate(vector, split_paragraphs(text), 1)


def delete(vector: Column, text: Column | str) -> Column:
    """Subtract the paragraphs of `text` from a hash vector."""
    return _accumulate(vector, split_paragraphs(text), -1)


def update_hash_vector(
    vector: Column, old_text: Column | str, new_text: Column | str
) -> Column:
    """Update the hash vector of `old_text` to match `new_text`, hashing only changed paragraphs."""

    def diff_paragraphs(text: Column | str, other_text: Column | str) -> Column:
        changed_or_null = zip_with(
            split_paragraphs(text),
            split_paragraphs(other_text),
            lambda a, b: when(~a.eqNullSafe(b), a),
        )
        return array_compact(changed_or_null)

    return _accumulate(
        _accumulate(vector, diff_paragraphs(old_text, new_text), -1),
        diff_paragraphs(new_text, old_text),
        1,
    )


def union(left: Column, right: Column) -> Column:
    """Combine the hash vectors of two documents without needing their text."""
    return _mask_lanes(zip_with(left, right, lambda a, b: a + b))


def to_hex(vector: Column) -> Column:
    """Encode a hash vector as 640 lowercase hexadecimal digits."""

    def encode_lane(value: Column, lane: Column) -> Column:
        return lpad(
            F.hex(value),
            _select_by_lane(lane, IDENTITY_BITS // 4, LIKENESS_BITS // 4),
            "0",
        )

    return lower(array_join(transform(vector, encode_lane), ""))


def from_hex(fingerprint: Column | str) -> Column:
    """Decode a fingerprint produced by `to_hex` into a hash vector."""
    identity_width = IDENTITY_BITS // 4
    similarity_width = LIKENESS_BITS // 4

    def decode_lane(lane: Column) -> Column:
        start = lane * similarity_width + least(lane, lit(IDENTITY_LANES)) * (
            identity_width - similarity_width
        )
        digits = substring(
            fingerprint,
            start + 1,
            _select_by_lane(lane, identity_width, similarity_width),
        )
        return conv(digits, 16, 10).cast("long")

    return transform(sequence(lit(0), lit(LANES - 1)), decode_lane)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs that two documents share, from 0 to 1.

    Uses the cosine of the similarity lanes, with a standard error of at most 0.09. Equal vectors
    score exactly 1, even if both are empty. An empty vector scores 0 against any other.
    """
    sign_bit = 1 << LIKENESS_BITS - 1

    def dot(u: Column, v: Column) -> Column:
        def multiply_signed(a: Column, b: Column) -> Column:
            return (a.bitwiseXOR(sign_bit) - sign_bit) * (
                b.bitwiseXOR(sign_bit) - sign_bit
            )

        lanes = (
            F.slice(vector, IDENTITY_LANES + 1, LIKENESS_LANES) for vector in (u, v)
        )
        return aggregate(
            zip_with(*lanes, multiply_signed), lit(0.0), lambda acc, x: acc + x
        )

    cosine = try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
    return when(left == right, 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and a hex `fingerprint` for every row, including duplicates and null ids."""
    return docs.select(
        "doc_id", to_hex(compute_hash_vector("text")).alias("fingerprint")
    )


def compare_texts(
    df: DataFrame,
    text_col: str,
    comparison_cols: Mapping[str, str],
    revisions: Collection[str] = (),
) -> DataFrame:
    """Add the `fingerprint` of `text_col` and compare it with other text columns in the same row.

    For each name and column in `comparison_cols`, adds `<name>_fingerprint` and the similarity
    `near_<name>`. Existing columns with those names are replaced, and all others pass through.
    Names in `revisions` are edited versions of the text, whose vectors are computed incrementally
    with `update_hash_vector`.
    """

    def build_vectors(vector: Column) -> Column:
        return array(
            vector,
            *(
                (
                    update_hash_vector(vector, text_col, column)
                    if name in revisions
                    else compute_hash_vector(column)
                )
                for name, column in comparison_cols.items()
            ),
        )

    base_vector = col("vectors")[0]
    new_cols = {"fingerprint": to_hex(base_vector)}
    for index, name in enumerate(comparison_cols, 1):
        other_vector = col("vectors")[index]
        new_cols |= {
            f"{name}_fingerprint": to_hex(other_vector),
            f"near_{name}": estimate_similarity(base_vector, other_vector),
        }
    vectors = transform(array(compute_hash_vector(text_col)), build_vectors)[0]
    passthrough = struct(*(df[name] for name in df.columns if name not in new_cols))
    return df.select(passthrough.alias("given"), vectors.alias("vectors")).select(
        "given.*", *(column.alias(name) for name, column in new_cols.items())
    )


def _accumulate(vector: Column, paragraphs: Column, sign: int) -> Column:
    def add_paragraph(lanes: Column, digest: Column) -> Column:
        def add_lane(value: Column, lane: Column) -> Column:
            lane_hash = xxhash64(lane, digest)
            identity_term = shiftrightunsigned(lane_hash, 64 - IDENTITY_BITS)
            term = _select_by_lane(
                lane, identity_term, shiftright(lane_hash, 63).bitwiseOR(1)
            )
            return value + term if sign > 0 else value - term

        return transform(lanes, add_lane)

    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))
    return aggregate(digests, vector, add_paragraph, _mask_lanes)


def _mask_lanes(lanes: Column) -> Column:
    masks = (1 << IDENTITY_BITS) - 1, (1 << LIKENESS_BITS) - 1
    return transform(
        lanes, lambda value, lane: value.bitwiseAND(_select_by_lane(lane, *masks))
    )


def _select_by_lane(
    lane: Column, identity_value: Column | int, similarity_value: Column | int
) -> Column:
    return when(lane < IDENTITY_LANES, identity_value).otherwise(similarity_value)
