"""Order MinHash fingerprints (Marçais et al., 2019), implemented with built-in Spark expressions.

Standard MinHash treats a text as a set. Order MinHash tags each k-mer with its occurrence number
and computes each fingerprint slot from a few minimum-hash k-mers in text order, so it is sensitive
to repetition and reordering. The fraction of matching slots decreases as edit distance increases.

The permutations are rotations of a single hash ring: slot `i` ranks k-mers by their distance from
the `i`-th evenly spaced point. Each permutation is uniformly random on its own, and all share one sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsheaf.functions.binding import let
from tabsheaf.llm.corpus import WORD_PATTERN

CHARACTER_PATTERN = "(?s)."

# Each entry is packed into a long: the hash in the upper 32 bits and the text position in the lower 32 bits.
_POSITION_MASK = 2**32 - 1
_HASH_MASK = ~_POSITION_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """A scheme of `n_slots` slots, each hashing `n_picks` k-mers of `k` symbols matched by the regex `symbol`."""

    k: int = 2
    n_picks: int = 2
    n_slots: int = 64
    symbol: str = WORD_PATTERN

    def __post_init__(self):
        if min(self.k, self.n_picks, self.n_slots) < 1:
            raise ValueError("k, n_picks and n_slots must be at least 1")

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a text as `array<int>`, in O(n log n) time and without a shuffle.

        A text with fewer than `k` symbols is treated as one k-mer. All texts without symbols, including
        nulls, share one fingerprint. With fewer than `n_picks` k-mers, selection wraps around the ring.
        """
        symbols = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.symbol), 0
        )

        def fingerprint_kmers(kmers: Column) -> Column:
            return let(
                _binary_search_steps(F.size(kmers)),
                lambda steps: let(
                    _build_hash_ring(kmers, steps),
                    lambda ring: self._slots(ring, steps),
                ),
            )

        return let(let(symbols, self._sorted_kmers), fingerprint_kmers)

    def _sorted_kmers(self, symbols: Column) -> Column:
        def encode_kmer(pos: Column) -> Column:
            return (
                F.xxhash64(
                    *[F.get(symbols, pos + offset) for offset in range(self.k)]
                ).bitwiseAND(_HASH_MASK)
                + pos
            )

        return F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(symbols) - self.k, F.lit(0))),
                encode_kmer,
            )
        )

    def _slots(self, ring: Column, steps: Column) -> Column:
        def hash_in_text_order(start: Column) -> Column:
            selected = F.array(
                *[
                    ring[(start + offset) % F.size(ring)]
                    for offset in range(self.n_picks)
                ]
            )
            by_position = F.sort_array(
                F.transform(
                    selected, lambda e: F.shiftleft(e, 32) + F.shiftrightunsigned(e, 32)
                )
            )
            return F.hash(
                F.transform(
                    by_position, lambda swapped: swapped.bitwiseAND(_POSITION_MASK)
                )
            )

        spacing = 2**32 // self.n_slots
        points = F.sequence(
            F.lit(0).cast("bigint"), F.lit(spacing * (self.n_slots - 1)), F.lit(spacing)
        )
        return F.transform(
            points,
            lambda point: let(
                _bisect_left(ring, F.shiftleft(point, 32), steps), hash_in_text_order
            ),
        )


def with_fingerprint(
    docs: DataFrame,
    scheme: OrderMinHash = OrderMinHash(),
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of `text` as `output_col`, replacing any column of that name. Duplicate rows are kept."""
    return docs.withColumn(output_col, scheme.fingerprint(F.col("text")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots, from 0 to 1, for two fingerprints of the same scheme."""
    return F.size(
        F.filter(
            F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
        )
    ) / F.size(left)


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per slot."""
    return F.lower(
        F.array_join(
            F.transform(
                fingerprint, lambda slot: F.lpad(F.hex(_to_unsigned(slot)), 8, "0")
            ),
            "",
        )
    )


def _to_unsigned(slot: Column) -> Column:
    return slot.cast("bigint").bitwiseAND(_POSITION_MASK)


def _build_hash_ring(kmers: Column, steps: Column) -> Column:
    """Rehash each k-mer with its occurrence number and re-sort. `kmers` must be sorted, so duplicates are adjacent."""

    def hash_with_occurrence(entry: Column, index: Column) -> Column:
        kmer = entry.bitwiseAND(_HASH_MASK)
        occurrence = F.when(
            F.get(kmers, index - 1) >= kmer, index - _bisect_left(kmers, kmer, steps)
        ).otherwise(0)
        return F.xxhash64(kmer + occurrence).bitwiseAND(_HASH_MASK) + entry.bitwiseAND(
            _POSITION_MASK
        )

    return F.sort_array(F.transform(kmers, hash_with_occurrence))


def _binary_search_steps(size: Column) -> Column:
    exponents = F.sequence(F.length(F.bin(size)) - 1, F.lit(0), F.lit(-1))
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )


def _bisect_left(sorted_values: Column, value: Column, steps: Column) -> Column:
    """Count the entries smaller than `value` using binary search."""
    return F.aggregate(
        steps,
        F.lit(0),
        lambda n, step: F.when(
            F.get(sorted_values, n + step - 1) < value, n + step
        ).otherwise(n),
    )
