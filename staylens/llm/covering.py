"""Covering codes whose codewords serve as bucket keys for finding near-duplicate fingerprints.

Every fingerprint lies within the covering radius of some codeword, which is its bucket. Any fingerprint within
a threshold of it is therefore within the radius plus the threshold of that codeword, and probes that bucket.

Over all 64 bits that would take a hundred thousand probes per fingerprint, so the bits are split into
blocks, each with its own code and a small threshold. The thresholds are chosen so that two fingerprints
that exceed all of them also exceed the maximum Hamming distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, combinations
from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F

# Estimated cost of shuffling and sorting one copy of a fingerprint, measured in comparisons.
_COMPARISONS_PER_PROBE = 40


@dataclass(frozen=True)
class CoveringBlock:
    """A block of ``width`` bits at offset ``shift``, where fingerprints collide within distance ``threshold``.

    The code is a Hamming code with covering radius 1, lengthened by repeating columns of its parity-check matrix.
    For a threshold of 0, every value is its own codeword.
    """

    shift: int
    width: int
    threshold: int

    @property
    def radius(self) -> int:
        """The covering radius: the maximum distance from any value to its nearest codeword."""
        return min(self.threshold, 1)

    @property
    def reach(self) -> int:
        """The number of values in a Hamming ball of radius ``radius + threshold``."""
        return sum(
            comb(self.width, distance)
            for distance in range(self.radius + self.threshold + 1)
        )

    def visits(self) -> float:
        """Return the mean number of codewords that a fingerprint probes."""
        return self.reach / 2 ** len(self.parity_masks())

    def meeting_chance(self) -> float:
        """Return the probability that one random fingerprint probes the bucket of another."""
        return self.reach / 2**self.width

    def parity_masks(self) -> list[int]:
        """Return the parity-check rows as bit masks. A codeword has even parity under each mask."""
        n_checks = (self.width + 1).bit_length() - 1 if self.radius else 0
        return [
            sum(
                ((bit % (2**n_checks - 1) + 1) >> row & 1) << bit
                for bit in range(self.width)
            )
            for row in range(n_checks)
        ]

    def flips(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks to all codewords within ``radius + threshold``, nearest first."""
        masks = self.parity_masks()
        flip_table = [[] for _ in range(1 << len(masks))]
        for distance in range(self.radius + self.threshold + 1):
            for bits in combinations(range(self.width), distance):
                flip = sum(1 << bit for bit in bits)
                flip_table[
                    sum(
                        (flip & mask).bit_count() % 2 << row
                        for row, mask in enumerate(masks)
                    )
                ].append(flip)
        return flip_table

    def value(self, fingerprint: Column) -> Column:
        """Extract this block's bits from a fingerprint."""
        return F.shiftrightunsigned(
            F.shiftleft(fingerprint, 64 - self.shift - self.width), 64 - self.width
        )

    def flips_of(self, value: Column) -> Column:
        """Look up the array of :meth:`flips` for a value's syndrome."""
        syndrome = F.lit(0)
        for row, mask in enumerate(self.parity_masks()):
            syndrome += F.shiftleft(
                F.bit_count(value.bitwiseAND(_to_signed_int64(mask))) % 2, row
            )
        flips_sql = ", ".join(
            f"array({', '.join(f'{_to_signed_int64(flip)}L' for flip in flips)})"
            for flips in self.flips()
        )
        return F.expr(f"array({flips_sql})")[syndrome]


def blocks(max_distance: int, block_threshold: int = 1) -> list[CoveringBlock]:
    """Return the fewest blocks with thresholds up to ``block_threshold`` that find all pairs in ``max_distance``."""
    if not 0 <= max_distance <= 16 or not 0 <= block_threshold <= 2:
        raise ValueError("max_distance must be 0 to 16, and block_threshold 0 to 2")
    num_full_blocks, remainder = divmod(max_distance + 1, block_threshold + 1)
    thresholds = [block_threshold] * num_full_blocks + (
        [remainder - 1] if remainder else []
    )
    # Greedily assign each bit to the block with the highest random collision probability.
    widths = [1] * len(thresholds)
    while sum(widths) < 64:
        collision_probs = [
            CoveringBlock(0, *args).meeting_chance()
            for args in zip(widths, thresholds, strict=True)
        ]
        widths[collision_probs.index(max(collision_probs))] += 1
    return [
        CoveringBlock(*args)
        for args in zip(accumulate(widths, initial=0), widths, thresholds, strict=False)
    ]


def choose_block_threshold(max_distance: int, num_fingerprints: int) -> int:
    """Return the ``block_threshold`` with the lowest estimated cost. The choice does not affect which pairs are found.

    Probes grow linearly with corpus size and comparisons quadratically, so a large corpus benefits from more probes.
    """

    def estimate_cost(block_threshold: int) -> float:
        layout = blocks(max_distance, block_threshold)
        return sum(
            _COMPARISONS_PER_PROBE * block.visits()
            + num_fingerprints * block.meeting_chance()
            for block in layout
        )

    return min((1, 2), key=estimate_cost)


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
