"""Document fingerprints using one-permutation MinHash, as column expressions that need no shuffle.

Every shingle is hashed once; the top bits of the hash select a bin, and each bin keeps its minimum
(Li, Owen and Zhang, 2012). An empty bin takes the minimum of the first non-empty bin in its own random
probe sequence (optimal densification, Shrivastava, 2017). Only a few low-order bits of each bin are
stored, and the similarity is corrected for chance collisions (b-bit MinHash, Li and König, 2010).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIRECT_PROBES = 6


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Fingerprints are comparable only under identical settings and take 128 bytes by default."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "Bins and bits must be powers of two, with at most 16 bits a bin and at least 64 in all."
            )
        if self.shingle_words < 1:
            raise ValueError("A shingle must have at least one word.")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the bit-packed fingerprint of a text, as an array of longs.

        Case and whitespace are normalized. A text shorter than a shingle is treated as a single
        shingle, so null, empty and blank texts share a fingerprint distinct from all others.
        """
        return _evaluate_once(
            _evaluate_once(self.bin_minima(text), self._densified), self._packed
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            shifted = [
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            ]
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        collision_prob = 0.5**self.bits
        estimate = 1 - mismatches / (self.bins * (1 - collision_prob))
        return _evaluate_once(
            estimate, lambda value: F.when(value < 0, 0.0).otherwise(value)
        )

    def shingle_hashes(self, text: Column | str) -> Column:
        """Hash each shingle of a text to an even 64-bit integer."""
        words = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""
        )

        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                next_hashes = [
                    F.get(word_hashes, start + offset)
                    for offset in range(1, self.shingle_words)
                ]
                return F.shiftleft(
                    F.xxhash64(
                        F.lit(self.seed), F.get(word_hashes, start), *next_hashes
                    ),
                    1,
                )

            last_start = F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
            return F.transform(F.sequence(F.lit(0), last_start), hash_shingle_at)

        return _evaluate_once(
            F.transform(words, lambda word: F.xxhash64(word)), hash_shingles
        )

    def bin_minima(self, text: Column | str) -> Column:
        """Return the minimum shingle hash in each bin, or null for an empty bin.

        The hashes are sorted together with one sentinel per bin: its upper bound, which is odd. Each
        sentinel is followed by the next bin's minimum or, if that bin is empty, by the next sentinel.
        """
        bin_width = 2**64 // self.bins
        sentinels = F.lit(
            [
                -(2**63) + (bin_index + 1) * bin_width - 1
                for bin_index in range(self.bins)
            ]
        )

        def extract_minima(sorted_hashes: Column) -> Column:
            first_values = F.filter(
                sorted_hashes,
                lambda _, i: (i == 0) | (sorted_hashes[i - 1].bitwiseAND(1) == 1),
            )
            return F.transform(
                first_values, lambda value: F.when(value.bitwiseAND(1) == 0, value)
            )

        return _evaluate_once(
            F.sort_array(F.concat(self.shingle_hashes(text), sentinels)), extract_minima
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins using optimal densification.

        After a fixed number of missed probes, fall back to the non-empty bin with the smallest hash.
        This has the same distribution as further random probing and avoids an unbounded loop.
        """
        max_bin = self.bins - 1

        def probe_bins(bin_index: Column, non_empty_bins: Column) -> Column:
            probes = [
                F.hash(bin_index, F.lit(attempt)).bitwiseAND(max_bin)
                for attempt in range(_DIRECT_PROBES)
            ]
            ranked = F.transform(
                non_empty_bins,
                lambda i: F.xxhash64(bin_index, i).bitwiseAND(~max_bin).bitwiseOR(i),
            )
            probes.append(F.array_min(ranked).bitwiseAND(max_bin).cast("int"))
            return F.coalesce(*[minima[probe] for probe in probes])

        return _evaluate_once(
            F.filter(
                F.sequence(F.lit(0), F.lit(max_bin)), lambda i: minima[i].isNotNull()
            ),
            lambda non_empty_bins: F.transform(
                minima, lambda x, i: F.coalesce(x, probe_bins(i, non_empty_bins))
            ),
        )

    def _packed(self, values: Column) -> Column:
        """Pack the low bits. Values are rehashed with their bin index so that densified bins collide independently."""
        bins_per_long = 64 // self.bits

        def append_bin(packed: Column, bin_index: Column) -> Column:
            low_bits = F.xxhash64(values[bin_index], bin_index).bitwiseAND(
                2**self.bits - 1
            )
            return F.shiftleft(packed, self.bits).bitwiseOR(low_bits)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_long)),
            lambda start: F.aggregate(
                F.sequence(start, start + bins_per_long - 1),
                F.lit(0).cast("long"),
                append_bin,
            ),
        )


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0")), ""
        )
    )


def with_fingerprint(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    text: str = "text",
    name: str = "fingerprint",
):
    """Add the fingerprint of column ``text`` as column ``name``, replacing any existing column with that name."""
    return docs.withColumn(name, scheme.fingerprint(text))
