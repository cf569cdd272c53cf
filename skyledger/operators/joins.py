"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At under 100 bytes per row (a key and a few flags), this many rows are safe to broadcast.
MAX_BROADCAST_KEYS = 1_000_000
# The Bloom filter in ``KeyFilter.sift`` keeps a low false positive rate up to this many keys.
MAX_SIFTED_KEYS = 10 * MAX_BROADCAST_KEYS
_BLOOM_WORDS = MAX_BROADCAST_KEYS


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if its runtime size allows, and otherwise splits skewed partitions
    of ``rows``. Skew handling requires both sides to come directly from a shuffle, which is not
    the case for a table that was just aggregated by the same key. Adding the key's hash to the
    join condition forces that shuffle, and lets the join sort on a number instead of a string.
    Hashes don't compress, so the hash is computed where needed rather than shuffled as a column.
    """
    reordered_df = rows.selectExpr(*on, f"* EXCEPT ({', '.join(on)})")
    return conditional_lookup_join(reordered_df, table, on, "TRUE", how)


def conditional_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    condition: str,
    how: str = "inner",
) -> DataFrame:
    """Like ``lookup_join``, with an extra condition. The sides may share only the ``on`` columns."""
    key_aliases = {f"_key_{index}": key for index, key in enumerate(on)}
    lookup_df = table.selectExpr(
        f"* EXCEPT ({', '.join(on)})",
        *(f"{key} AS {alias}" for alias, key in key_aliases.items()),
    )
    keys_match = " AND ".join(f"{key} = {alias}" for alias, key in key_aliases.items())
    hashes_match = f"xxhash64({', '.join(on)}) = xxhash64({', '.join(key_aliases)})"
    join_condition = F.expr(f"{hashes_match} AND {keys_match} AND {condition}")
    return rows.join(lookup_df, join_condition, how).drop(*key_aliases)


def broadcast_if_small(keys: DataFrame, at_most: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its row count bound allows; otherwise let Spark decide.

    By the time Spark has measured the small side itself, it has started shuffling the large side.
    """
    return F.broadcast(keys) if at_most <= MAX_BROADCAST_KEYS else keys


@dataclass(frozen=True)
class KeyFilter:
    """A semi-join filter on key ``values``, which must be cheap to re-read.

    ``at_most`` is an upper bound on their row count. ``within`` is a predicate that all requested
    rows satisfy, which Spark can use to prune the scan.
    """

    values: DataFrame
    at_most: int
    within: str = "TRUE"

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key, shuffling very few non-matching rows."""
        rows = rows.filter(self.within)
        if self.at_most > MAX_BROADCAST_KEYS:
            rows, _ = self.sift(rows)
        keys = broadcast_if_small(self.values, self.at_most)
        return rows.join(keys, keys.columns, "left_semi").select(*rows.columns)

    def sift(
        self, rows: DataFrame, size: int = _BLOOM_WORDS
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches with a bounded Bloom filter.

        ``size`` is in 64-bit words. At ten keys per word, the false positive rate is about 1 in 16.
        A full-size filter reaches that at ``MAX_SIFTED_KEYS`` and is ineffective at ten times that.
        """
        key_hash = f"xxhash64({', '.join(self.values.columns)})"
        word_index = f"pmod(shiftright({key_hash}, 18), {min(size, _BLOOM_WORDS)})"
        bit_mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (0, 6, 12)
        )
        bloom_words = self.values.groupBy(F.expr(f"{word_index} AS _word"))
        bloom_words = F.broadcast(
            bloom_words.agg(F.expr(f"bit_or({bit_mask}) AS _bits"))
        )
        may_match = F.expr(f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0")
        return rows.join(bloom_words, may_match, "left_semi"), rows.join(
            bloom_words, may_match, "left_anti"
        )


class ApproximateKeyFilter(KeyFilter):
    """A ``KeyFilter`` for callers that can tolerate some false positives."""

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Return a superset of the matching rows, without shuffling the rows or the keys."""
        if self.at_most <= MAX_BROADCAST_KEYS:
            return super().narrow(rows)
        return self.sift(rows.filter(self.within))[0]


def split_hot_keys(
    rows: DataFrame, key: Sequence[str], threshold: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may occur more than ``threshold`` times and the rest.

    Only key hashes are shuffled to detect hot keys. ``rows`` must be cheap to re-read.
    """
    return split_by_key_hashes(rows, key, find_hot_key_hashes(rows, key, threshold))


def find_hot_key_hashes(
    rows: DataFrame, key: Sequence[str], threshold: int = 1, per: Sequence[str] = ()
) -> DataFrame:
    """Return hashes of keys occurring more than ``threshold`` times, overall or in a ``per`` group."""
    hash_counts = _with_key_hash(rows, key).groupBy("_counted_hash", *per).count()
    return hash_counts.filter(f"count > {threshold}").select("_counted_hash")


def split_by_key_hashes(
    rows: DataFrame, key: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match ``hashes`` (from ``find_hot_key_hashes``) and the rest."""
    candidate_df, unmatched_df = KeyFilter(hashes, MAX_SIFTED_KEYS).sift(
        _with_key_hash(rows, key)
    )
    return candidate_df.drop("_counted_hash"), unmatched_df.drop("_counted_hash")


def _with_key_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.selectExpr("*", f"xxhash64({', '.join(key)}) AS _counted_hash")


def with_match_flag(
    rows: DataFrame, columns: Sequence[str], reference_df: DataFrame, flag_col: str
) -> DataFrame:
    """Flag whether ``columns`` match a row of ``reference_df``, which must have no duplicates."""
    lookup_df = reference_df.toDF(*columns).selectExpr("*", "TRUE AS _matched")
    joined_df = lookup_join(rows, lookup_df, columns, "left")
    return joined_df.selectExpr(*rows.columns, f"_matched IS NOT NULL AS {flag_col}")
