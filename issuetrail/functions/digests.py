"""Row hashes for comparing long text values in full without shuffling them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS = 64
# Use 28-bit words, so that 2 ** 35 of them can be summed without overflowing a bigint.
_WORD_DIGITS = 7


def digest(*columns: str) -> Column:
    """Return the SHA-256 hex digest of the given columns. Null and '' hash differently."""
    return F.sha2(
        F.to_json(F.array(*[F.col(name).cast("string") for name in columns])), 256
    )


def digest_sum(digest_column: str, sign: Column | int = 1) -> Column:
    """Aggregate a group's digests into an order-independent, duplicate-sensitive checksum.

    A digest with `sign` -1 cancels an identical digest with `sign` 1.
    """
    positions = range(1, _HEX_DIGITS, _WORD_DIGITS)
    words = [
        F.substring(digest_column, position, _WORD_DIGITS) for position in positions
    ]
    return F.array(
        *[F.sum(F.conv(word, 16, 10).cast("bigint") * sign) for word in words]
    )
