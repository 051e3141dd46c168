"""Features derived from login IP addresses. Addresses are classified by pattern; octets are not range-checked."""

from pyspark.sql import Column
from pyspark.sql.functions import when

WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"

# The three private IPv4 blocks of RFC 1918.
PRIVATE_PREFIX_PATTERN = r"(10|172\.(1[6-9]|2[0-9]|3[01])|192\.168)\."
DOTTED_QUAD_PATTERN = r"\p{Nd}++(\.\p{Nd}++){3}"


def is_private_address(address: Column) -> Column:
    """Return 1 if the address has a private network prefix, else 0. Nulls are preserved."""
    return address.rlike(f"^{WHITESPACE_PATTERN}{PRIVATE_PREFIX_PATTERN}").cast("int")


def address_version(address: Column) -> Column:
    """Return the IP version: 4 for a dotted quad, 6 if the address contains a colon, else 0. Nulls are preserved."""
    return (
        when(
            address.rlike(
                rf"^{WHITESPACE_PATTERN}{DOTTED_QUAD_PATTERN}{WHITESPACE_PATTERN}\z"
            ),
            4,
        )
        .when(address.contains(":"), 6)
        .when(address.isNotNull(), 0)
    )
