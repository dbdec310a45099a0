"""Normalization of transaction statuses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# The exact spellings accepted for each status.
STATUS_SPELLINGS = {
    "paid": ("paid", "Paid", "PAID"),
    "refunded": ("refunded", "Refunded"),
    "cancelled": ("cancelled",),
}
UNKNOWN_STATUS = "unknown"
STATUSES = (*STATUS_SPELLINGS, UNKNOWN_STATUS)


def normalize_status(
    text: Column, spellings: Mapping[str, Sequence[str]] = STATUS_SPELLINGS
) -> Column:
    """Map accepted spellings to their canonical status. Unrecognized values and nulls become ``unknown``."""
    matches = (
        when(text.isin(*variants), status) for status, variants in spellings.items()
    )
    return coalesce(*matches, lit(UNKNOWN_STATUS))
