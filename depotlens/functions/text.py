"""String normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_lower(c: Column) -> Column:
    """Trimmed, lower-cased value; empty results become null."""
    v = F.lower(F.trim(c))
    return F.when(v != "", v)


def norm_upper_or_unknown(c: Column) -> Column:
    """Trimmed, upper-cased value; null becomes 'UNKNOWN'."""
    return F.coalesce(F.upper(F.trim(c)), F.lit("UNKNOWN"))
