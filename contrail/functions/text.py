"""Text normalisation used when dirty categorical values are compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_text(col: str | Column) -> Column:
    """Trimmed and case-folded text, so ' Online' and 'online' compare equal; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def folded_email(col: str = "email") -> Column:
    """Trimmed lower-case email in which 'ß' is 'ss', as its capital form 'SS' becomes."""
    return F.replace(canonical_text(col), F.lit("ß"), F.lit("ss"))


def is_confirmed(status: str = "booking_status") -> Column:
    """A booking counts as sold when its status reads 'confirmed' after normalisation."""
    return F.coalesce(canonical_text(status) == F.lit("confirmed"), F.lit(False))
