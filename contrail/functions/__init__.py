"""Column expressions shared by the reports (all built-in, JVM-side, codegen-friendly)."""

from contrail.functions.flight import (
    delay_metrics,
    flag_count,
    is_on_time,
    on_time_flag,
    total_delay,
)
from contrail.functions.text import (
    canonical_text,
    folded_email,
    is_confirmed,
)

__all__ = [
    "canonical_text",
    "folded_email",
    "delay_metrics",
    "flag_count",
    "is_confirmed",
    "is_on_time",
    "on_time_flag",
    "total_delay",
]
