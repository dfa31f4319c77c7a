"""Join, aggregation and ranking building blocks that keep plans safe at scale.

- ``broadcast_if_small``: broadcast a side only when the optimizer's size estimate is
  under a limit; otherwise leave the join to a shuffle (and AQE).
- ``skew_safe_join``: a row-level join that spreads hot keys of the large side over
  several tasks by salting, replicating only those keys of the small side.
- ``measures_by_flight`` / ``flight_rollup``: sum operated flights per scheduled
  flight before any dimension join, which removes the fact table's hot-key skew.
- ``value_positions`` / ``group_medians``: exact ranks within groups without
  placing a whole group in one task.
- ``one_row_per_key``: a deterministic choice of one row per key.
"""

from contrail.operators.joins import broadcast_if_small, can_broadcast, estimated_size, hot_keys, skew_safe_join
from contrail.operators.ranks import group_medians, value_positions
from contrail.operators.rollups import flight_rollup, measures_by_flight, merge_rollups, one_row_per_key

__all__ = [
    "broadcast_if_small",
    "can_broadcast",
    "estimated_size",
    "flight_rollup",
    "group_medians",
    "hot_keys",
    "measures_by_flight",
    "merge_rollups",
    "one_row_per_key",
    "skew_safe_join",
    "value_positions",
]
