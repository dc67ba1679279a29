"""Generic operators the revenue jobs are built from."""

from tallyspark.operators.core import (
    carve, join_group_totals, latest_per_key, not_overage, null_safe_join, pick_by,
)

__all__ = ["carve", "join_group_totals", "latest_per_key", "not_overage", "null_safe_join", "pick_by"]
