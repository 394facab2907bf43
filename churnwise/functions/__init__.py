"""Scalar column functions: parsing of delivered formats and the domain's per-row rules."""

from churnwise.functions.columns import (  # re-exported for users of the package
    ceil_bin,
    display_name,
    goal_rate,
    health_age,
    insured_flag,
    reward_expiry,
    reward_status,
    reward_window_flag,
    round_half_even,
    tier_ordinal,
    yes_no_bool,
    yes_no_int,
)
from churnwise.functions.dates import (
    month_start,
    snapshot_date,
    strict_compact_timestamp,
    strict_yyyymmdd,
    try_compact_timestamp,
    try_yyyymmdd,
)

__all__ = [
    "ceil_bin", "display_name", "goal_rate", "health_age", "insured_flag", "month_start", "reward_expiry",
    "reward_status", "reward_window_flag", "round_half_even", "snapshot_date", "strict_compact_timestamp",
    "strict_yyyymmdd", "tier_ordinal", "try_compact_timestamp", "try_yyyymmdd", "yes_no_bool", "yes_no_int",
]
