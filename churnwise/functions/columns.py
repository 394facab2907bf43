"""Scalar column functions of the churn domain: flags, reward window and expiry, member measures."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business constants, with the programme's defaults.
REWARD_CUTOFF = datetime.date(2020, 11, 4)  # members who signed up before this date had the long reward period
LONG_REWARD_DAYS = 168
SHORT_REWARD_DAYS = 84
UNKNOWN_HEALTH_AGE = "NOT_ENOUGH_DATA"  # vtlt_age before the first assessment
# Reward tier names and their ordinals; '#' is the placeholder tier and counts as the lowest.
TIER_ORDINALS = {"Bronze": 1, "Silver": 2, "Gold": 3, "Platinum": 4, "#": 1}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yes_no_int(c) -> Column:
    """'Y' 1, 'N' 0, anything else null."""
    c = _col(c)
    return F.when(c == "Y", F.lit(1)).when(c == "N", F.lit(0)).cast("int")


def yes_no_bool(c) -> Column:
    """'Y' true, 'N' false, anything else null."""
    c = _col(c)
    return F.when(c == "Y", F.lit(True)).when(c == "N", F.lit(False)).cast("boolean")


def insured_flag(fcip_yn="fcip_yn", ip_insr_cd="ip_insr_cd") -> Column:
    """'Y' when the member holds the insurance product or was a paid member before the cutoff."""
    return F.when((_col(fcip_yn) == "Y") | (_col(ip_insr_cd) == "Y"), F.lit("Y")).otherwise(F.lit("N"))


def reward_days(signup, cutoff: datetime.date = REWARD_CUTOFF, long_days: int = LONG_REWARD_DAYS,
                short_days: int = SHORT_REWARD_DAYS) -> Column:
    """Length of the member's reward period: long before the cutoff, short on or after it."""
    return F.when(_col(signup) < F.lit(cutoff), F.lit(long_days)).otherwise(F.lit(short_days))


def reward_expiry(signup, **kw) -> Column:
    """Signup date plus the reward period."""
    signup = _col(signup)
    return F.when(signup.isNotNull(), F.date_add(signup, reward_days(signup, **kw)))


def reward_status(month, expiry) -> Column:
    """'Y' while the month is before the expiry month, 'Y->N' in it, 'N' after; 'N' without an expiry."""
    expiry_month = F.trunc(_col(expiry), "month")
    month = _col(month)
    return (F.when(month < expiry_month, F.lit("Y"))
            .when(month == expiry_month, F.lit("Y->N"))
            .otherwise(F.lit("N")))


def reward_window_flag(day, signup, **kw) -> Column:
    """'Y' when the day is within the reward period after signup (days before signup count as in), else 'N'.

    Null when the signup date is unknown.
    """
    signup = _col(signup)
    days = F.datediff(_col(day), signup)
    return F.when(signup.isNull(), F.lit(None).cast("string")).when(days <= reward_days(signup, **kw), F.lit("Y")).otherwise(F.lit("N"))


def health_age(vtlt_age="vtlt_age", unknown_as_null: bool = False) -> Column:
    """Assessed health age as an integer; the unknown marker reads as 0, or null on request."""
    c = _col(vtlt_age)
    unknown = F.lit(None).cast("int") if unknown_as_null else F.lit(0)
    return F.when(c == UNKNOWN_HEALTH_AGE, unknown).otherwise(c.cast("int"))


def goal_rate(achieved="cur_mbrsh_pd_goal_achv_cnt", allocated="cur_mbrsh_pd_goal_alct_cnt") -> Column:
    """Goals achieved over goals allocated; 0 when none are allocated, whatever was achieved."""
    rate = F.try_divide(_col(achieved).cast("double"), _col(allocated).cast("double"))
    return F.when(_col(allocated) == 0, F.lit(0.0)).otherwise(rate)


def tier_ordinal(c="cur_mbrsh_rwrd_st_cd") -> Column:
    """Tier name to its ordinal; any other non-null value fails the job."""
    c = _col(c)
    expr = None
    for name, rank in TIER_ORDINALS.items():
        expr = (F.when(c == name, F.lit(rank)) if expr is None else expr.when(c == name, F.lit(rank)))
    failure = F.raise_error(F.concat(F.lit("unknown reward tier: "), c)).cast("int")
    return expr.when(c.isNull(), F.lit(None).cast("int")).otherwise(failure).cast("int")


def round_half_even(c, places: int) -> Column:
    """Round to ``places`` decimals with halves to even, on the scaled double value."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def ceil_bin(c) -> Column:
    """Histogram bin: the smallest integer not below the value."""
    return F.ceil(_col(c)).cast("bigint")


def display_name(page_nm="page_nm", page_cd="page_cd") -> Column:
    """Page name as stored, or the page code when the name is missing."""
    return F.coalesce(_col(page_nm), _col(page_cd))
