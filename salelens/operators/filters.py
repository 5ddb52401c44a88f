"""Row filters over the log and the profiles.

The three profile rules below differ on purpose: each report defines its
population its own way, and one shared cleaning step would change answers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salelens.functions.columns import is_action, is_engagement
from salelens.schemas import ENGAGEMENT_ACTIONS, SALE_DAY

YOUNG_AGE_CODES = (1, 2, 3)


def filter_engagement(log: DataFrame, day: str = SALE_DAY, actions: Iterable[int] = ENGAGEMENT_ACTIONS) -> DataFrame:
    """Keep the rows of ``day`` whose action is one of ``actions`` (cart, purchase, favourite)."""
    return log.where(is_engagement(day, actions))


def filter_action(log: DataFrame, action: int, day: str | None = None) -> DataFrame:
    """Keep rows of one action type, optionally on one day."""
    return log.where(is_action(action, day))


def filter_not_young(info: DataFrame) -> DataFrame:
    """Profiles known to be 30 or older: gender present and age present but not 1, 2 or 3."""
    return info.where(
        F.col("gender").isNotNull()
        & F.col("age_range").isNotNull()
        & ~F.col("age_range").isin(list(YOUNG_AGE_CODES))
    )


def filter_young(info: DataFrame) -> DataFrame:
    """Profiles that say under 30 (age 1, 2 or 3); gender is ignored."""
    return info.where(F.col("age_range").isin(list(YOUNG_AGE_CODES)))


def filter_valid_profile(info: DataFrame) -> DataFrame:
    """Profiles usable for the demographic shares: age not null/0 and gender not null/2."""
    return info.where(
        F.col("age_range").isNotNull() & (F.col("age_range") != 0)
        & F.col("gender").isNotNull() & (F.col("gender") != 2)
    )


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop every row that has a null in any column."""
    return df.dropna(how="any")


def fill_zero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace nulls in ``cols`` with 0."""
    return df.fillna(0, subset=list(cols))
