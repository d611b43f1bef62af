"""Counting and sorting jobs as lazy DataFrame plans, with no file I/O."""

from tallyline.plans.core import (
    ACCESS_COUNT_SORT,
    ACCESS_RANKING,
    CHAINS,
    DAILY_ACCESS_COUNT,
    JOBS,
    WORD_COUNT,
    YEARLY_EXTREMES,
    YEARLY_EXTREMES_RANKING,
    YEARLY_EXTREMES_SORT,
    Chain,
    Job,
)

__all__ = [
    "ACCESS_COUNT_SORT",
    "ACCESS_RANKING",
    "CHAINS",
    "DAILY_ACCESS_COUNT",
    "JOBS",
    "WORD_COUNT",
    "YEARLY_EXTREMES",
    "YEARLY_EXTREMES_RANKING",
    "YEARLY_EXTREMES_SORT",
    "Chain",
    "Job",
]
