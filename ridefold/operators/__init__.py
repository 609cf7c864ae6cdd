"""Generic DataFrame operators, parameterised by column names.

They hold no ride-hailing knowledge; ``ridefold.plans`` composes them into the
silver and gold jobs.
"""

from ridefold.operators.aggregates import (
    first_ranked,
    period_over_period,
    rank_within,
    with_share_of_total,
)
from ridefold.operators.bands import band_of
from ridefold.operators.intervals import count_overlaps, with_running_max
from ridefold.operators.joins import left_join_dimension
from ridefold.operators.versions import (
    latest_per_key,
    upsert_guarded,
    upsert_unconditional,
)

__all__ = [
    "band_of",
    "count_overlaps",
    "first_ranked",
    "latest_per_key",
    "left_join_dimension",
    "period_over_period",
    "rank_within",
    "upsert_guarded",
    "upsert_unconditional",
    "with_running_max",
    "with_share_of_total",
]
