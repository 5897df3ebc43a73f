"""Column-level functions: bucketing, exact rounding, calendar fields, draws."""

from fieldfare.functions.buckets import (
    DAYPART,
    DEAL,
    LEAD3,
    LEAD5,
    LEAD9,
    SEATS,
    SEASONS,
    RangeScheme,
    ThresholdScheme,
    bucket_position,
    bucket_ranges,
    label_thresholds,
    map_values,
    season_of,
    ticket_type,
)
from fieldfare.functions.calendar import derive_calendar, differs, lead_days, month_name, weekday_name
from fieldfare.functions.draws import (
    bernoulli_count,
    poisson_cdf,
    poisson_draw_total,
    poisson_quantile,
    rate_per_period,
    uniform_draw,
    uniform_draws,
)
from fieldfare.functions.exact import (
    exact_mean,
    exact_scaled_ratio,
    half_away_quotient,
    money,
    money_ratio,
    narrow,
    percent_of,
    scaled_ratio,
)

__all__ = [
    "DAYPART",
    "DEAL",
    "LEAD3",
    "LEAD5",
    "LEAD9",
    "SEATS",
    "SEASONS",
    "RangeScheme",
    "ThresholdScheme",
    "bernoulli_count",
    "bucket_position",
    "bucket_ranges",
    "derive_calendar",
    "differs",
    "exact_mean",
    "exact_scaled_ratio",
    "half_away_quotient",
    "label_thresholds",
    "lead_days",
    "map_values",
    "money",
    "money_ratio",
    "month_name",
    "narrow",
    "percent_of",
    "poisson_cdf",
    "poisson_draw_total",
    "poisson_quantile",
    "rate_per_period",
    "scaled_ratio",
    "season_of",
    "ticket_type",
    "uniform_draw",
    "uniform_draws",
    "weekday_name",
]
