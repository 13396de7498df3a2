"""Native Column expressions: lenient parsing and exact aggregate arithmetic."""

from platewise.functions.numeric import (
    exact_avg,
    round_half_even,
    round_half_up,
    rounded_avg,
    share_true,
)
from platewise.functions.parsing import (
    empty_as_null,
    lenient_double,
    parse_cost,
    parse_flag,
    parse_rating,
    primary_cuisine,
    strip_whitespace,
)

__all__ = [
    "empty_as_null",
    "exact_avg",
    "lenient_double",
    "parse_cost",
    "parse_flag",
    "parse_rating",
    "primary_cuisine",
    "round_half_even",
    "round_half_up",
    "rounded_avg",
    "share_true",
    "strip_whitespace",
]
