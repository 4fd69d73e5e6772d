"""Column-expression helpers built only from Spark's built-in functions."""

from omniwh.functions.dates import (
    as_date, day_range, sunday_week, utc_day, utc_midnight, utc_timestamp,
)
from omniwh.functions.text import blank, fold, ustrip
