"""Column expressions shared by the loads and the reports."""

from velostar.functions.dates import date_key, date_key_parts, sunday_week_of_year
from velostar.functions.numeric import cents, ratio_six_places
from velostar.functions.text import full_name

__all__ = [
    "cents",
    "date_key",
    "date_key_parts",
    "full_name",
    "ratio_six_places",
    "sunday_week_of_year",
]
