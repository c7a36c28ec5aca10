"""Column expressions used throughout the library."""

from swelter.functions.aggregates import all_present, exact_avg, strict_avg, strict_max, strict_min
from swelter.functions.parsing import is_bad_text, is_missing_text, parse_number
from swelter.functions.thermo import heat_index, heat_index_raw, relative_humidity

__all__ = [
    "all_present",
    "heat_index",
    "heat_index_raw",
    "is_bad_text",
    "is_missing_text",
    "parse_number",
    "relative_humidity",
    "exact_avg",
    "strict_avg",
    "strict_max",
    "strict_min",
]
