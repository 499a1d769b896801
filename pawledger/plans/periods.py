"""Business dates used by the predefined queries. The underlying jobs take dates as arguments."""

from datetime import date

REPORTING_START = date(2024, 1, 1)
REPORTING_DATE = date(2025, 12, 31)

# History is loaded in up to three batches: the first year, the next six months, and the remainder.
SECOND_YEAR_START = date(2025, 1, 1)
LAST_HALF_YEAR_START = date(2025, 7, 1)
LOAD_CUTOFFS = (SECOND_YEAR_START, LAST_HALF_YEAR_START)
