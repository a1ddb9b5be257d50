"""Business defaults shared across the library."""

from datetime import date

# Default reporting date for the named queries.
REPORT_DATE = date(2024, 10, 31)

# The primary market and its account ID prefix.
MAIN_MARKET = "DE"
MAIN_ACCOUNT_PREFIX = "JNDE"

# Only views and consent messages after this date are included.
HISTORY_CUTOFF_DATE = date(2024, 6, 30)

# Users in the first-party screen log are included only for activity after this date.
ACTIVITY_CUTOFF_DATE = date(2024, 3, 31)

# Lookback window lengths, in days.
LOOKBACK_WINDOWS = (14, 30, 45, 60, 90)
