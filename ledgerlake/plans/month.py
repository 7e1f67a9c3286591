"""Time windows for the month of activity that the named queries cover."""

from datetime import datetime

from ledgerlake.plans.intervals import TimeWindow

# Step 1 begins at the start of the month.
MONTH_WINDOW = TimeWindow(datetime(2024, 3, 1), datetime(2024, 4, 1))
BACKFILL_WINDOW = TimeWindow(MONTH_WINDOW.start, datetime(2024, 3, 31, 22, 30))
