"""Reference business date and run timestamps for the predefined queries.

Jobs never read these values: they take their run time as an argument.
"""

from datetime import date, datetime, time, timedelta

TODAY = date(2025, 11, 17)


def _today_at(hour: int, minute: int = 0) -> datetime:
    return datetime.combine(TODAY, time(hour, minute))


MONTH_START = _today_at(0).replace(day=1)
LAST_WEEK = _today_at(0) - timedelta(days=7)
PEOPLE_COUNTER_RUN = _today_at(0, 1)
PLATE_RUN = _today_at(1)
DETAILS_RUN = _today_at(2)
LOOKUP_CYCLES = tuple(
    DETAILS_RUN + timedelta(minutes=minutes) for minutes in (0, 3, 6, 9)
)
VEHICLE_RUN = _today_at(3)
PRICE_RUN = _today_at(4)
FACT_RUN = _today_at(6)
FILE_DROP_RUN = _today_at(6)
MAILING_LIST_RUN = _today_at(6, 10)
REBUILD_RUN = _today_at(7)
REPORT_RUN = _today_at(8)

# Earlier runs provide the initial state for demonstrating the incremental jobs.
PREVIOUS_PLATE_RUNS = tuple(PLATE_RUN - timedelta(days=days) for days in (3, 2, 1))
PREVIOUS_VEHICLE_RUN = MONTH_START
PREVIOUS_FILE_DROP_RUN = FILE_DROP_RUN - timedelta(days=10)
PREVIOUS_MAILING_LIST_RUN = MAILING_LIST_RUN - timedelta(days=7)
PREVIOUS_REPORT_RUN = REPORT_RUN - timedelta(days=7)
