"""Run times and change windows. All datetimes are naive and interpreted as UTC, like the source timestamps."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

_TIMESTAMP_PATTERN = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", re.ASCII)
_HEAD_OFFICE_ZONE = timezone(timedelta(hours=-7))


def parse_time(value: str | datetime, *, ignore_suffix: bool = False) -> datetime:
    """Parse and validate a ``yyyy-MM-dd HH:mm:ss`` parameter.

    Schedulers often append fractional seconds or UTC offsets; ``ignore_suffix`` parses only the first 19 characters.
    """
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError(f"times carry no zone and mean UTC, got {value!r}")
        return value
    text = value[:19] if ignore_suffix else value
    if not _TIMESTAMP_PATTERN.fullmatch(text):
        raise ValueError(f"expected a time like '2021-04-30 02:00:00', got {value!r}")
    return datetime.fromisoformat(text)


def format_run_time(run_time: datetime) -> str:
    """Format a run time for use in tables."""
    return run_time.isoformat(" ", "seconds")


def format_folder_timestamp(run_time: datetime) -> str:
    """Format a run time for use in folder names."""
    return run_time.strftime("%Y%m%d%H%M%S")


def head_office_now() -> datetime:
    """Return the current time at head office, which is UTC-7 all year."""
    return datetime.now(_HEAD_OFFICE_ZONE).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class TimeWindow:
    """A half-open interval ``[start, end)``, so consecutive windows have no overlaps or gaps."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"a window must start before it ends, got {self}")

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    @classmethod
    def parse(
        cls, start: str | datetime, end: str | datetime, *, ignore_suffix: bool = False
    ) -> TimeWindow:
        return cls(
            parse_time(start, ignore_suffix=ignore_suffix),
            parse_time(end, ignore_suffix=ignore_suffix),
        )

    @property
    def label(self) -> str:
        return (
            f"{format_folder_timestamp(self.start)}-{format_folder_timestamp(self.end)}"
        )

    def without(self, others: Iterable[TimeWindow]) -> Iterator[TimeWindow]:
        """Yield the parts of this window not covered by ``others``, in chronological order."""
        start = self.start
        for other in sorted(others, key=lambda window: window.start):
            if start < min(other.start, self.end):
                yield TimeWindow(start, min(other.start, self.end))
            start = max(start, other.end)
        if start < self.end:
            yield TimeWindow(start, self.end)

    def months(self) -> Iterator[TimeWindow]:
        """Split this window at calendar month boundaries."""
        start = self.start
        while start < self.end:
            end = min(
                self.end,
                datetime(start.year + start.month // 12, start.month % 12 + 1, 1),
            )
            yield TimeWindow(start, end)
            start = end


# Default reporting period for the built-in jobs: the April 2021 month-end close.
PERIOD_END = datetime(2021, 5, 1)
LAST_MONTH = TimeWindow(datetime(2021, 4, 1), PERIOD_END)
MONTH_BEFORE = TimeWindow(datetime(2021, 3, 1), LAST_MONTH.start)
LAST_TWO_MONTHS = TimeWindow(MONTH_BEFORE.start, PERIOD_END)
LAST_THREE_MONTHS = TimeWindow(datetime(2021, 2, 1), PERIOD_END)
LAST_NIGHTLY_RUN = datetime(2021, 4, 30, 2)
PREVIOUS_WEEK_RUN = LAST_NIGHTLY_RUN - timedelta(days=7)
MISSED_NIGHTLY_RUNS = tuple(
    datetime(2021, 4, 29, 2) + timedelta(days=day_offset) for day_offset in range(5)
)
BOOKING_HISTORY = TimeWindow(datetime(2019, 1, 1), datetime(2021, 3, 29, 15, 0, 1))
BOOKING_DELTA = TimeWindow(BOOKING_HISTORY.end, PERIOD_END)
ALL_BOOKINGS = TimeWindow(BOOKING_HISTORY.start, PERIOD_END)
