"""UTC calendar arithmetic. It works on epoch numbers, so the session's time zone plays no part."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from velolake.functions.numbers import rounded_ratio

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_MINUTE = _ISO_DATE + "[T ][0-9]{2}:[0-9]{2}"
_ISO_SECOND = _ISO_MINUTE + ":[0-9]{2}([.][0-9]+)?"
_ISO_OFFSET = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def as_utc(moment: datetime) -> datetime:
    """The same instant in UTC. A time without a zone is taken to be UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime) -> str:
    """A timestamp literal."""
    return f"timestamp_micros({(as_utc(moment) - _EPOCH) // timedelta(microseconds=1)})"


def period_index(time: str, seconds: int) -> str:
    """How many whole periods of this length lie between 1970 and the time."""
    return f"floor(unix_seconds({time}) / {seconds})"


def period_start(time: str, seconds: int) -> str:
    """The time rounded down to a multiple of `seconds`."""
    return f"timestamp_seconds({period_index(time, seconds)} * {seconds})"


def hour_of_day(time: str) -> str:
    return f"int(pmod({period_index(time, HOUR)}, 24))"


def weekday(time: str) -> str:
    """0 for Sunday to 6 for Saturday. 1970 began on a Thursday."""
    return f"int(pmod({period_index(time, DAY)} + 4, 7))"


def is_weekend(time: str) -> str:
    return f"({weekday(time)} IN (0, 6))"


def utc_date(time: str) -> str:
    return f"date_from_unix_date(int({period_index(time, DAY)}))"


def month_key(time: str) -> str:
    """The UTC month as the number YYYYMM."""
    return f"(year({utc_date(time)}) * 100 + month({utc_date(time)}))"


def day_key(time: str) -> str:
    """The UTC day as the number YYYYMMDD."""
    return f"({month_key(time)} * 100 + day({utc_date(time)}))"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def whole_seconds_between(start: str, end: str) -> str:
    """Elapsed seconds, truncated toward zero."""
    return f"({micros_between(start, end)} div {MICROS_PER_SECOND})"


def rounded_duration(start: str, end: str, unit_s: int = 1) -> str:
    """Elapsed time in units of `unit_s` seconds, rounded half away from zero."""
    return rounded_ratio(micros_between(start, end), f"{unit_s * MICROS_PER_SECOND}L")


def parse_iso(text: str) -> str:
    """An ISO 8601 date or time, in UTC unless it names an offset; null if unreadable."""
    return f"""try_cast(CASE
        WHEN {text} RLIKE '^{_ISO_SECOND}{_ISO_OFFSET}$' THEN {text}
        WHEN {text} RLIKE '^{_ISO_SECOND}$' THEN {text} || 'Z'
        WHEN {text} RLIKE '^{_ISO_MINUTE}{_ISO_OFFSET}$' THEN overlay({text} PLACING ':00' FROM 17 FOR 0)
        WHEN {text} RLIKE '^{_ISO_MINUTE}$' THEN {text} || ':00Z'
        WHEN {text} RLIKE '^{_ISO_DATE}$' THEN {text} || 'T00:00:00Z'
    END AS timestamp)"""


@dataclass(frozen=True)
class TimeRange:
    """A span of time that includes both ends. An end left out is open."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def looking_back(cls, as_of: datetime, seconds: int) -> "TimeRange":
        """Everything from `seconds` before `as_of` on, rows newer than `as_of` included."""
        return cls(start=as_utc(as_of) - timedelta(seconds=seconds))

    @classmethod
    def from_micros(cls, start: int, end: int) -> "TimeRange":
        return cls(
            _EPOCH + timedelta(microseconds=start), _EPOCH + timedelta(microseconds=end)
        )

    def with_lead(self, seconds: int) -> "TimeRange":
        """The range from `seconds` earlier on."""
        return TimeRange(
            self.start and as_utc(self.start) - timedelta(seconds=seconds), self.end
        )

    def whole_months(self) -> "TimeRange":
        """The range widened to the first and the last instant of the UTC months that it touches."""

        def month_start(moment: datetime) -> datetime:
            return as_utc(moment).replace(
                day=1, hour=0, minute=0, second=0, microsecond=0
            )

        end = self.end and month_start(
            month_start(self.end) + timedelta(days=31)
        ) - timedelta(microseconds=1)
        return TimeRange(self.start and month_start(self.start), end)

    def split_by(self, seconds: int) -> tuple["TimeRange", list["TimeRange"]]:
        """The whole periods of this length within the range, and the broken ones at its ends."""
        period = timedelta(seconds=seconds)
        tick = timedelta(microseconds=1)
        start, end = (moment and as_utc(moment) for moment in (self.start, self.end))
        first = start and start + (_EPOCH - start) % period
        last = end and end - (end + tick - _EPOCH) % period
        if start and end and first > last:
            return EMPTY_TIME_RANGE, [self]
        head = [TimeRange(start, first - tick)] if first != start else []
        tail = [TimeRange(last + tick, end)] if last != end else []
        return TimeRange(first, last), head + tail

    def holds(self, time: str) -> str:
        """The condition that a time lies in the range."""
        limits = [
            f"{time} {test} {timestamp_literal(end)}"
            for test, end in ((">=", self.start), ("<=", self.end))
            if end
        ]
        return " AND ".join(limits) or "true"

    def touches(self, period_key: str) -> bool:
        """Whether the range overlaps a UTC month (YYYYMM) or day (YYYYMMDD)."""

        def key(moment: datetime) -> str:
            return as_utc(moment).date().isoformat().replace("-", "")[: len(period_key)]

        return (not self.start or key(self.start) <= period_key) and (
            not self.end or period_key <= key(self.end)
        )


ALL_TIME = TimeRange()
EMPTY_TIME_RANGE = TimeRange.from_micros(1, 0)
