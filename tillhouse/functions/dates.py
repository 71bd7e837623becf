"""Date keys, calendar labels and UTC instants."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
_MICROS_PER_DAY = 86_400_000_000


def date_key(date: str) -> Column:
    """The date as the number ``yyyyMMdd``."""
    return F.expr(f"year({date}) * 10000L + month({date}) * 100 + day({date})")


def date_from_key(key: str) -> Column:
    """The date that a ``yyyyMMdd`` number stands for."""
    return F.expr(f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)")


def month_start(date: str) -> Column:
    """The first day of the date's month: a cheaper grouping key than its label."""
    return F.trunc(date, "month")


def year_label(date: str) -> Column:
    """The date's year as four digits."""
    return F.expr(f"left(string({date}), 4)")


def month_label(date: str) -> Column:
    """The date's month as ``yyyy-MM``."""
    return F.expr(f"left(string({date}), 7)")


def holiday_label(is_holiday: str = "is_holiday") -> Column:
    """The legend text of a holiday flag."""
    flagged = F.col(is_holiday)
    return F.when(flagged, "Holiday").when(~flagged, "Non-Holiday").otherwise("Unknown")


def utc_date(timestamp: str) -> Column:
    """The day on which a timestamp falls in UTC."""
    micros = f"unix_micros({timestamp})"
    midnight = f"({micros} - pmod({micros}, {_MICROS_PER_DAY}))"
    return F.date_from_unix_date(
        F.expr(f"{midnight} div {_MICROS_PER_DAY}").cast("int")
    )


def format_utc_timestamp(timestamp: str) -> Column:
    """A timestamp in UTC as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    second = (
        f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    )
    fraction = f"lpad(string(pmod(unix_micros({timestamp}), 1000000)), 6, '0')"
    return F.expr(f"concat(string({second}), '.', {fraction})")


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal."""
    return F.expr(f"timestamp_micros({to_micros(moment)}L)")


def to_micros(moment: datetime) -> int:
    """Microseconds since the epoch. A naive time is refused: it names no instant."""
    if moment.tzinfo is None:
        raise ValueError(f"{moment} has no time zone")
    return (moment - _EPOCH) // _MICROSECOND


def from_micros(micros: int) -> datetime:
    """The UTC time that lies so many microseconds after the epoch."""
    return _EPOCH + micros * _MICROSECOND
