"""Date parsing and calendar attributes, all as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Season labels by month.  "names" is the reporting form; "codes0" and
# "codes1" are the numeric encodings used as model features; "fall" is the
# US spelling.  Winter is December to February, then three months each.
SEASON_LABELS = {
    "names": ("Winter", "Spring", "Summer", "Autumn"),
    "fall": ("Winter", "Spring", "Summer", "Fall"),
    "codes0": (0, 1, 2, 3),
    "codes1": (1, 2, 3, 4),
}


DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``day/month/yyyy`` text (one- or two-digit day and month) to a date.

    Anything else -- ISO dates, impossible dates such as 31/02/2017, junk,
    empty text -- becomes null.  With ``strict=True`` an unparseable
    non-null value raises instead, as an eager pandas parse would.
    """
    if strict:
        return F.to_date(_col(c), "d/M/yyyy")
    # The pattern letters alone would also take 001/2/2017 and the year 0000.
    typed = F.when(_col(c).rlike(DAY_FIRST), _col(c))
    return F.try_to_date(typed, "d/M/yyyy")


def week_ending(c: ColumnOrName) -> Column:
    """Label of the Monday-to-Sunday week holding the date: that Sunday."""
    return F.date_add(F.trunc(_col(c), "week"), 6)


def month_start(c: ColumnOrName) -> Column:
    return F.trunc(_col(c), "month")


def month_end(c: ColumnOrName) -> Column:
    return F.last_day(_col(c))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole days from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.datediff(_col(end), _col(start))


def season(month: ColumnOrName, labels: str = "names") -> Column:
    """Season of a month number (1-12) under one of the label sets."""
    winter, spring, summer, autumn = SEASON_LABELS[labels]
    m = _col(month)
    return (
        F.when(m.isin(12, 1, 2), F.lit(winter))
        .when(m.isin(3, 4, 5), F.lit(spring))
        .when(m.isin(6, 7, 8), F.lit(summer))
        .when(m.isin(9, 10, 11), F.lit(autumn))
    )


def calendar_features(df: DataFrame, date_col: str) -> DataFrame:
    """Add year, month, month name, ISO week, weekday name, quarter and season."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "month_name": F.date_format(d, "MMMM"),
            "iso_week": F.weekofyear(d),
            "weekday_name": F.date_format(d, "EEEE"),
            "quarter": F.quarter(d),
            "season": season(F.month(d)),
        }
    )
