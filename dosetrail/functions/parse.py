"""Typed views of logged text: date-times, decimal numbers, digit-only counters and message text.

All parsers return null instead of failing, so one odd cell never stops a load.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The two date-time layouts the machines write: day-first with dots, and ISO with dashes.
_DAY_FIRST = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2}):([0-5]\d)$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"
_NUMBER = r"^[+-]?[0-9]+([.,][0-9]+)?$"
_DIGITS = r"^[0-9]+$"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_datetime(text: Column | str) -> Column:
    """Parse 'dd.MM.yyyy HH:mm:ss' or 'yyyy-MM-dd HH:mm:ss' into TIMESTAMP_NTZ, else null.

    The layout is checked with one regular expression and the fields are then cut at fixed
    positions, so parsing does not depend on the session time zone and stays cheap; impossible
    dates (31.02.) give null.
    """
    t = _c(text)

    def at(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).cast("int")

    day_first = F.try_make_timestamp_ntz(at(7, 4), at(4, 2), at(1, 2), at(12, 2), at(15, 2), at(18, 2))
    iso = F.try_make_timestamp_ntz(at(1, 4), at(6, 2), at(9, 2), at(12, 2), at(15, 2), at(18, 2))
    return (
        F.when(t.rlike(_DAY_FIRST), day_first)
        .when(t.rlike(_ISO), iso)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def start_of_hour(time: Column | str) -> Column:
    """The full hour of a TIMESTAMP_NTZ, without a detour through the session's time zone."""
    t = _c(time)
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.date_part(F.lit("SECOND"), t))


def parse_number(text: Column | str) -> Column:
    """Parse a decimal number written with ',' or '.' as decimal point, else null."""
    t = _c(text)
    return F.when(t.rlike(_NUMBER), F.replace(t, F.lit(","), F.lit(".")).try_cast("double"))


def digits_to_bigint(text: Column | str) -> Column:
    """BIGINT of a digit-only cell, else null (overflow gives null too)."""
    t = _c(text)
    return F.when(t.rlike(_DIGITS), t.try_cast("bigint"))


def digits_to_int(text: Column | str) -> Column:
    """INT of a digit-only cell, else null (overflow gives null too)."""
    t = _c(text)
    return F.when(t.rlike(_DIGITS), t.try_cast("int"))


@pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFC")


def nfc(text: Column | str) -> Column:
    """Unicode NFC form, so composed and decomposed umlauts compare equal.

    Spark has no built-in Unicode normaliser, so this is an Arrow-batched pandas UDF over
    the one text column that needs it.
    """
    return _nfc(_c(text))


def clean_text(text: Column | str) -> Column:
    """NFC, trimmed, with inner white-space runs collapsed to one space; case is kept."""
    return F.trim(F.regexp_replace(nfc(text), r"\s+", " "))
