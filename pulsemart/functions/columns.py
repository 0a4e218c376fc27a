"""Column expressions shared by the warehouse: parsing, time and key helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str



def epoch_start() -> Column:
    """Start of the Unix epoch as a zoneless timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

#: Integer text: optional sign and digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(text: ColumnOrName, type_name: str = "bigint") -> Column:
    """Text to an integer, NULL unless the whole text is an integer that fits."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def representable(epoch: ColumnOrName) -> Column:
    """Whether a timestamp, which counts microseconds in 64 bits, can hold these epoch seconds."""
    return _col(epoch).between(-(2**63 // 10**6), 2**63 // 10**6 - 1)


def epoch_to_timestamp(epoch: ColumnOrName) -> Column:
    """Epoch seconds (bigint) to a zoneless UTC timestamp, whatever the session zone.

    NULL for an epoch that no timestamp can hold, as broken device clocks send them.
    """
    return F.when(representable(epoch), F.timestamp_add("SECOND", _col(epoch), epoch_start()))


def format_clock(hour: ColumnOrName, minute: ColumnOrName, second: ColumnOrName) -> Column:
    """Zero-padded ``HH:mm:ss`` text."""
    return F.format_string("%02d:%02d:%02d", _col(hour), _col(minute), _col(second))


def clock_text(ts: ColumnOrName) -> Column:
    """Whole-second time of day of a timestamp as ``HH:mm:ss``."""
    c = _col(ts)
    parts = F.hour(c), F.minute(c), F.second(c)
    # Padding takes a fraction of the time of formatting, which every row of the fact would pay.
    padded = F.concat_ws(":", *[F.lpad(part.cast("string"), 2, "0") for part in parts])
    return F.when(c.isNotNull(), padded).otherwise(format_clock(*parts))


def time_of_day(hour: ColumnOrName) -> Column:
    """Four-part day period of an hour: Night, Morning, Afternoon, Evening."""
    h = _col(hour)
    return (F.when(h < 6, "Night").when(h < 12, "Morning")
            .when(h < 18, "Afternoon").otherwise("Evening"))


def int_to_date(yyyymmdd: ColumnOrName) -> Column:
    """Integer ``YYYYMMDD`` to a date; NULL unless it is a valid calendar date."""
    text = _col(yyyymmdd).cast("string")
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def key_text(c: ColumnOrName) -> Column:
    """Deterministic text of a key part; timestamps keep their microseconds."""
    return F.coalesce(_col(c).cast("string"), F.lit("<null>"))


def surrogate_key(*cols: ColumnOrName) -> Column:
    """MD5 of the parts joined by ``-``, NULL written as ``<null>``.

    Equal parts give equal keys; timestamps are rendered with every fraction
    digit, so versions that differ by a microsecond get different keys.
    """
    return F.md5(F.concat_ws("-", *[key_text(c) for c in cols]))


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Mean rounded half up to two places, from an integer sum and count.

    Exact integer arithmetic avoids the double-rounding ties of ``round(avg)``;
    NULL when there is nothing to average.
    """
    s, n = _col(total).cast("bigint"), _col(count).cast("bigint")
    return F.when(n > 0, F.floor((s * 200 + n) / (n * 2)) / F.lit(100.0))


def shift_years(d: ColumnOrName, years: int) -> Column:
    """Date moved by whole years; 29 February becomes 28 February in other years."""
    return F.add_months(_col(d), 12 * years)


def age_in_years(birth: ColumnOrName, on: ColumnOrName) -> Column:
    """Completed years from a birth date to a date (29 February counts on 1 March)."""
    b, d = _col(birth), _col(on)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def season(month: ColumnOrName, southern: Column | None = None) -> Column:
    """Meteorological season of a month, flipped where ``southern`` is true."""
    m = _col(month)
    north = (F.when(m.isin(12, 1, 2), "winter").when(m.isin(3, 4, 5), "spring")
             .when(m.isin(6, 7, 8), "summer").when(m.isin(9, 10, 11), "autumn"))
    if southern is None:
        return north
    south = (F.when(m.isin(12, 1, 2), "summer").when(m.isin(3, 4, 5), "autumn")
             .when(m.isin(6, 7, 8), "winter").when(m.isin(9, 10, 11), "spring"))
    return F.when(southern, south).otherwise(north)


def close_open_end(end: ColumnOrName, as_of: str | None) -> Column:
    """A version's end, with an open end replaced by ``as_of`` (or now)."""
    bound = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
    return F.coalesce(_col(end), bound)


def cast_columns(df, spec: dict[str, str], lenient: bool = False):
    """Cast the named columns to the given types (``try_cast`` when lenient); others unchanged."""
    cols = []
    for name in df.columns:
        if name in spec:
            c = F.col(name).try_cast(spec[name]) if lenient else F.col(name).cast(spec[name])
            cols.append(c.alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def json_path(text: ColumnOrName, path: str, type_name: str = "string") -> Column:
    """A value at a JSON path (``$.a.b``) of JSON text; NULL when missing or not convertible."""
    return F.try_variant_get(F.try_parse_json(_col(text)), path, type_name)


def json_text(value: ColumnOrName) -> Column:
    """A struct, map or array rendered as compact JSON text."""
    return F.to_json(_col(value))
