"""Instants from text: zoned ISO-8601 times and compact file-name stamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zoned ISO-8601: date YYYY-MM-DD or YYYYMMDD, 'T' or space, hh[[:]mm[[:]ss[(.|,)f{1,6}]]],
# then Z or an offset +hh, +hhmm or +hh:mm.
ISO_INSTANT = (
    r"^([0-9]{4})(?:-([0-9]{2})-([0-9]{2})|([0-9]{2})([0-9]{2}))[T ]"
    r"([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,]([0-9]{1,6}))?)?)?"
    r"(Z|([+-])([0-9]{2})(?::?([0-9]{2}))?)\z"
)


# The matched fields in a fixed order, comma-separated: year, month, day,
# hour, minute, second, fraction, offset sign, offset hours, offset minutes.
# Groups that did not take part come out empty.
_FIELDS = "$1,$2$4,$3$5,$6,$7,$8,$9,$11,$12,$13"


def iso_parts(text: Column) -> Column:
    """The fields of zoned ISO-8601 text as an array of ten strings, or NULL.

    One pattern match and one rewrite; :func:`instant_from_parts` turns the
    fields into an instant.  Kept separate so array-lambda code can compute
    the parts once and read them many times.
    """
    return F.when(text.rlike(ISO_INSTANT), F.split(F.regexp_replace(text, ISO_INSTANT, _FIELDS), ","))


def instant_from_parts(parts: Column) -> Column:
    """UTC instant from :func:`iso_parts`, NULL when the fields name no real time.

    Fields are range-checked (no hour 24, no leap second, offsets below 24
    hours) and the calendar date is validated by ``try_make_timestamp``, so
    30 February gives NULL.
    """
    def num(i: int, default: int | None = None) -> Column:
        v = F.get(parts, i)
        if default is None:
            return v.try_cast("int")
        return F.when(v == "", F.lit(default)).otherwise(v.try_cast("int"))

    year, month, day, hour = num(0), num(1), num(2), num(3)
    minute, second = num(4, 0), num(5, 0)
    frac = F.get(parts, 6)
    micros = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 6, "0").try_cast("int"))
    off_sign = F.when(F.get(parts, 7) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_hour, off_min = num(8, 0), num(9, 0)
    in_range = ((hour < 24) & (minute < 60) & (second < 60) & (off_hour < 24) & (off_min < 60))
    local = F.try_make_timestamp(year, month, day, hour, minute, second.cast("decimal(8,6)"),
                                 F.lit("UTC"))
    offset_us = off_sign * (off_hour * 3600 + off_min * 60).cast("long") * 1_000_000
    instant = F.timestamp_micros(F.unix_micros(local) + micros - offset_us)
    return F.when(parts.isNotNull() & in_range & local.isNotNull(), instant)


def parse_iso_instant(text: Column) -> Column:
    """UTC instant named by zoned ISO-8601 text, or NULL when it is not one."""
    return instant_from_parts(iso_parts(text))


# Compact UTC stamp used in snapshot file names: yyyyMMdd'T'HHmmss'Z'.
COMPACT_STAMP = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})Z\z"


def parse_compact_stamp(text: Column) -> Column:
    """UTC instant of a ``yyyyMMddTHHmmssZ`` stamp, NULL unless it is a real date and time."""
    g = [F.regexp_extract(text, COMPACT_STAMP, i).try_cast("int") for i in range(1, 7)]
    ok = text.rlike(COMPACT_STAMP) & (g[3] < 24) & (g[4] < 60) & (g[5] < 60)
    ts = F.try_make_timestamp(g[0], g[1], g[2], g[3], g[4], g[5].cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(ok, ts)


def snapshot_stamp(file_name: Column) -> Column:
    """Retrieval instant encoded in a snapshot file name, or NULL.

    The stem is the name without its last extension; one leading
    ``alerts_`` is removed; the rest must be a compact UTC stamp.
    """
    stem = F.regexp_extract(file_name, r"^(.*)\.[^.]*\z", 1)
    stem = F.when(file_name.contains("."), stem).otherwise(file_name)
    stamp = F.regexp_replace(stem, r"^alerts_", "")
    return parse_compact_stamp(stamp)


def format_compact_stamp(ts: Column) -> Column:
    """Inverse of :func:`parse_compact_stamp` (session time zone must be UTC)."""
    return F.date_format(ts, "yyyyMMdd'T'HHmmss'Z'")
