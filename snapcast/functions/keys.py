"""Keys, stamps and small text rules of the snapshot model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of time stamps inside surrogate keys: millisecond precision, so two
# distinct snapshots can never share a key.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Capture stamp in file names and capture ids: UTC time as yyyyMMdd_HHmmss.
STAMP_FORMAT = "yyyyMMdd_HHmmss"

# Box art size filled into the {width} and {height} placeholders of game art URLs.
BOX_ART_WIDTH = "288"
BOX_ART_HEIGHT = "384"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_time(loaded_at: Column | str) -> Column:
    """Snapshot time of a load: the load time truncated to the millisecond."""
    return F.date_trunc("millisecond", _col(loaded_at)).cast("timestamp_ntz")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a zone-less UTC time stamp."""
    return F.to_date(ts)


def surrogate_key(*cols: Column) -> Column:
    """Lowercase hex MD5 of the columns' text joined without separator; NULL is ''.

    Pass time stamps through ``key_text`` so that they are written with
    millisecond precision.
    """
    return F.md5(F.concat(*[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))


def key_text(c: Column) -> Column:
    """A time stamp as written inside surrogate keys: ``yyyy-MM-dd HH:mm:ss.SSS``."""
    return F.date_format(c, KEY_TIME_FORMAT)


def fill_url_template(url: Column | str) -> Column:
    """Fill the literal ``{width}`` and then ``{height}`` placeholders of an art URL."""
    c = _col(url)
    return F.replace(
        F.replace(c, F.lit("{width}"), F.lit(BOX_ART_WIDTH)), F.lit("{height}"), F.lit(BOX_ART_HEIGHT)
    )


def collector_of(source_file: Column | str) -> Column:
    """First path segment of a landed file name: the collector that captured it."""
    return F.split_part(_col(source_file), F.lit("/"), F.lit(1))


def capture_stamp(source_file: Column | str) -> Column:
    """The ``yyyyMMdd_HHmmss`` stamp in ``<collector>/<entity>/<entity>_<stamp>.json``."""
    return F.regexp_extract(_col(source_file), r"_([0-9]{8}_[0-9]{6})\.json$", 1)


def stamp_time(stamp: Column) -> Column:
    """A ``yyyyMMdd_HHmmss`` stamp read as a UTC time stamp; NULL if malformed."""
    return F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit(STAMP_FORMAT)).cast("timestamp_ntz")
