"""Column expressions that parse access-log lines.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation on the executors and Catalyst can prune and push
down around it.  No Python runs per row.

Two line shapes are handled:

* the raw server line, split on single spaces, where token 0 is the client
  address, tokens 3-4 the bracketed time, token 9 the byte count and token 11
  the quoted URL (Nginx-style main log with a host field before the URL);
* the formatted line ``time<TAB>url<TAB>traffic<TAB>ip`` that the format job
  writes and the clean job reads.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site prefix in front of every content URL, e.g. ``http://www.example.com/video/42``.
SITE_PREFIX = "http://www.example.com/"

# Zone in which normalized times are shown (local time of the site).
SITE_ZONE = "+08:00"

# Raw-line token positions and the minimum number of tokens of a usable line.
IP_TOKEN = 0
TIME_TOKENS = (3, 4)
BYTES_TOKEN = 9
URL_TOKEN = 11
MIN_RAW_TOKENS = 12

# Reasons a line is set aside, in the order they are checked.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TRAFFIC = "bad_traffic"
FOREIGN_URL = "foreign_url"
BAD_CONTENT_ID = "bad_content_id"
BAD_TIME = "bad_time"
REJECT_REASONS = (TOO_FEW_FIELDS, BAD_TRAFFIC, FOREIGN_URL, BAD_CONTENT_ID, BAD_TIME)

OUTPUT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# A whole string of optional sign and ASCII digits (``\z``: no trailing newline).
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def zone_offset_seconds(zone: str) -> int:
    """Seconds east of UTC for an offset written ``+08:00``, ``+0800`` or ``-05``."""
    m = re.fullmatch(r"([+-])(\d{2}):?(\d{2})?", zone.strip())
    if not m:
        raise ValueError(f"zone must be a numeric offset such as +08:00, got {zone!r}")
    seconds = int(m.group(2)) * 3600 + int(m.group(3) or 0) * 60
    return seconds if m.group(1) == "+" else -seconds


def raw_tokens(line: Column, limit: int = MIN_RAW_TOKENS + 1) -> Column:
    """Tokens of a raw line: trailing spaces removed, then split on single spaces.

    Empty tokens between doubled spaces count, so a doubled space shifts the
    later fields, as in the servers' own field numbering.  Only the first
    ``MIN_RAW_TOKENS`` tokens are ever read, so the split stops after
    ``limit - 1`` separators and leaves the rest of the line (the long agent
    text) in the last element: the token count still tells whether a line is
    long enough, at a fraction of the cost.
    """
    return F.split(F.regexp_replace(line, r" +\z", ""), " ", limit)


def signed_long(text: Column) -> Column:
    """``text`` as a long when it is an optional sign plus digits within range, else null.

    The regular expression keeps out what a plain cast would accept, such as
    surrounding spaces or a decimal point.
    """
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def bracket_text(text: Column) -> Column:
    """The text between the first ``[`` and the last ``]``, or ``''``."""
    return F.regexp_extract(text, r"(?s)^[^\[]*\[(.*)\][^\]]*\z", 1)


# Bracketed log time, e.g. ``10/Nov/2016:00:01:02 +0800`` (English month, numeric offset).
LOG_TIME_PATTERN = "d/MMM/yyyy:HH:mm:ss Z"


def log_time_seconds(text: Column, zone: str = SITE_ZONE) -> Column:
    """Wall-clock seconds in ``zone`` of a bracketed log time; the epoch if unreadable.

    The text between the brackets is read as day/English month/year:hour:
    minute:second and a numeric zone offset.  Unreadable text and impossible
    dates (``30/Feb``) give 0, the epoch.  The instant is taken as epoch
    seconds and shifted by the fixed offset, so the session time zone plays
    no part.
    """
    instant = F.try_to_timestamp(bracket_text(text), F.lit(LOG_TIME_PATTERN))
    return F.coalesce(F.unix_seconds(instant), F.lit(0)) + F.lit(zone_offset_seconds(zone))


def log_time_readable(text: Column) -> Column:
    """Whether a bracketed log time can be read (see :func:`log_time_seconds`)."""
    return F.try_to_timestamp(bracket_text(text), F.lit(LOG_TIME_PATTERN)).isNotNull()


def bracketed_time_seconds(line: Column, zone: str = SITE_ZONE) -> Column:
    """:func:`log_time_seconds` of the text between a line's first ``[`` and the next ``]``."""
    return log_time_seconds(F.regexp_extract(line, r"\[[^\]]*\]", 0), zone)


def request_target(request: Column) -> Column:
    """The second word of a request such as ``GET /video/12 HTTP/1.1``, or ``''``."""
    return F.regexp_extract(request, r"^ *[^ ]+ +([^ ]+)", 1)


def normalize_log_time(text: Column, zone: str = SITE_ZONE) -> Column:
    """A bracketed log time shown as ``yyyy-MM-dd HH:mm:ss`` in ``zone``.

    Unreadable text gives the epoch shown in ``zone`` (``1970-01-01
    08:00:00`` for +08:00).  In a DataFrame, prefer computing
    :func:`log_time_seconds` as its own column and formatting that with
    :func:`wall_clock_text`, which keeps the generated code small.
    """
    return wall_clock_text(log_time_seconds(text, zone))


def raw_time_text(tok: Column) -> Column:
    """The two time tokens of a raw line joined by one space."""
    return F.concat(F.get(tok, TIME_TOKENS[0]), F.lit(" "), F.get(tok, TIME_TOKENS[1]))


def format_raw_tokens(tok: Column, seconds: Column) -> dict[str, Column]:
    """Columns of the formatted record taken from the tokens of a raw line.

    ``tok`` holds :func:`raw_tokens` and ``seconds`` holds
    :func:`log_time_seconds` of :func:`raw_time_text`, each computed once in
    its own projection so the generated code stays small.  Returns ``time``,
    ``url`` (quotes removed), ``traffic`` (as written), ``ip`` (as written)
    and ``reject_reason`` (``too_few_fields`` for a line under twelve
    tokens, else null).
    """
    return {
        "time": wall_clock_text(seconds),
        "url": F.replace(F.get(tok, URL_TOKEN), F.lit('"'), F.lit("")),
        "traffic": F.get(tok, BYTES_TOKEN),
        "ip": F.get(tok, IP_TOKEN),
        "reject_reason": F.when(F.size(tok) < MIN_RAW_TOKENS, F.lit(TOO_FEW_FIELDS)),
    }


def formatted_line(time: Column, url: Column, traffic: Column, ip: Column) -> Column:
    """The tab-joined formatted line."""
    return F.concat_ws("\t", time, url, traffic, ip)


def formatted_fields(line: Column) -> Column:
    """Tab-separated fields of a formatted line, trailing empty fields dropped."""
    return F.split(F.regexp_replace(line, r"\t+\z", ""), "\t")


def content_segments(url: Column, prefix: str = SITE_PREFIX) -> Column:
    """Path segments after the first ``prefix`` in ``url``, trailing slashes dropped.

    Null when ``url`` does not contain the prefix (case matters).
    """
    prefix_at = F.instr(url, prefix)
    rest = F.substring(url, prefix_at + F.lit(len(prefix)), F.lit(1 << 30))
    return F.when(prefix_at > 0, F.split(F.regexp_replace(rest, r"/+\z", ""), "/"))


def parse_formatted_fields(fields: Column, segments: Column) -> dict[str, Column]:
    """Columns of an access fact from :func:`formatted_fields` and :func:`content_segments`.

    Fields past the fourth are ignored.  ``reject_reason`` is the first that
    applies of ``too_few_fields``, ``bad_traffic``, ``foreign_url``,
    ``bad_content_id`` and ``bad_time``, and null for an accepted line.
    ``city`` is not set here: it comes from the region lookup.
    """
    time = F.get(fields, 0)
    traffic = signed_long(F.get(fields, 2))
    has_two = F.size(segments) >= 2
    content_id = signed_long(F.get(segments, 1))
    reason = (
        F.when(F.size(fields) < 4, F.lit(TOO_FEW_FIELDS))
        .when(traffic.isNull(), F.lit(BAD_TRAFFIC))
        .when(segments.isNull(), F.lit(FOREIGN_URL))
        .when(has_two & content_id.isNull(), F.lit(BAD_CONTENT_ID))
        .when(F.length(time) < 10, F.lit(BAD_TIME))
    )
    return {
        "url": F.get(fields, 1),
        "cms_type": F.when(has_two, F.get(segments, 0)).otherwise(F.lit("")),
        "cms_id": F.when(has_two, content_id).otherwise(F.lit(0).cast("bigint")),
        "traffic": traffic,
        "ip": F.get(fields, 3),
        "time": time,
        "day": day_of(time),
        "reject_reason": reason,
    }


def day_of(time: Column) -> Column:
    """Partition key ``yyyyMMdd``: the first ten characters of ``time`` without dashes."""
    return F.replace(F.substring(time, 1, 10), F.lit("-"), F.lit(""))


def hour_of(time: Column) -> Column:
    """Hour of day from characters 12-13 of a ``yyyy-MM-dd HH:mm:ss`` text, or null."""
    hh = F.substring(time, 12, 2)
    return F.when(
        hh.rlike(r"^[0-9]{2}\z") & (hh.try_cast("int") <= 23), hh.try_cast("int")
    )


def wall_clock_seconds(time: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a ``yyyy-MM-dd HH:mm:ss`` wall-clock text.

    No zone is applied: the text is a local wall clock and the difference of
    two results is the elapsed time between them.  Unreadable text or an
    impossible date gives null.  Only dates and integers are used, because
    zone-less timestamps still pass through the session zone in some
    functions and would shift times that fall in a daylight-saving gap.
    """
    pattern = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
    date = F.try_to_date(F.regexp_extract(time, pattern, 1), "yyyy-MM-dd")
    h, m, s = (F.regexp_extract(time, pattern, i).try_cast("bigint") for i in (2, 3, 4))
    ok = time.rlike(pattern) & (h <= 23) & (m <= 59) & (s <= 59)
    days = F.datediff(date, F.lit("1970-01-01").cast("date")).cast("bigint")
    return F.when(ok, days * 86400 + h * 3600 + m * 60 + s)


def wall_clock_text(seconds: Column) -> Column:
    """Inverse of :func:`wall_clock_seconds`: ``yyyy-MM-dd HH:mm:ss``."""
    days = F.floor(seconds / 86400).cast("int")
    rest = seconds - days.cast("bigint") * 86400

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    date = F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")
    return F.concat(
        date, F.lit(" "), two(F.floor(rest / 3600)), F.lit(":"),
        two(F.floor(rest / 60) % 60), F.lit(":"), two(rest % 60),
    )
