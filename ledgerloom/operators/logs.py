"""Access-log parsing and roll-up (combined log format)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.distinct import distinct_per_group

# The combined-format line: address, ident, user, [timestamp offset], "request",
# status, size, "referrer", "agent", then any tail. Java regex classes are ASCII.
ACCESS_LOG_PATTERN = (
    r'^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)".*'
)

ANONYMOUS_USER = "-"


#: All captured fields in one replacement. None of them but the time can hold a newline, so the time comes last.
_FIELDS = ("ip", "user_name", "request", "status", "size", "stamp")
_FIELD_LINES = "$1\n$3\n$5\n$6\n$7\n$4"


def log_fields(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, parsed`` and the text of each captured field, null where the line does not fit."""
    value = F.col("value")
    whole = ACCESS_LOG_PATTERN.removesuffix(".*") + r"(?s:.*)"
    found = F.when(value.rlike(ACCESS_LOG_PATTERN), F.split(F.regexp_replace(value, whole, _FIELD_LINES), "\n", len(_FIELDS)))
    split = lines.select("file_name", "line_no", found.alias("_f"))
    # A one-element inline keeps later filters from running the pattern again for each field they use.
    fields = F.struct(F.col("_f").isNotNull().alias("parsed"), *[F.get("_f", F.lit(i)).alias(c) for i, c in enumerate(_FIELDS)])
    return split.select("file_name", "line_no", F.inline(F.array(fields)))


def size_bytes(size: Column) -> Column:
    """A response size; one that is not all digits (such as ``-``) reads as 0."""
    return F.coalesce(F.when(size.rlike(r"^[0-9]+\z"), size.try_cast("bigint")), F.lit(0).cast("bigint"))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Lines to ``file_name, line_no, ip, user_name, request, status, n_bytes, parsed``.

    Non-matching lines keep their file and line with null fields and 0 bytes.
    """
    n_bytes = size_bytes(F.col("size")).alias("n_bytes")
    return log_fields(lines).select("file_name", "line_no", "ip", "user_name", "request", "status", n_bytes, "parsed")


def unmatched_lines(lines: DataFrame) -> DataFrame:
    """Input rows that do not fit the format, unchanged."""
    return lines.filter(~F.col("value").rlike(ACCESS_LOG_PATTERN)).select("file_name", "line_no", "value")


def log_rollup(log: DataFrame) -> DataFrame:
    """Requests and bytes per (ip, user_name, request).

    Anonymous matching lines and non-matching lines share one all-null group;
    anonymous lines add their bytes, non-matching lines add 0.
    """
    named = F.col("parsed") & (F.col("user_name") != ANONYMOUS_USER)
    keys = [F.when(named, F.col(c)).alias(c) for c in ("ip", "user_name", "request")]
    return log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum("n_bytes").cast("bigint").alias("total_bytes")
    )


def rollup_report_lines(rollup: DataFrame) -> DataFrame:
    """``(<ip>,<user>,<request>)\\tbytes=<bytes>\\tn=<requests>``; null keys print as ``null``."""

    def shown(c: str):
        return F.coalesce(F.col(c), F.lit("null"))

    line = F.concat(
        F.lit("("),
        shown("ip"),
        F.lit(","),
        shown("user_name"),
        F.lit(","),
        shown("request"),
        F.lit(")\tbytes="),
        F.col("total_bytes").cast("string"),
        F.lit("\tn="),
        F.col("n_requests").cast("string"),
    )
    return rollup.select("ip", "user_name", "request", line.alias("line"))


def approx_clients_per_request(log: DataFrame) -> DataFrame:
    """Distinct client addresses per request line over matching lines, by fingerprint."""
    return distinct_per_group(log.filter(F.col("parsed")), ["request"], ["ip"], "approx_clients")


MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
_STAMP = r"^([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}:[0-9]{2}:[0-9]{2})\s([+-][0-9]{2})([0-9]{2})\z"

#: Requests of a client at most so many seconds apart belong to one visit.
VISIT_GAP = 30 * 60


def _month(name: Column) -> Column:
    place = F.array_position(F.array(*map(F.lit, MONTHS)), name)
    return F.when(place > 0, F.lpad(place.cast("string"), 2, "0"))


def log_day(stamp: Column) -> Column:
    """The date as written in a log time, whatever its offset; null if it is not in the calendar."""
    parts = [F.substring(stamp, i, n) for i, n in ((8, 4), (4, 3), (1, 2))]
    digits = F.substring(stamp, 1, 11).rlike(r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}\z")
    return F.when(digits, F.concat_ws("-", parts[0], F.coalesce(_month(parts[1]), F.lit("x")), parts[2]).try_cast("date"))


def log_time(stamp: Column) -> Column:
    """The point in time of a log time with its offset; null if it is not a real one."""
    day, month, year, clock, hours, minutes = (F.regexp_extract(stamp, _STAMP, i) for i in range(1, 7))
    return F.concat(year, F.lit("-"), _month(month), F.lit("-"), day, F.lit(" "), clock, hours, F.lit(":"), minutes).try_cast("timestamp")


def client_visits(fields: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Visits per client: first and last request, how many, their bytes, and those with status 400 or higher.

    Requests in the same stretch of ``gap`` seconds always belong together, so they are added up before anything is
    shuffled or sorted. A client that never pauses then has a few dozen rows a day, however many requests it sends.
    """
    second = F.unix_timestamp(log_time(F.col("stamp")))
    stretches = (
        fields.where("parsed")
        .select("ip", "user_name", "status", size_bytes(F.col("size")).alias("n_bytes"), second.alias("at"))
        .where("at IS NOT NULL")
        .groupBy("ip", "user_name", F.floor(F.col("at") / gap).alias("_stretch"))
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.count("*").alias("n_requests"),
            F.sum("n_bytes").alias("total_bytes"),
            F.count_if(F.col("status") >= "400").alias("n_errors"),
        )
    )
    by_client = Window.partitionBy("ip", "user_name").orderBy("_stretch")
    begins = F.coalesce(F.col("first") - F.lag("last").over(by_client) > gap, F.lit(True))
    visits = stretches.withColumn("_begins", begins.cast("int")).withColumn("_visit", F.sum("_begins").over(by_client))
    return visits.groupBy("ip", "user_name", "_visit").agg(
        F.timestamp_seconds(F.min("first")).alias("started_at"),
        F.timestamp_seconds(F.max("last")).alias("ended_at"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_requests", "total_bytes", "n_errors")],
    ).drop("_visit")


#: Size of a day's summary of response sizes: ranks read from it are off by less than 0.1 %.
SKETCH_SIZE = 8192
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def daily_sizes(fields: DataFrame) -> DataFrame:
    """Per day of the log: requests, and a mergeable summary of their response sizes."""
    return (
        fields.where("parsed")
        .select(log_day(F.col("stamp")).alias("day"), size_bytes(F.col("size")).alias("n_bytes"))
        .where("day IS NOT NULL")
        .groupBy("day")
        .agg(F.count("*").alias("n_requests"), F.kll_sketch_agg_bigint("n_bytes", F.lit(SKETCH_SIZE)).alias("sizes"))
    )


def size_quantiles(days: DataFrame, period: str) -> DataFrame:
    """Response sizes below which half, 95 % and 99 % of a period's requests lie, from the daily summaries alone.

    ``period`` is ``day``, ``month`` or any other unit that dates can be cut to.
    """
    merged = days.groupBy(F.trunc("day", period).alias("starts_on") if period != "day" else F.col("day").alias("starts_on")).agg(
        F.sum("n_requests").alias("n_requests"), F.kll_merge_agg_bigint("sizes", F.lit(SKETCH_SIZE)).alias("_sizes")
    )
    return merged.select(
        F.lit(period).alias("period"),
        "starts_on",
        "n_requests",
        *[F.kll_sketch_get_quantile_bigint("_sizes", F.lit(q)).alias(name) for name, q in QUANTILES.items()],
    )
