"""Access-log analysis: requests per client under several client rules.

Each rule is a column expression over the raw line, so a report is one scan, one
partial aggregate per task and one shuffle of (client, count) pairs; the few clients
that produce most lines cost one row per task, not one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import (IPV4, NON_WHITESPACE, WHITESPACE, WHITESPACE_CHARS,
                                     all_ipv4, first_token, leading_ipv4)
from tablekit.operators.cleaning import drop_blank_lines
from tablekit.session import scratch_path
from tablekit.tables import load

CLIENT_RULES = ("first_token", "numeric", "leading_ipv4")


def clients(lines: DataFrame, rule: str = "first_token", col: str = "line") -> DataFrame:
    """One ``client`` value per counted line under ``rule``.

    ``first_token``: the first token of every non-blank line.
    ``numeric``: the first token, only when it starts with an ASCII digit.
    ``leading_ipv4``: a dotted quad at the very first character, followed by white
    space or the end of the line.
    """
    if rule == "first_token":
        return drop_blank_lines(lines, col).select(first_token(col).alias("client"))
    if rule == "numeric":
        token = first_token(col)
        return lines.select(token.alias("client")).where(F.col("client").rlike("^[0-9]"))
    if rule == "leading_ipv4":
        return lines.select(leading_ipv4(col).alias("client")).where(F.col("client") != "")
    raise ValueError(f"unknown client rule {rule!r}; expected one of {CLIENT_RULES}")


def requests_per_client(lines: DataFrame, rule: str = "first_token", col: str = "line",
                        name: str = "client") -> DataFrame:
    """Requests (lines) per client under ``rule``; repeated lines count each time."""
    return (clients(lines, rule, col).groupBy("client")
            .agg(F.count(F.lit(1)).alias("requests"))
            .withColumnRenamed("client", name))


def ipv4_occurrences(lines: DataFrame, col: str = "line") -> DataFrame:
    """Every dotted quad anywhere in the log (forwarded addresses included), counted
    once per occurrence."""
    return (lines.select(F.explode(all_ipv4(col)).alias("ip"))
            .groupBy("ip").agg(F.count(F.lit(1)).alias("occurrences")))


# client, identity, user, [time], "request", status, size, and then anything.
REQUEST = (rf"^{WHITESPACE}*({NON_WHITESPACE}+) {NON_WHITESPACE}+ {NON_WHITESPACE}+ "
           r"\[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
           r":[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "
           r'"[^"]*" ([0-9]{3}) ([0-9]+|-)')


def parse_requests(lines: DataFrame, col: str = "line") -> DataFrame:
    """``client``, ``at``, ``status`` and ``size`` (0 for '-') of each line that isn't blank.
    A line that can't be read, or whose time doesn't exist, has NULL there and stands as it
    is in ``unreadable``, which is NULL for all others.
    """
    # One match per line: it is replaced by its four parts, which hold no other blanks.
    parts = F.split(F.regexp_replace(col, REQUEST + r"(?: [\s\S]*)?\z", "$1 $2 $3 $4"), " ")
    at = F.try_to_timestamp(F.concat_ws(" ", F.get("parts", F.lit(1)), F.get("parts", F.lit(2))),
                            F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    split = drop_blank_lines(lines, col).select(
        F.col(col).alias("unreadable"), F.when(F.col(col).rlike(REQUEST + r"(?: |\z)"), parts).alias("parts"))
    timed = split.withColumn("at", at)
    readable = F.col("at").isNotNull()
    return timed.select(
        F.when(readable, F.get("parts", F.lit(0))).alias("client"), "at",
        F.when(readable, F.get("parts", F.lit(3)).cast("int")).alias("status"),
        F.when(readable, F.coalesce(F.get("parts", F.lit(4)).try_cast("bigint"), F.lit(0))).alias("size"),
        F.when(~readable, F.col("unreadable")).alias("unreadable"))


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Requests, distinct clients, errors (status 400 or above) and bytes per UTC hour.

    Clients are counted exactly: an hour's requests are first brought down to one row per
    client, spread over all tasks, however busy the hour or the client.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("at") / 3600) * 3600)
    return requests.groupBy(hour.alias("hour")).agg(
        F.count("*").alias("requests"), F.count_distinct("client").alias("clients"),
        F.count_if(F.col("status") >= 400).alias("errors"), F.sum("size").alias("bytes"))


def hourly_traffic_report(lines: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """The hourly traffic of a raw log and the quarantine: the lines that can't be read.

    Lines are parsed once, into ``target``, where readable requests and unreadable lines
    have folders of their own.
    """
    parsed = parse_requests(lines).withColumn("quarantine", F.col("unreadable").isNotNull())
    parsed.write.partitionBy("quarantine").parquet(target)
    kept = lines.sparkSession.read.schema(parsed.schema).parquet(target)
    return (hourly_traffic(kept.where("NOT quarantine")),
            kept.where("quarantine").select(F.col("unreadable").alias("line")))


def run_hourly_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, clients, errors and bytes per hour; unreadable lines are set aside."""
    return hourly_traffic_report(load(spark, folder, "access_log"), scratch_path(spark, "traffic"))[0]


def run_requests_per_client(spark: SparkSession, folder: str) -> DataFrame:
    return requests_per_client(load(spark, folder, "access_log"))


def run_requests_per_numeric_client(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per client whose first token starts with a digit."""
    return requests_per_client(load(spark, folder, "access_log"), "numeric")


def run_requests_per_leading_ipv4(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per dotted-quad address at the very start of a log line."""
    return requests_per_client(load(spark, folder, "access_log"), "leading_ipv4", name="ip")


def run_ipv4_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    return ipv4_occurrences(load(spark, folder, "access_log"))


def run_drop_blank_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Access-log lines holding at least one non-white-space character."""
    return drop_blank_lines(load(spark, folder, "access_log"), "line")


# ---- the same answers in SQL (the white-space class is shared with the Spark side) ----

_FIRST = f"regexp_extract(line, '^{WHITESPACE}*({NON_WHITESPACE}+)', 1)"

REQUESTS_PER_CLIENT_SQL = f"""
SELECT {_FIRST} AS client, COUNT(*) AS requests FROM access_log
WHERE regexp_matches(line, '{NON_WHITESPACE}') GROUP BY 1
"""

REQUESTS_PER_NUMERIC_CLIENT_SQL = f"""
SELECT {_FIRST} AS client, COUNT(*) AS requests FROM access_log
WHERE regexp_matches({_FIRST}, '^[0-9]') GROUP BY 1
"""

REQUESTS_PER_LEADING_IPV4_SQL = f"""
SELECT ip, COUNT(*) AS requests FROM (
  SELECT regexp_extract(line, '^({IPV4})({WHITESPACE}|$)', 1) AS ip FROM access_log)
WHERE ip <> '' GROUP BY ip
"""

IPV4_OCCURRENCES_SQL = f"""
SELECT ip, COUNT(*) AS occurrences FROM (
  SELECT unnest(list_filter(regexp_extract_all(line, '[0-9.]+'),
                            lambda x: regexp_full_match(x, '{IPV4}'))) AS ip
  FROM access_log)
GROUP BY ip
"""

DROP_BLANK_LOG_LINES_SQL = f"""
SELECT line FROM access_log WHERE regexp_matches(line, '[^{WHITESPACE_CHARS}]')
"""

_REQUEST = "'" + REQUEST.replace("'", "''") + "( |$)'"
HOURLY_TRAFFIC_SQL = f"""
WITH parts AS (
  SELECT regexp_extract(line, {_REQUEST}, 1) AS client, regexp_extract(line, {_REQUEST}, 3) AS status,
         try_strptime(regexp_extract(line, {_REQUEST}, 2), '%d/%b/%Y:%H:%M:%S %z') AS moment,
         TRY_CAST(regexp_extract(line, {_REQUEST}, 4) AS BIGINT) AS size
  FROM access_log WHERE regexp_matches(line, {_REQUEST}))
SELECT time_bucket(INTERVAL 1 HOUR, moment AT TIME ZONE 'UTC'), COUNT(*), COUNT(DISTINCT client),
       COUNT(*) FILTER (WHERE CAST(status AS INTEGER) >= 400), COALESCE(SUM(size), 0)
FROM parts WHERE moment IS NOT NULL GROUP BY 1
"""
