"""Reports over the click topic of a stored landing.

Each job takes a SparkSession and the folder of stored tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over the tables registered as views under their names; the tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.clicks import (
    click_day,
    click_fields,
    click_line,
    click_minute,
    is_click_line,
)
from adpulse.functions.text import utf8_text
from adpulse.functions.weighted import weighted_assign
from adpulse.operators import counts
from adpulse.operators.blacklist import drop_blacklisted, threshold_offenders
from adpulse.operators.counters import lookup_totals
from adpulse.operators.joins import broadcast_if_bounded
from adpulse.plans.tables import table
from adpulse.sources.messages import (
    CLICK_TOPIC,
    click_rejects,
    labelled_clicks,
    of_topics,
    parse_clicks,
)

# Shared DuckDB building block: valid clicks of topic ads_log, one per distinct
# message, labelled with arrival batch (3 s), event day and event minute (UTC).
LABELLED_CLICKS_SQL = """
click_messages AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value
    FROM topic_messages
    WHERE topic = 'ads_log'
),
click_fields AS (
    SELECT "partition", "offset", "timestamp", line,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS parts
    FROM (SELECT *, try(decode(value)) AS line FROM click_messages)
),
valid_clicks AS (
    SELECT "partition", "offset", "timestamp",
           try_cast(parts[1] AS BIGINT) AS ts_ms, parts[2] AS area, parts[3] AS city,
           parts[4] AS userid, parts[5] AS adid
    FROM click_fields
    WHERE len(parts) >= 5 AND regexp_full_match(parts[1], '[+-]?[0-9]+')
      AND try_cast(parts[1] AS BIGINT) IS NOT NULL
),
labelled_clicks AS (
    SELECT *,
           CAST(floor(epoch_us("timestamp") / 3000000.0) AS BIGINT) AS batch_id,
           strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS dt,
           strftime(epoch_ms(ts_ms), '%H:%M') AS hm
    FROM valid_clicks
)"""


def clicks(spark: SparkSession, tables: str, columns: list[str]) -> DataFrame:
    """The listed fields and labels (batch_id, dt, hm) of every valid click of the landing."""
    return labelled_clicks(table(spark, tables, "topic_messages"), columns)


def parsed_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Typed clicks: partition, offset, ts_ms, area, city, userid, adid."""
    return parse_clicks(table(spark, tables, "topic_messages")).select(
        "partition", "offset", "ts_ms", "area", "city", "userid", "adid")


PARSED_CLICKS_SQL = f"""WITH {LABELLED_CLICKS_SQL}
SELECT "partition", "offset", ts_ms, area, city, userid, adid FROM valid_clicks"""


def rejected_click_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Click-topic messages that are not valid click lines, with the reason."""
    return click_rejects(table(spark, tables, "topic_messages"))


def rejected_line_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined click-topic messages per arrival day and reason.

    A daily view of producer quality: how many messages could not be parsed,
    and why (empty, too few fields, bad timestamp).
    """
    rejects = click_rejects(table(spark, tables, "topic_messages"), also=("timestamp",))
    arrival_day = click_day(F.unix_millis(F.col("timestamp"))).alias("arrival_dt")
    return (rejects.select(arrival_day, "reason").groupBy("arrival_dt", "reason")
            .agg(F.count(F.lit(1)).alias("count")))


def click_days(spark: SparkSession, tables: str, tz: str = "UTC") -> DataFrame:
    """Each click with the calendar day of its event time in ``tz``."""
    parsed = parse_clicks(table(spark, tables, "topic_messages"))
    return parsed.select("partition", "offset", "ts_ms",
                         click_day(F.col("ts_ms"), tz).alias("dt"))


CLICK_DAYS_SQL = f"""WITH {LABELLED_CLICKS_SQL}
SELECT "partition", "offset", ts_ms, dt FROM labelled_clicks"""


def click_minutes(spark: SparkSession, tables: str, tz: str = "UTC") -> DataFrame:
    """Each click with the HH:mm of its event time in ``tz``, without the date."""
    parsed = parse_clicks(table(spark, tables, "topic_messages"))
    return parsed.select("partition", "offset", "ts_ms",
                         click_minute(F.col("ts_ms"), tz).alias("hm"))


CLICK_MINUTES_SQL = f"""WITH {LABELLED_CLICKS_SQL}
SELECT "partition", "offset", ts_ms, hm FROM labelled_clicks"""


def click_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each click formatted back into its log line (clicks with a null field skipped)."""
    parsed = parse_clicks(table(spark, tables, "topic_messages"))
    lines = parsed.select("partition", "offset", click_line(
        F.col("ts_ms"), F.col("area"), F.col("city"), F.col("userid"), F.col("adid")
    ).alias("line"))
    return lines.where(F.col("line").isNotNull())


CLICK_LINES_SQL = f"""WITH {LABELLED_CLICKS_SQL}
SELECT "partition", "offset", concat_ws(' ', CAST(ts_ms AS VARCHAR), area, city, userid, adid) AS line
FROM valid_clicks
WHERE area IS NOT NULL AND city IS NOT NULL AND userid IS NOT NULL AND adid IS NOT NULL"""


def daily_user_ad_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per day, user and ad."""
    return counts.daily_user_ad_counts(clicks(spark, tables, counts.USER_AD_KEY))


DAILY_USER_AD_COUNTS_SQL = f"""WITH {LABELLED_CLICKS_SQL}
SELECT dt, userid, adid, count(*) AS count FROM labelled_clicks GROUP BY dt, userid, adid"""


def daily_area_city_ad_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per day, area, city and ad."""
    return counts.daily_area_city_ad_counts(clicks(spark, tables, counts.AREA_CITY_AD_KEY))


DAILY_AREA_CITY_AD_COUNTS_SQL = f"""WITH {LABELLED_CLICKS_SQL}
SELECT dt, area, city, adid, count(*) AS count FROM labelled_clicks
GROUP BY dt, area, city, adid"""


def ad_minute_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks per ad and minute of the day."""
    return counts.ad_minute_counts(clicks(spark, tables, counts.AD_MINUTE_KEY))


AD_MINUTE_COUNTS_SQL = f"""WITH {LABELLED_CLICKS_SQL}
SELECT adid, hm, count(*) AS count FROM labelled_clicks GROUP BY adid, hm"""


def ad_minute_series(spark: SparkSession, tables: str) -> DataFrame:
    """Each ad's per-minute click counts as one list sorted by minute."""
    from adpulse.operators.trend import ad_minute_series as gather
    return gather(counts.ad_minute_counts(clicks(spark, tables, counts.AD_MINUTE_KEY)))


AD_MINUTE_SERIES_SQL = f"""WITH {LABELLED_CLICKS_SQL},
per_minute AS (SELECT adid, hm, count(*) AS count FROM labelled_clicks GROUP BY adid, hm)
SELECT adid, list({{'hm': hm, 'count': count}} ORDER BY hm) AS series
FROM per_minute GROUP BY adid"""


def late_click_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks whose event day differs from their arrival day."""
    return counts.late_click_counts(clicks(spark, tables, ["dt", "timestamp"]))


LATE_CLICK_COUNTS_SQL = f"""WITH {LABELLED_CLICKS_SQL}
SELECT dt, arrival_dt, count(*) AS count
FROM (SELECT dt, strftime(make_timestamp(epoch_us("timestamp")), '%Y-%m-%d') AS arrival_dt
      FROM labelled_clicks)
WHERE dt <> arrival_dt
GROUP BY dt, arrival_dt"""


def threshold_offenders_report(spark: SparkSession, tables: str,
                               threshold: int = 500) -> DataFrame:
    """Users with one stored daily total on one ad of at least ``threshold``."""
    return threshold_offenders(table(spark, tables, "user_ad_count"), threshold)


THRESHOLD_OFFENDERS_SQL = """
SELECT DISTINCT userid FROM user_ad_count WHERE count >= 500"""


def unblocked_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Valid clicks whose user is not on the stored blacklist."""
    parsed = parse_clicks(table(spark, tables, "topic_messages"))
    kept = drop_blacklisted(parsed, table(spark, tables, "black_list"))
    return kept.select("partition", "offset", "ts_ms", "area", "city", "userid", "adid")


UNBLOCKED_CLICKS_SQL = f"""WITH {LABELLED_CLICKS_SQL}
SELECT "partition", "offset", ts_ms, area, city, userid, adid
FROM valid_clicks
WHERE userid NOT IN (SELECT userid FROM black_list WHERE userid IS NOT NULL)"""


def stored_totals_of_seen_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The stored daily total of each (day, user, ad) seen in the clicks, 0 if absent."""
    return lookup_totals(clicks(spark, tables, counts.USER_AD_KEY), table(spark, tables, "user_ad_count"),
                         counts.USER_AD_KEY)


STORED_TOTALS_OF_SEEN_KEYS_SQL = f"""WITH {LABELLED_CLICKS_SQL},
seen AS (SELECT DISTINCT dt, userid, adid FROM labelled_clicks)
SELECT seen.dt, seen.userid, seen.adid, coalesce(u.count, 0) AS stored
FROM seen LEFT JOIN user_ad_count u
  ON u.dt = seen.dt AND u.userid = seen.userid AND u.adid = seen.adid"""


def user_cities(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """Each distinct clicking user assigned one city, in proportion to city weight."""
    users = parse_clicks(table(spark, tables, "topic_messages")).select("userid").distinct()
    cities = table(spark, tables, "city_info")
    return weighted_assign(users, "userid", cities, "city_id", "weight", seed)


def repeated_sends(spark: SparkSession, tables: str) -> DataFrame:
    """By how many clicks each ad's daily count is too high because a producer sent them again.

    Equal payloads at several offsets of one partition are one click sent again.
    Payloads are compared by digest, so long ones never reach a shuffle.
    """
    sent = (of_topics(table(spark, tables, "topic_messages"), CLICK_TOPIC)
            .withColumn("line", utf8_text(F.col("value"))).where(is_click_line(F.col("line")))
            .select("partition", "offset", F.sha2("value", 256).alias("digest"),
                    *click_fields(F.col("line"))))
    distinct = sent.select("partition", "offset", "digest", click_day(F.col("ts_ms")).alias("dt"),
                           "adid").distinct()
    times = distinct.groupBy("partition", "digest", "dt", "adid").agg(
        F.count(F.lit(1)).alias("times"))
    return (times.groupBy("dt", "adid")
            .agg(F.sum("times").alias("clicks"), F.sum(F.col("times") - 1).alias("repeats"))
            .where(F.col("repeats") > 0))


REPEATED_SENDS_SQL = f"""WITH {LABELLED_CLICKS_SQL},
payloads AS (SELECT DISTINCT "partition", "offset", value FROM click_messages)
SELECT dt, adid, count(*) AS clicks, count(*) - count(DISTINCT ("partition", value)) AS repeats
FROM labelled_clicks JOIN payloads USING ("partition", "offset")
GROUP BY dt, adid
HAVING repeats > 0"""


def clicks_of_multiword_cities(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks whose city name holds spaces, with the user and ad that belong to them.

    Fields are read by position, so such a name pushes its later words into the user
    and ad fields.  Names meet clicks on their first word; the longest that fits wins.
    """
    names = (table(spark, tables, "city_info").select(F.col("city_name").alias("name"))
             .where(F.col("name").contains(" ")).distinct()
             .withColumn("first_word", F.substring_index("name", " ", 1)))
    lines = (of_topics(table(spark, tables, "topic_messages"), CLICK_TOPIC)
             .select("partition", "offset", utf8_text(F.col("value")).alias("line"))
             .where(is_click_line(F.col("line"))))
    fields = lines.select("partition", "offset", *click_fields(F.col("line"))[:2],
                          F.rtrim(F.get(F.split("line", " ", 3), F.lit(2))).alias("rest"))
    after = F.expr("substr(rest, char_length(name) + 2)")
    fitting = (fields.withColumn("first_word", F.substring_index("rest", " ", 1))
               .join(broadcast_if_bounded(names), "first_word")
               .where(F.col("rest").startswith(F.concat("name", F.lit(" "))))
               .withColumn("ids", F.split(after, " ", 3)).where(F.size("ids") >= 2))
    found = F.struct(F.char_length("name").alias("length"), F.col("name").alias("city"),
                     F.get("ids", F.lit(0)).alias("userid"), F.get("ids", F.lit(1)).alias("adid"))
    # Copies of a message fall into one group, so they need no step of their own.
    return (fitting.groupBy("partition", "offset", "ts_ms", "area").agg(F.max(found).alias("found"))
            .select("partition", "offset", "ts_ms", "area", "found.city", "found.userid", "found.adid"))


CLICKS_OF_MULTIWORD_CITIES_SQL = f"""WITH {LABELLED_CLICKS_SQL},
names AS (SELECT DISTINCT city_name AS name FROM city_info WHERE contains(city_name, ' ')),
lines AS (
    SELECT "partition", "offset", try_cast(parts[1] AS BIGINT) AS ts_ms, parts[2] AS area,
           array_to_string(parts[3:], ' ') AS rest
    FROM click_fields
    WHERE len(parts) >= 5 AND regexp_full_match(parts[1], '[+-]?[0-9]+')
      AND try_cast(parts[1] AS BIGINT) IS NOT NULL
),
fitting AS (
    SELECT *, string_split(substr(rest, length(name) + 2), ' ') AS ids
    FROM lines JOIN names ON starts_with(rest, name || ' ')
),
longest AS (
    SELECT *, row_number() OVER (PARTITION BY "partition", "offset" ORDER BY length(name) DESC) AS place
    FROM fitting WHERE len(ids) >= 2
)
SELECT "partition", "offset", ts_ms, area, name AS city, ids[1] AS userid, ids[2] AS adid
FROM longest WHERE place = 1"""
