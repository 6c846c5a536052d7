"""Plain SQL statements of the queries whose answer SQL can state exactly.

Each constant is a complete DuckDB query over the raw tables registered as
views under their own names (``pin_posts``, ``geo_points``, ``user_profiles``,
``stream_records``, ``topic_messages``). They restate the cleaning rules and
the bag-join definitions literally, with no factorization, so the tests can
check the Spark plans against an independent, plain statement of each
question. Medians use ``quantile_disc``, the lower median.
"""

from __future__ import annotations

# Cleaned entity tables, restated in SQL.
_CLEAN = r"""
pin AS (
    SELECT "index" AS ind,
           NULLIF(unique_id, 'User Info Error') AS unique_id,
           NULLIF(title, 'User Info Error') AS title,
           NULLIF(description, 'User Info Error') AS description,
           TRY_CAST(NULLIF(regexp_extract(trim(replace(NULLIF(follower_count, 'User Info Error'), 'k', '000')),
                                          '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS follower_count,
           NULLIF(poster_name, 'User Info Error') AS poster_name,
           NULLIF(tag_list, 'User Info Error') AS tag_list,
           NULLIF(is_image_or_video, 'User Info Error') AS is_image_or_video,
           NULLIF(image_src, 'User Info Error') AS image_src,
           replace(NULLIF(save_location, 'User Info Error'), 'Local save in ', '') AS save_location,
           NULLIF(category, 'User Info Error') AS category
    FROM pin_posts
),
geo AS (
    SELECT ind,
           NULLIF(country, 'User Info Error') AS country,
           CAST(latitude AS VARCHAR) || ' , ' || CAST(longitude AS VARCHAR) AS coordinates,
           try_strptime(NULLIF("timestamp", 'User Info Error'), '%Y-%m-%d %H:%M:%S') AS "timestamp"
    FROM geo_points
),
usr AS (
    SELECT ind,
           NULLIF(first_name, 'User Info Error') || ' ' || NULLIF(last_name, 'User Info Error') AS user_name,
           age,
           try_strptime(NULLIF(date_joined, 'User Info Error'), '%Y-%m-%d %H:%M:%S') AS date_joined
    FROM user_profiles
),
j1 AS (
    SELECT pin.*, geo.country, geo.coordinates, geo."timestamp"
    FROM pin JOIN geo ON pin.ind = geo.ind
),
j2 AS (
    SELECT j1.*, usr.user_name, usr.age, usr.date_joined,
           CASE WHEN usr.age BETWEEN 18 AND 24 THEN '18-24'
                WHEN usr.age BETWEEN 25 AND 35 THEN '25-35'
                WHEN usr.age BETWEEN 36 AND 50 THEN '36-50'
                ELSE '50+' END AS age_group
    FROM j1 JOIN usr ON j1.ind = usr.ind
)
"""


def _with(body: str) -> str:
    return "WITH " + _CLEAN.strip() + "\n" + body.strip() + "\n"


CLEAN_PIN_RECORDS_SQL = _with("SELECT * FROM pin")
CLEAN_GEO_RECORDS_SQL = _with("SELECT * FROM geo")
CLEAN_USER_RECORDS_SQL = _with("SELECT * FROM usr")
POSTS_WITH_GEO_SQL = _with("SELECT * FROM j1")
POSTS_WITH_GEO_AND_USERS_SQL = _with(
    "SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video, "
    "image_src, save_location, category, country, coordinates, \"timestamp\", user_name, age, date_joined FROM j2"
)

CATEGORY_COUNTS_BY_COUNTRY_SQL = _with(
    """
SELECT country, category, count(category) AS category_count
FROM j1 GROUP BY country, category
ORDER BY country NULLS FIRST
"""
)

TOP_CATEGORY_BY_COUNTRY_SQL = _with(
    """
, counts AS (SELECT country, category, count(category) AS category_count FROM j1 GROUP BY country, category)
SELECT country, category, category_count FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY category_count DESC, category ASC NULLS LAST) AS rn
    FROM counts) WHERE rn = 1
"""
)

CATEGORY_COUNTS_BY_YEAR_SQL = _with(
    """
SELECT category, CAST(year("timestamp") AS INTEGER) AS year, count(category) AS category_count
FROM j1 WHERE year("timestamp") BETWEEN 2018 AND 2022
GROUP BY category, year("timestamp")
ORDER BY year
"""
)

TOP_POSTERS_BY_COUNTRY_SQL = _with(
    """
, m AS (SELECT country, max(follower_count) AS mx FROM j2 WHERE follower_count IS NOT NULL GROUP BY country)
SELECT DISTINCT j2.country, j2.poster_name, j2.follower_count
FROM j2 JOIN m ON j2.country IS NOT DISTINCT FROM m.country AND j2.follower_count = m.mx
"""
)

COUNTRIES_BY_MAX_FOLLOWERS_SQL = _with(
    """
SELECT country, max(follower_count) AS max_follower_count
FROM j2 WHERE follower_count IS NOT NULL GROUP BY country
ORDER BY max_follower_count DESC
"""
)

TOP_COUNTRY_BY_FOLLOWERS_SQL = _with(
    """
SELECT country, max(follower_count) AS max_follower_count
FROM j2 WHERE follower_count IS NOT NULL GROUP BY country
ORDER BY max_follower_count DESC, country ASC NULLS FIRST
LIMIT 1
"""
)

TOP_CATEGORY_BY_AGE_GROUP_SQL = _with(
    """
, counts AS (SELECT age_group, category, count(category) AS category_count FROM j2 GROUP BY age_group, category)
SELECT age_group, category, category_count FROM (
    SELECT *, row_number() OVER (PARTITION BY age_group ORDER BY category_count DESC, category ASC NULLS LAST) AS rn
    FROM counts) WHERE rn = 1
"""
)

MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL = _with(
    """
SELECT age_group, CAST(quantile_disc(follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM j2 GROUP BY age_group ORDER BY age_group
"""
)

USERS_JOINED_BY_YEAR_SQL = _with(
    """
SELECT CAST(year(date_joined) AS INTEGER) AS post_year, count(user_name) AS users_joined
FROM j2 WHERE year(date_joined) BETWEEN 2015 AND 2020
GROUP BY year(date_joined)
"""
)

MEDIAN_FOLLOWERS_BY_JOIN_YEAR_SQL = _with(
    """
SELECT CAST(year(date_joined) AS INTEGER) AS post_year,
       CAST(quantile_disc(follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM j2 WHERE year(date_joined) BETWEEN 2015 AND 2020
GROUP BY year(date_joined)
"""
)

MEDIAN_FOLLOWERS_BY_AGE_AND_JOIN_YEAR_SQL = _with(
    """
SELECT age_group, CAST(year(date_joined) AS INTEGER) AS post_year,
       CAST(quantile_disc(follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM j2 WHERE year(date_joined) BETWEEN 2015 AND 2020
GROUP BY age_group, year(date_joined)
ORDER BY age_group, post_year
"""
)

DISTINCT_PIN_POSTS_SQL = """
SELECT "index", unique_id, title, description, poster_name, follower_count, tag_list, is_image_or_video,
       image_src, downloaded, save_location, category, count(*) AS copies
FROM pin_posts
GROUP BY ALL
"""

CATEGORY_COUNTS_BY_COUNTRY_AND_YEAR_SQL = _with(
    """
SELECT country, category, CAST(year("timestamp") AS INTEGER) AS year, count(category) AS category_count
FROM j1 WHERE "timestamp" IS NOT NULL
GROUP BY country, category, year("timestamp")
"""
)

MEDIA_TYPE_COUNTS_BY_COUNTRY_SQL = _with(
    """
SELECT country, is_image_or_video, count(*) AS posts FROM j1 GROUP BY country, is_image_or_video
"""
)

USERS_JOINED_BY_YEAR_DISTINCT_SQL = _with(
    """
SELECT CAST(year(date_joined) AS INTEGER) AS post_year,
       count(DISTINCT CASE WHEN user_name IS NOT NULL THEN ind END) AS users_joined
FROM j2 WHERE year(date_joined) BETWEEN 2015 AND 2020
GROUP BY year(date_joined)
"""
)

POSTS_BY_JOIN_AND_POST_YEAR_SQL = _with(
    """
SELECT CAST(year(date_joined) AS INTEGER) AS join_year, CAST(year("timestamp") AS INTEGER) AS post_year,
       count(*) AS posts, count(DISTINCT ind) AS distinct_posts
FROM j2 WHERE date_joined IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY year(date_joined), year("timestamp")
"""
)

TOP3_POSTERS_BY_COUNTRY_SQL = _with(
    """
, best AS (SELECT country, poster_name, max(follower_count) AS max_follower_count
           FROM j2 WHERE follower_count IS NOT NULL AND poster_name IS NOT NULL
           GROUP BY country, poster_name)
SELECT country, CAST(poster_rank AS INTEGER) AS poster_rank, poster_name, max_follower_count FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY max_follower_count DESC, poster_name ASC) AS poster_rank
    FROM best) WHERE poster_rank <= 3
"""
)

POSTER_POST_COUNTS_SQL = _with(
    """
SELECT poster_name, count(*) AS deliveries, count(DISTINCT ind) AS distinct_posts,
       max(follower_count) AS max_follower_count
FROM pin GROUP BY poster_name
"""
)


# Distinct-row variants and scaled follower counts --------------------------------------

_DISTINCT_INPUTS = """
WITH pin_posts AS (SELECT DISTINCT * FROM pin_posts),
     geo_points AS (SELECT DISTINCT * FROM geo_points),
     user_profiles AS (SELECT DISTINCT * FROM user_profiles),
"""

_SCALED = r"""
TRY_CAST(
  TRY_CAST(NULLIF(regexp_extract(trim(NULLIF(follower_count, 'User Info Error')), '^([0-9]+)(?:[.]([0-9]+))?([kKmM]?)$', 1), '') AS HUGEINT)
   * CASE lower(regexp_extract(trim(NULLIF(follower_count, 'User Info Error')), '^([0-9]+)(?:[.]([0-9]+))?([kKmM]?)$', 3))
       WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END
 + CAST(rpad(substr(regexp_extract(trim(NULLIF(follower_count, 'User Info Error')), '^([0-9]+)(?:[.]([0-9]+))?([kKmM]?)$', 2), 1, 6), 6, '0') AS BIGINT)
   * CASE lower(regexp_extract(trim(NULLIF(follower_count, 'User Info Error')), '^([0-9]+)(?:[.]([0-9]+))?([kKmM]?)$', 3))
       WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END // 1000000
AS BIGINT)
"""


def _with_distinct(body: str) -> str:
    return _DISTINCT_INPUTS + _CLEAN.strip() + "\n" + body.strip() + "\n"


POSTS_WITH_GEO_AND_USERS_DEDUP_SQL = _with_distinct(
    "SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video, "
    "image_src, save_location, category, country, coordinates, \"timestamp\", user_name, age, date_joined FROM j2"
)

TOP_CATEGORY_BY_COUNTRY_DEDUP_SQL = _with_distinct(
    """
, counts AS (SELECT country, category, count(category) AS category_count FROM j1 GROUP BY country, category)
SELECT country, category, category_count FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY category_count DESC, category ASC NULLS LAST) AS rn
    FROM counts) WHERE rn = 1
"""
)

_SCALED_J2 = (
    "WITH "
    + _CLEAN.strip()
    + """
, scaled AS (SELECT "index" AS ind, """
    + _SCALED
    + """ AS scaled_count FROM pin_posts)
"""
)

TOP_POSTERS_BY_COUNTRY_SCALED_SQL = (
    "WITH "
    + _CLEAN.strip()
    + """
, pins AS (SELECT "index" AS ind, NULLIF(poster_name, 'User Info Error') AS poster_name, """
    + _SCALED
    + """ AS follower_count FROM pin_posts)
, jj AS (SELECT pins.poster_name, pins.follower_count, geo.country
         FROM pins JOIN geo ON pins.ind = geo.ind JOIN usr ON pins.ind = usr.ind
         WHERE pins.follower_count IS NOT NULL)
, m AS (SELECT country, max(follower_count) AS mx FROM jj GROUP BY country)
SELECT DISTINCT jj.country, jj.poster_name, jj.follower_count
FROM jj JOIN m ON jj.country IS NOT DISTINCT FROM m.country AND jj.follower_count = m.mx
"""
)

MEDIAN_FOLLOWERS_BY_AGE_GROUP_SCALED_SQL = (
    "WITH "
    + _CLEAN.strip()
    + """
, pins AS (SELECT "index" AS ind, """
    + _SCALED
    + """ AS follower_count FROM pin_posts)
, jj AS (SELECT pins.follower_count,
                CASE WHEN usr.age BETWEEN 18 AND 24 THEN '18-24'
                     WHEN usr.age BETWEEN 25 AND 35 THEN '25-35'
                     WHEN usr.age BETWEEN 36 AND 50 THEN '36-50'
                     ELSE '50+' END AS age_group
         FROM pins JOIN geo ON pins.ind = geo.ind JOIN usr ON pins.ind = usr.ind)
SELECT age_group, CAST(quantile_disc(follower_count, 0.5) AS BIGINT) AS median_follower_count
FROM jj GROUP BY age_group ORDER BY age_group
"""
)

FOLLOWER_COUNT_SCALED_SQL = (
    """
SELECT "index" AS ind, follower_count AS raw, """
    + _SCALED
    + r""" AS scaled,
       TRY_CAST(NULLIF(regexp_extract(trim(replace(NULLIF(follower_count, 'User Info Error'), 'k', '000')),
                                      '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS lenient
FROM pin_posts
"""
)

FOLLOWER_COUNT_UNPARSED_SQL = (
    """
WITH f AS ("""
    + FOLLOWER_COUNT_SCALED_SQL
    + """)
SELECT raw AS raw_value, count(*) AS rows, any_value(scaled) AS scaled
FROM f WHERE raw IS NOT NULL AND raw <> 'User Info Error' AND lenient IS NULL
GROUP BY raw
"""
)


# Data-quality reports -----------------------------------------------------------------------

KEY_COVERAGE_SUMMARY_SQL = """
WITH k AS (
    SELECT "index" AS k, 1 AS p, 0 AS g, 0 AS u FROM pin_posts
    UNION ALL SELECT ind, 0, 1, 0 FROM geo_points
    UNION ALL SELECT ind, 0, 0, 1 FROM user_profiles
), per_key AS (SELECT k, max(p) AS p, max(g) AS g, max(u) AS u FROM k WHERE k IS NOT NULL GROUP BY k)
SELECT p = 1 AS in_pin, g = 1 AS in_geo, u = 1 AS in_user, count(*) AS keys
FROM per_key GROUP BY ALL
"""

COORDINATES_OUT_OF_RANGE_SQL = """
SELECT ind, latitude, longitude, NULLIF(country, 'User Info Error') AS country
FROM geo_points
WHERE (latitude IS NOT NULL AND NOT latitude BETWEEN -90 AND 90)
   OR (longitude IS NOT NULL AND NOT longitude BETWEEN -180 AND 180)
"""

UNPARSEABLE_TIMESTAMPS_SQL = """
WITH t AS (
    SELECT 'geo_points' AS table_name, ind, "timestamp" AS raw_value FROM geo_points
    UNION ALL SELECT 'user_profiles', ind, date_joined FROM user_profiles
)
SELECT table_name, ind, raw_value, count(*) AS rows
FROM t
WHERE raw_value IS NOT NULL AND raw_value <> 'User Info Error'
  AND NOT (regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(raw_value, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
GROUP BY table_name, ind, raw_value
"""


def _sentinel_profile(table: str, columns: tuple[str, ...]) -> str:
    parts = [
        f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "{c}" = 'User Info Error') AS sentinel_cells,
       count(*) FILTER (WHERE "{c}" IS NULL) AS null_cells,
       count(*) FILTER (WHERE trim("{c}", ' ') = '') AS empty_cells
FROM {table}"""
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


SENTINEL_COUNTS_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    [
        _sentinel_profile(
            "pin_posts",
            ("unique_id", "title", "description", "poster_name", "follower_count", "tag_list",
             "is_image_or_video", "image_src", "save_location", "category"),
        ),
        _sentinel_profile("geo_points", ("timestamp", "country")),
        _sentinel_profile("user_profiles", ("first_name", "last_name", "date_joined")),
    ]
)

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'pin' AS entity, "index" AS record_key, count(*) AS copies, count(DISTINCT p) AS variants
FROM (SELECT "index", pin_posts AS p FROM pin_posts) GROUP BY "index" HAVING count(*) >= 2
UNION ALL
SELECT 'geo', ind, count(*), count(DISTINCT g) FROM (SELECT ind, geo_points AS g FROM geo_points) GROUP BY ind HAVING count(*) >= 2
UNION ALL
SELECT 'user', ind, count(*), count(DISTINCT u) FROM (SELECT ind, user_profiles AS u FROM user_profiles) GROUP BY ind HAVING count(*) >= 2
"""

STREAM_REDELIVERY_REPORT_SQL = """
WITH r AS (
    SELECT stream, data,
           NOT CASE WHEN json_valid(decode(data)) THEN json_type(decode(data)) = 'OBJECT' ELSE false END AS bad
    FROM stream_records
)
SELECT stream, count(*) AS records, count(DISTINCT data) AS distinct_payloads,
       count(*) - count(DISTINCT data) AS redeliveries, count(*) FILTER (WHERE bad) AS malformed
FROM r GROUP BY stream
"""

MALFORMED_PAYLOADS_SQL = """
SELECT 'stream' AS source, stream AS channel, shard_id AS section, sequence_number AS position, decode(data) AS raw_text
FROM stream_records
WHERE NOT CASE WHEN json_valid(decode(data)) THEN json_type(decode(data)) = 'OBJECT' ELSE false END
UNION ALL
SELECT 'topic', topic, CAST(topic_partition AS VARCHAR), msg_offset, value
FROM topic_messages
WHERE NOT CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
"""

STREAM_LATE_ARRIVALS_SQL = """
WITH n AS (
    SELECT stream, shard_id, sequence_number, arrival_time,
           min(arrival_time) OVER (PARTITION BY stream ORDER BY sequence_number
                                   RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_arrival
    FROM stream_records
)
SELECT stream, shard_id, sequence_number, CAST(arrival_time AS TIMESTAMP) AS arrival_time,
       CAST(floor(epoch(arrival_time) - epoch(next_arrival)) AS BIGINT) AS delay_seconds
FROM n
WHERE next_arrival IS NOT NULL AND epoch(arrival_time) - epoch(next_arrival) > 1800
"""


# Stream records decoded and cleaned ---------------------------------------------------------


def _int(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.{field}') AS BIGINT) END"


def _text(field: str) -> str:
    return f"CASE WHEN json_type(j, '$.{field}') = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END"


def _double(field: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN CAST(json_extract(j, '$.{field}') AS DOUBLE) END"
    )


_PIN_TEXT_FIELDS = ("unique_id", "title", "description", "poster_name", "follower_count", "tag_list",
                    "is_image_or_video", "image_src")

# Each record with its payload as JSON text when it is one JSON object, else NULL.
_RECORDS = """
rec AS (
    SELECT stream, shard_id, sequence_number, arrival_time,
           CASE WHEN json_valid(decode(data)) THEN
               CASE WHEN json_type(decode(data)) = 'OBJECT' THEN decode(data) END END AS j
    FROM stream_records
),
"""

_STREAM_DECODED = "WITH " + _RECORDS.strip() + f"""
pin_posts AS (
    SELECT {_int("index")} AS "index", {", ".join(f"{_text(f)} AS {f}" for f in _PIN_TEXT_FIELDS)},
           {_int("downloaded")} AS downloaded, {_text("save_location")} AS save_location,
           {_text("category")} AS category, sequence_number, shard_id
    FROM rec WHERE stream = 'posts-feed'
),
geo_points AS (
    SELECT {_int("ind")} AS ind, {_text("timestamp")} AS "timestamp", {_double("latitude")} AS latitude,
           {_double("longitude")} AS longitude, {_text("country")} AS country
    FROM rec WHERE stream = 'places-feed'
),
user_profiles AS (
    SELECT {_int("ind")} AS ind, {_text("first_name")} AS first_name, {_text("last_name")} AS last_name,
           {_int("age")} AS age, {_text("date_joined")} AS date_joined
    FROM rec WHERE stream = 'users-feed'
),
"""

# Cleaned posts of the stream, with downloaded and the record position carried along.
_STREAM_PIN = r"""
spin AS (
    SELECT "index" AS ind,
           NULLIF(unique_id, 'User Info Error') AS unique_id,
           NULLIF(title, 'User Info Error') AS title,
           NULLIF(description, 'User Info Error') AS description,
           TRY_CAST(NULLIF(regexp_extract(trim(replace(NULLIF(follower_count, 'User Info Error'), 'k', '000')),
                                          '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS follower_count,
           NULLIF(poster_name, 'User Info Error') AS poster_name,
           NULLIF(tag_list, 'User Info Error') AS tag_list,
           NULLIF(is_image_or_video, 'User Info Error') AS is_image_or_video,
           NULLIF(image_src, 'User Info Error') AS image_src,
           replace(NULLIF(save_location, 'User Info Error'), 'Local save in ', '') AS save_location,
           NULLIF(category, 'User Info Error') AS category,
           TRY_CAST(downloaded AS INTEGER) AS downloaded,
           sequence_number, shard_id
    FROM pin_posts
),
"""


def _stream(body: str) -> str:
    return _STREAM_DECODED + _STREAM_PIN + _CLEAN.strip() + "\n" + body.strip() + "\n"


_SPIN_COLUMNS = (
    "ind, unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video, "
    "image_src, save_location, category, downloaded"
)

STREAM_INGEST_PIN_SQL = _stream(f"SELECT {_SPIN_COLUMNS} FROM spin")
STREAM_INGEST_GEO_SQL = _stream("SELECT * FROM geo")
STREAM_INGEST_USER_SQL = _stream("SELECT * FROM usr")
STREAM_PIN_GEO_JOIN_SQL = _stream("SELECT * FROM j1")

STREAM_CATEGORY_COUNTS_BY_COUNTRY_SQL = _stream(
    "SELECT country, category, count(category) AS category_count FROM j1 GROUP BY country, category"
)

DOWNLOADED_SHARE_BY_CATEGORY_SQL = _stream(
    """
SELECT category, count(*) AS posts, count(*) FILTER (WHERE downloaded = 1) AS downloaded_posts,
       CASE WHEN count(downloaded) > 0
            THEN CAST(count(*) FILTER (WHERE downloaded = 1) AS DOUBLE) / count(downloaded) END AS downloaded_share
FROM spin GROUP BY category
"""
)

UPSERT_POSTS_BY_KEY_SQL = _stream(
    f"""
SELECT {_SPIN_COLUMNS}, sequence_number FROM (
    SELECT *, row_number() OVER (PARTITION BY ind ORDER BY sequence_number DESC, shard_id DESC) AS rn
    FROM spin WHERE ind IS NOT NULL) WHERE rn = 1
"""
)

POSTER_FOLLOWER_LATEST_SQL = _stream(
    """
SELECT poster_name, arg_max(follower_count, (sequence_number, shard_id)) AS follower_count,
       max(sequence_number) AS sequence_number, count(*) AS posts
FROM spin WHERE poster_name IS NOT NULL AND follower_count IS NOT NULL
GROUP BY poster_name
"""
)

DECODE_STREAM_PAYLOADS_SQL = (
    "WITH "
    + _RECORDS.strip()
    + f"""
typed AS (
    SELECT sequence_number, shard_id,
           CASE stream WHEN 'posts-feed' THEN 'pin' WHEN 'places-feed' THEN 'geo' WHEN 'users-feed' THEN 'user' END AS entity,
           j FROM rec
)
SELECT sequence_number, shard_id, entity,
       CASE WHEN entity = 'pin' THEN {_int("index")} WHEN entity IN ('geo', 'user') THEN {_int("ind")} END AS record_key,
       CASE WHEN entity = 'geo' THEN {_text("country")} END AS country,
       CASE WHEN entity = 'pin' THEN {_text("follower_count")} END AS follower_count,
       CASE WHEN entity = 'pin' THEN {_text("category")} END AS category,
       CASE WHEN entity = 'user' THEN {_int("age")} END AS age,
       CASE WHEN entity = 'geo' THEN try_strptime({_text("timestamp")}, '%Y-%m-%d %H:%M:%S')
            WHEN entity = 'user' THEN try_strptime({_text("date_joined")}, '%Y-%m-%d %H:%M:%S') END AS event_time
FROM typed
"""
)

STREAM_RECORDS_PER_HOUR_SQL = """
SELECT stream, CAST(date_trunc('hour', arrival_time AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', arrival_time AT TIME ZONE 'UTC') AS TIMESTAMP) + INTERVAL 1 HOUR AS window_end,
       count(*) AS records,
       count(*) FILTER (WHERE NOT CASE WHEN json_valid(decode(data)) THEN json_type(decode(data)) = 'OBJECT' ELSE false END)
           AS malformed
FROM stream_records GROUP BY ALL
"""

STREAM_REPLAY_DEDUP_SQL = """
SELECT stream, arg_min(shard_id, (sequence_number, shard_id)) AS first_shard_id,
       min(sequence_number) AS first_sequence_number,
       any_value(CASE WHEN json_valid(decode(data)) THEN
                 CASE WHEN json_type(decode(data)) = 'OBJECT' THEN
                      CASE WHEN json_type(decode(data), CASE WHEN stream = 'posts-feed' THEN '$.index' ELSE '$.ind' END)
                                IN ('BIGINT', 'UBIGINT')
                           THEN TRY_CAST(json_extract(decode(data),
                                CASE WHEN stream = 'posts-feed' THEN '$.index' ELSE '$.ind' END) AS BIGINT) END END END)
           AS record_key,
       count(*) AS copies
FROM stream_records GROUP BY stream, data
"""

STREAM_INGEST_ALL_RESUME_SQL = """
SELECT CASE stream WHEN 'posts-feed' THEN 'pin' WHEN 'places-feed' THEN 'geo' ELSE 'user' END AS sink,
       count(*) AS row_count
FROM stream_records WHERE stream IN ('posts-feed', 'places-feed', 'users-feed') GROUP BY stream
"""


# Landed topic lines decoded and cleaned --------------------------------------------------------

_TOPIC_DECODED = f"""
WITH lines AS (
    SELECT topic, topic_partition,
           CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
    FROM topic_messages
),
pin_posts AS (
    SELECT {_int("index")} AS "index", {", ".join(f"{_text(f)} AS {f}" for f in _PIN_TEXT_FIELDS)},
           {_int("downloaded")} AS downloaded, {_text("save_location")} AS save_location,
           {_text("category")} AS category, topic_partition
    FROM lines WHERE topic = '7f3e9a.pin' AND j IS NOT NULL
),
geo_points AS (
    SELECT {_int("ind")} AS ind, {_text("timestamp")} AS "timestamp", {_double("latitude")} AS latitude,
           {_double("longitude")} AS longitude, {_text("country")} AS country
    FROM lines WHERE topic = '7f3e9a.geo' AND j IS NOT NULL
),
user_profiles AS (
    SELECT {_int("ind")} AS ind, {_text("first_name")} AS first_name, {_text("last_name")} AS last_name,
           {_int("age")} AS age, {_text("date_joined")} AS date_joined
    FROM lines WHERE topic = '7f3e9a.user' AND j IS NOT NULL
),
"""


def _topics(body: str) -> str:
    return _TOPIC_DECODED + _CLEAN.strip() + "\n" + body.strip() + "\n"


READ_TOPIC_PARTITION_ZERO_SQL = _topics(
    """
SELECT "index", unique_id, title, description, poster_name, follower_count, tag_list, is_image_or_video,
       image_src, downloaded, save_location, category
FROM pin_posts WHERE topic_partition = 0
"""
)
TOPIC_INGEST_PIN_SQL = _topics("SELECT * FROM pin")
TOPIC_INGEST_GEO_SQL = _topics("SELECT * FROM geo")
TOPIC_INGEST_USER_SQL = _topics("SELECT * FROM usr")


POSTS_WITHOUT_GEO_SQL = """
SELECT "index" AS ind, count(*) AS deliveries, max(NULLIF(poster_name, 'User Info Error')) AS poster_name
FROM pin_posts WHERE "index" NOT IN (SELECT ind FROM geo_points WHERE ind IS NOT NULL)
GROUP BY "index"
"""

TOPIC_SCHEMA_INFERENCE_SQL = """
WITH objects AS (
    SELECT topic, value FROM topic_messages
    WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), fields AS (
    SELECT topic, k AS field_name,
           json_type(value, '$."' || replace(k, '"', '\\"') || '"') AS t
    FROM objects, unnest(json_keys(value)) AS u(k)
), kinds AS (
    SELECT topic, field_name,
           bool_or(t IN ('BIGINT', 'UBIGINT', 'HUGEINT')) AS has_int,
           bool_or(t = 'DOUBLE') AS has_frac,
           bool_or(t = 'BOOLEAN') AS has_bool,
           bool_or(t IN ('VARCHAR', 'ARRAY', 'OBJECT')) AS has_str
    FROM fields GROUP BY topic, field_name
)
SELECT topic, field_name,
       CASE WHEN has_str OR (has_bool AND (has_int OR has_frac)) THEN 'STRING'
            WHEN has_bool THEN 'BOOLEAN'
            WHEN has_frac THEN 'DOUBLE'
            WHEN has_int THEN 'BIGINT'
            ELSE 'STRING' END AS data_type
FROM kinds
"""

# The eleven reports of the daily refresh, each restated over the cleaned topic lines.
_REPORT_SQL = {
    "category_counts_by_country": CATEGORY_COUNTS_BY_COUNTRY_SQL,
    "top_category_by_country": TOP_CATEGORY_BY_COUNTRY_SQL,
    "category_counts_by_year": CATEGORY_COUNTS_BY_YEAR_SQL,
    "top_posters_by_country": TOP_POSTERS_BY_COUNTRY_SQL,
    "countries_by_max_followers": COUNTRIES_BY_MAX_FOLLOWERS_SQL,
    "top_country_by_followers": TOP_COUNTRY_BY_FOLLOWERS_SQL,
    "top_category_by_age_group": TOP_CATEGORY_BY_AGE_GROUP_SQL,
    "median_followers_by_age_group": MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL,
    "users_joined_by_year": USERS_JOINED_BY_YEAR_SQL,
    "median_followers_by_join_year": MEDIAN_FOLLOWERS_BY_JOIN_YEAR_SQL,
    "median_followers_by_age_and_join_year": MEDIAN_FOLLOWERS_BY_AGE_AND_JOIN_YEAR_SQL,
}


def _over_topics(report_sql: str) -> str:
    """A report's SQL with the raw tables replaced by the decoded topic lines."""
    body = report_sql[len("WITH " + _CLEAN.strip()) :]
    return _topics(body)


DAILY_REPORT_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS result_name, (SELECT count(*) FROM ({_over_topics(sql)})) AS row_count"
    for name, sql in _REPORT_SQL.items()
)


# Audience, growth and delivery ---------------------------------------------------------------

AUDIENCE_SQL_REPORT_SQL = _with(
    """
SELECT CASE WHEN grouping(country) = 0 AND grouping(age_group) = 0 THEN 'country_age'
            WHEN grouping(country) = 0 THEN 'country'
            WHEN grouping(age_group) = 0 THEN 'age' ELSE 'total' END AS level,
       country, age_group, count(*) AS joined_rows, count(DISTINCT ind) AS posts, count(DISTINCT poster_name) AS posters
FROM j2 GROUP BY CUBE (country, age_group)
"""
)

POSTER_RETENTION_BY_MONTH_SQL = _with(
    """
, active AS (
    SELECT DISTINCT poster_name, CAST(date_trunc('month', "timestamp") AS DATE) AS month
    FROM j1 WHERE poster_name IS NOT NULL AND "timestamp" IS NOT NULL
), cohorts AS (SELECT poster_name, min(month) AS cohort_month FROM active GROUP BY poster_name)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS active_posters,
       (SELECT count(*) FROM cohorts AS c WHERE c.cohort_month = cohorts.cohort_month) AS cohort_size
FROM active JOIN cohorts USING (poster_name)
GROUP BY cohort_month, month
"""
)

TRENDING_TAGS_BY_MONTH_SQL = _with(
    """
, tagged AS (
    SELECT ind, CAST(date_trunc('month', "timestamp") AS DATE) AS month, lower(trim(unnest(string_split(tag_list, ',')))) AS tag
    FROM j1 WHERE "timestamp" IS NOT NULL
), counts AS (SELECT month, tag, count(DISTINCT ind) AS posts FROM tagged WHERE tag <> '' GROUP BY month, tag),
growth AS (
    SELECT c.month, c.tag, c.posts, c.posts - coalesce(p.posts, 0) AS growth
    FROM counts AS c LEFT JOIN counts AS p ON p.tag = c.tag AND p.month = c.month - INTERVAL 1 MONTH
), ranked AS (
    SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY growth DESC, posts DESC, tag) AS INTEGER) AS rank,
           tag, posts, growth
    FROM growth WHERE growth > 0
)
SELECT * FROM ranked WHERE rank <= 10
"""
)

STREAM_WINDOW_CATEGORY_COUNTS_SQL = _stream(
    """
SELECT CAST(date_trunc('hour', arrival_time AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', arrival_time AT TIME ZONE 'UTC') AS TIMESTAMP) + INTERVAL 1 HOUR AS window_end,
       category, count(category) AS category_count
FROM spin JOIN rec USING (shard_id, sequence_number) WHERE stream = 'posts-feed' GROUP BY ALL
"""
)

POSTER_FOLLOWER_HISTORY_SQL = (
    _STREAM_DECODED
    + """
counted AS (
    SELECT NULLIF(poster_name, 'User Info Error') AS poster_name, """
    + _SCALED
    + """ AS follower_count, data, p.sequence_number, p.shard_id, arrival_time
    FROM pin_posts AS p JOIN stream_records AS r
      ON r.stream = 'posts-feed' AND r.shard_id = p.shard_id AND r.sequence_number = p.sequence_number
), firsts AS (
    SELECT * FROM counted WHERE poster_name IS NOT NULL AND follower_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY data ORDER BY sequence_number, shard_id) = 1
), history AS (
    SELECT poster_name, sequence_number, shard_id, CAST(arrival_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS arrival_time,
           follower_count,
           lag(follower_count) OVER (PARTITION BY poster_name ORDER BY sequence_number, shard_id) AS previous_count
    FROM firsts
)
SELECT *, follower_count - previous_count AS change FROM history
WHERE previous_count IS NULL OR previous_count <> follower_count
"""
)


def _undelivered(entity: str, table: str, key: str, columns: str) -> str:
    """Keys of one entity that a channel misses, adds or alters, comparing whole rows."""

    def channel(name: str, decoded: str) -> str:
        return f"""
SELECT '{entity}' AS entity, '{name}' AS channel, k AS record_key,
       CASE WHEN NOT bool_or(delivered) THEN 'missing' WHEN NOT bool_or(known) THEN 'unknown' ELSE 'altered' END AS status
FROM (
    SELECT "{key}" AS k, {columns}, bool_or(known) AS known, bool_or(delivered) AS delivered
    FROM (
        SELECT {columns}, true AS known, false AS delivered FROM {table}
        UNION ALL
        SELECT *, false, true FROM ({decoded.strip().rstrip(",")} SELECT {columns} FROM {table})
    )
    WHERE "{key}" IS NOT NULL
    GROUP BY {columns}
)
GROUP BY k HAVING NOT bool_or(known AND delivered)"""

    return channel("stream", _STREAM_DECODED) + "\nUNION ALL" + channel("topic", _TOPIC_DECODED)


DELIVERY_RECONCILIATION_SQL = "\nUNION ALL".join(
    [
        _undelivered("pin", "pin_posts", "index", f'"index", {", ".join(_PIN_TEXT_FIELDS)}, downloaded, save_location, category'),
        _undelivered("geo", "geo_points", "ind", 'ind, "timestamp", latitude, longitude, country'),
        _undelivered("user", "user_profiles", "ind", "ind, first_name, last_name, age, date_joined"),
    ]
)

INCREMENTAL_TOPIC_LOAD_SQL = """
WITH lines AS (
    SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object FROM topic_messages
)
SELECT topic, topic_partition, file_name, count(*) AS line_count, count(*) FILTER (WHERE is_object) AS loaded,
       count(*) FILTER (WHERE NOT is_object) AS quarantined, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM lines GROUP BY topic, topic_partition, file_name
"""
