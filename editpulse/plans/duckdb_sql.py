"""The same questions written as DuckDB SQL over the input tables, used to check the Spark jobs.

Each constant is one self-contained query over views named like the input tables (``dump_lines``,
``edit_messages``, ``user_second_writes``, ``flagged_users``, ``blocked_users``). The SQL parses lines
with DuckDB's own string functions, so a parsing mistake in the Spark code shows up as a mismatch.
Run it in a UTC session.
"""

# Valid revision lines of the dumps as typed edits (shared opening of the dump queries).
VALID_EDITS_CTE = """
WITH rev AS (
  SELECT file_name, line_no, value, string_split(value, ' ') AS t
  FROM dump_lines WHERE starts_with(value, 'REVISION')
), checked AS (
  SELECT *,
    CASE
      WHEN len(t) <> 7 THEN 'tokens'
      WHEN t[1] <> 'REVISION' THEN 'tag'
      WHEN NOT regexp_full_match(t[2], '[0-9]+') OR TRY_CAST(t[2] AS BIGINT) IS NULL THEN 'article_id'
      WHEN NOT regexp_full_match(t[3], '[0-9]+') OR TRY_CAST(t[3] AS BIGINT) IS NULL THEN 'rev_id'
      WHEN NOT regexp_full_match(t[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
        OR try_strptime(t[5], '%Y-%m-%dT%H:%M:%SZ') IS NULL THEN 'edit_ts'
    END AS reason
  FROM rev
), edits AS (
  SELECT file_name, line_no, t[1] AS revision, TRY_CAST(t[2] AS BIGINT) AS article_id,
         TRY_CAST(t[3] AS BIGINT) AS rev_id, t[4] AS article_title,
         CAST(try_strptime(t[5], '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS edit_ts, t[6] AS username,
         CASE WHEN regexp_full_match(t[7], '[0-9]+') THEN TRY_CAST(t[7] AS BIGINT) END AS user_id
  FROM checked WHERE reason IS NULL
), per_user_second AS (
  SELECT username, edit_ts AS edit_time, count(*) AS edit_count FROM edits GROUP BY ALL
)
"""

TYPED_EDIT_EVENTS_SQL = VALID_EDITS_CTE + "SELECT * FROM edits"

QUARANTINE_BAD_LINES_SQL = (
    VALID_EDITS_CTE + "SELECT file_name, line_no, value, reason FROM checked WHERE reason IS NOT NULL"
)

EDIT_LOG_TABLE_SQL = """
SELECT file_name, line_no, t[1] AS revision, t[2] AS article_id, t[3] AS rev_id, t[4] AS article_title,
       t[5] AS edittimestamp, t[6] AS username, t[7] AS user_id
FROM (SELECT file_name, line_no, string_split(value, ' ') AS t FROM dump_lines
      WHERE starts_with(value, 'REVISION'))
"""

USER_EDITS_BY_EDIT_TIME_SQL = VALID_EDITS_CTE + "SELECT * FROM per_user_second"

BURST_FLAGS_OVER_100_SQL = VALID_EDITS_CTE + "SELECT * FROM per_user_second WHERE edit_count > 100"

EDITS_PER_EDIT_SECOND_SQL = (
    VALID_EDITS_CTE + "SELECT edit_ts AS edit_time, count(*) AS edit_count FROM edits GROUP BY ALL"
)

TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS n
FROM (SELECT unnest(string_split(value, ' ')) AS token FROM dump_lines WHERE starts_with(value, 'REVISION'))
GROUP BY ALL
"""

USER_AND_TIME_COUNTS_SQL = VALID_EDITS_CTE + """
SELECT key, count(*) AS n FROM (
  SELECT username AS key FROM edits
  UNION ALL SELECT strftime(edit_ts, '%Y-%m-%d %H:%M:%S') FROM edits
) GROUP BY ALL
"""

USER_PEAK_SECOND_SQL = VALID_EDITS_CTE + """
SELECT username,
       min(edit_time) FILTER (WHERE edit_count = peak) AS peak_time,
       max(peak) AS peak_count, sum(edit_count)::BIGINT AS total_edits, count(*) AS active_seconds
FROM (SELECT *, max(edit_count) OVER (PARTITION BY username) AS peak FROM per_user_second)
GROUP BY username
"""

USER_RATE_ZSCORE_FLAGS_SQL = VALID_EDITS_CTE + """
SELECT username, edit_time, edit_count, mean_count,
       CASE WHEN n * q - s * s = 0 THEN 0.0 ELSE std_count END AS std_count
FROM (
  SELECT *, avg(edit_count) OVER w AS mean_count, stddev_pop(edit_count) OVER w AS std_count,
         count(*) OVER w::HUGEINT AS n, sum(edit_count) OVER w::HUGEINT AS s,
         sum(edit_count * edit_count) OVER w::HUGEINT AS q
  FROM per_user_second WINDOW w AS (PARTITION BY username))
WHERE n * edit_count - s > 0 AND (n * edit_count - s) * (n * edit_count - s) > 9 * (n * q - s * s)
"""

BURST_EPISODES_SQL = VALID_EDITS_CTE + """
, flagged AS (SELECT * FROM per_user_second WHERE edit_count > 100)
, marked AS (
  SELECT *, CASE WHEN lag(edit_time) OVER (PARTITION BY username ORDER BY edit_time)
                      = edit_time - INTERVAL 1 SECOND THEN 0 ELSE 1 END AS starts
  FROM flagged)
, numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY username ORDER BY edit_time) AS episode FROM marked)
SELECT username, min(edit_time) AS start_time, max(edit_time) AS end_time, count(*) AS seconds,
       sum(edit_count)::BIGINT AS edits
FROM numbered GROUP BY username, episode
"""

THRESHOLD_FOR_FLAG_BUDGET_SQL = VALID_EDITS_CTE + """
, candidates AS (SELECT 0::BIGINT AS t UNION SELECT edit_count FROM per_user_second)
, scored AS (
  SELECT t, (SELECT count(*) FROM per_user_second WHERE edit_count > t) AS flagged FROM candidates)
SELECT t AS threshold, flagged FROM scored WHERE flagged <= 100 ORDER BY t LIMIT 1
"""

EDITOR_KIND_PER_DAY_SQL = VALID_EDITS_CTE + """
SELECT CAST(edit_ts AS DATE) AS edit_date,
       CASE WHEN starts_with(username, 'ip:') THEN 'anonymous' ELSE 'registered' END AS editor_kind,
       count(*) AS edits, count(DISTINCT username) AS editors
FROM edits GROUP BY ALL
"""

FILTER_DENYLIST_SQL = VALID_EDITS_CTE + """
SELECT * FROM edits WHERE username NOT IN (SELECT username FROM blocked_users)
"""

FLAGGED_EXCLUDING_BLOCKED_SQL = VALID_EDITS_CTE + """
SELECT * FROM per_user_second
WHERE edit_count > 100 AND username NOT IN (SELECT username FROM blocked_users)
"""

LOOKUP_MOST_REPEATED_REVISION_SQL = VALID_EDITS_CTE + """
SELECT * FROM edits WHERE rev_id = (
  SELECT rev_id FROM edits GROUP BY rev_id ORDER BY count(*) DESC, rev_id LIMIT 1)
"""

PREVIEW_EDITS_SQL = VALID_EDITS_CTE + "SELECT * FROM edits ORDER BY rev_id, file_name, line_no LIMIT 10"

REVISION_ARTICLES_SQL = VALID_EDITS_CTE + "SELECT DISTINCT rev_id, article_id, article_title FROM edits"

REVISION_CONFLICTS_SQL = VALID_EDITS_CTE + """
SELECT rev_id, count(DISTINCT (article_id, article_title, edit_ts, username, user_id)) AS versions,
       count(*) AS lines
FROM edits GROUP BY rev_id HAVING versions >= 2
"""

LOAD_AUDIT_PER_FILE_SQL = VALID_EDITS_CTE + """
SELECT d.file_name, count(*) AS lines,
       count(*) FILTER (WHERE starts_with(d.value, 'REVISION')) AS revision_lines,
       count(e.line_no) AS valid_edits,
       count(*) FILTER (WHERE starts_with(d.value, 'REVISION')) - count(e.line_no) AS rejects,
       min(e.edit_ts) AS first_edit_ts, max(e.edit_ts) AS last_edit_ts
FROM dump_lines d LEFT JOIN edits e USING (file_name, line_no)
GROUP BY d.file_name
"""

LATEST_EDIT_PER_REVISION_SQL = VALID_EDITS_CTE + """
SELECT revision, article_id, rev_id, article_title, edit_ts, username, user_id FROM (
  SELECT *, row_number() OVER (PARTITION BY rev_id ORDER BY file_name DESC, line_no DESC) AS r FROM edits)
WHERE r = 1
"""

EDITS_BY_DATE_SQL = VALID_EDITS_CTE + "SELECT *, CAST(edit_ts AS DATE) AS edit_date FROM edits"

REGISTERED_EDITS_SQL = VALID_EDITS_CTE + "SELECT * FROM edits WHERE NOT starts_with(username, 'ip')"

REVISION_LINES_SQL = "SELECT file_name, line_no, value FROM dump_lines WHERE starts_with(value, 'REVISION')"

# Valid broker messages as typed edits stamped with their ingest time.
STAMPED_EDITS_CTE = """
WITH m AS (
  SELECT partition, "offset", value, try(decode(value)) AS txt FROM edit_messages
), tok AS (
  SELECT *, string_split(replace(txt, chr(10), ''), ' ') AS t FROM m
), checked AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'null'
      WHEN txt IS NULL THEN 'utf8'
      WHEN len(t) <> 9 THEN 'tokens'
      WHEN t[1] <> 'REVISION' THEN 'tag'
      WHEN NOT regexp_full_match(t[2], '[0-9]+') OR TRY_CAST(t[2] AS BIGINT) IS NULL THEN 'article_id'
      WHEN NOT regexp_full_match(t[3], '[0-9]+') OR TRY_CAST(t[3] AS BIGINT) IS NULL THEN 'rev_id'
      WHEN NOT regexp_full_match(t[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
        OR try_strptime(t[5], '%Y-%m-%dT%H:%M:%SZ') IS NULL THEN 'edit_ts'
      WHEN NOT regexp_full_match(t[8] || ' ' || t[9], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        OR try_strptime(t[8] || ' ' || t[9], '%Y-%m-%d %H:%M:%S') IS NULL THEN 'ingest_ts'
    END AS reason
  FROM tok
), stamped AS (
  SELECT partition, "offset", t[1] AS revision, TRY_CAST(t[2] AS BIGINT) AS article_id,
         TRY_CAST(t[3] AS BIGINT) AS rev_id, t[4] AS article_title,
         CAST(try_strptime(t[5], '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS edit_ts, t[6] AS username,
         CASE WHEN regexp_full_match(t[7], '[0-9]+') THEN TRY_CAST(t[7] AS BIGINT) END AS user_id,
         CAST(try_strptime(t[8] || ' ' || t[9], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ingest_ts
  FROM checked WHERE reason IS NULL
), per_user_ingest_second AS (
  SELECT username, ingest_ts AS edit_time, count(*) AS edit_count FROM stamped GROUP BY ALL
), per_ingest_second AS (
  SELECT ingest_ts AS edit_time, count(*) AS edit_count FROM stamped GROUP BY ALL
)
"""

PARSE_STREAM_MESSAGES_SQL = STAMPED_EDITS_CTE + "SELECT * FROM stamped"

QUARANTINE_BAD_MESSAGES_SQL = (
    STAMPED_EDITS_CTE + 'SELECT partition, "offset", value, reason FROM checked WHERE reason IS NOT NULL'
)

EDITS_PER_SECOND_SQL = STAMPED_EDITS_CTE + "SELECT * FROM per_ingest_second"

USER_EDITS_PER_SECOND_SQL = STAMPED_EDITS_CTE + "SELECT * FROM per_user_ingest_second"

USER_ACTIVITY_SQL = STAMPED_EDITS_CTE + "SELECT username, count(*) AS edit_count FROM stamped GROUP BY ALL"

USER_EDITS_PER_DAY_SQL = STAMPED_EDITS_CTE + """
SELECT username, CAST(ingest_ts AS DATE) AS edit_date, count(*) AS edit_count FROM stamped GROUP BY ALL
"""

USER_AVG_ACTIVITY_SQL = STAMPED_EDITS_CTE + """
SELECT username, sum(edit_count)::BIGINT AS edit_count, count(*) AS active_seconds,
       sum(edit_count) / count(*) AS avg_edits
FROM per_user_ingest_second GROUP BY username
"""

ACTIVE_USERS_OVER_100_SQL = STAMPED_EDITS_CTE + """
SELECT username, count(*) AS edit_count FROM stamped GROUP BY ALL HAVING count(*) > 100
"""

STREAM_FLAGS_OVER_100_SQL = STAMPED_EDITS_CTE + "SELECT * FROM per_user_ingest_second WHERE edit_count > 100"

RECENT_THROUGHPUT_SQL = STAMPED_EDITS_CTE + """
SELECT edit_time, edit_count, row_number() OVER (ORDER BY edit_time DESC)::INTEGER AS position
FROM per_ingest_second ORDER BY edit_time DESC LIMIT 200
"""

SERIES_BOUNDS_SQL = STAMPED_EDITS_CTE + """
, plotted AS (SELECT edit_count FROM per_ingest_second ORDER BY edit_time DESC LIMIT 200)
SELECT least(0.0, coalesce(min(edit_count), 0))::DOUBLE AS lo,
       greatest(50.0, coalesce(max(edit_count) * 1.3, 0))::DOUBLE AS hi
FROM plotted
"""

# The per-user, per-second serving store, resolved last-write-wins.
STORE_CTE = """
WITH store AS (
  SELECT username, edit_time, arg_max_null(edit_count, batch_id) AS edit_count, max(batch_id) AS batch_id
  FROM user_second_writes GROUP BY username, edit_time
), flagged AS (SELECT * FROM store WHERE edit_count > 100)
, latest_user AS (SELECT username FROM flagged ORDER BY edit_time DESC, username LIMIT 1)
, drilldown AS (
  SELECT username, edit_time, edit_count,
         row_number() OVER (ORDER BY edit_time DESC)::INTEGER AS position
  FROM store WHERE username IN (SELECT username FROM latest_user)
  ORDER BY edit_time DESC LIMIT 10)
"""

RESOLVE_SERVING_COUNTS_SQL = STORE_CTE + "SELECT * FROM store"

CUMULATIVE_SERVING_COUNTS_SQL = """
SELECT username, edit_time, sum(edit_count)::BIGINT AS edit_count, count(*) AS batches,
       max(batch_id) AS last_batch_id
FROM (SELECT DISTINCT ON (batch_id, username, edit_time) batch_id, username, edit_time, edit_count
      FROM user_second_writes)
GROUP BY username, edit_time
"""

DASHBOARD_FLAG_TABLE_SQL = STORE_CTE + """
SELECT edit_time, username, edit_count FROM flagged ORDER BY edit_time DESC, username LIMIT 5
"""

LATEST_FLAGGED_USER_SQL = STORE_CTE + "SELECT username FROM latest_user"

DASHBOARD_USER_DRILLDOWN_SQL = STORE_CTE + "SELECT * FROM drilldown"

COUNT_HISTOGRAM_SQL = STORE_CTE + """
, rng AS (
  SELECT CASE WHEN min(edit_count) = max(edit_count) THEN min(edit_count) - 0.5 ELSE min(edit_count) END::DOUBLE AS lo,
         CASE WHEN min(edit_count) = max(edit_count) THEN max(edit_count) + 0.5 ELSE max(edit_count) END::DOUBLE AS hi
  FROM drilldown)
, grid AS (SELECT range::INTEGER AS bin FROM range(1, 11))
, binned AS (
  SELECT least(CAST(floor((edit_count - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) AS bin
  FROM drilldown, rng WHERE edit_count IS NOT NULL)
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 10) AS bin_lo, lo + g.bin * ((hi - lo) / 10) AS bin_hi,
       (SELECT count(*) FROM binned b WHERE b.bin = g.bin) AS n
FROM grid g, rng WHERE rng.lo IS NOT NULL
"""

RECENT_PER_USER_SQL = STORE_CTE + """
SELECT * FROM (
  SELECT username, edit_time, edit_count,
         row_number() OVER (PARTITION BY username ORDER BY edit_time DESC)::INTEGER AS position
  FROM store) WHERE position <= 10
"""

FLAGGED_USER_HISTORY_SQL = STORE_CTE + """
SELECT username, edit_time, edit_count FROM store WHERE username IN (SELECT username FROM flagged)
"""

LOOKUP_LATEST_FLAGGED_USER_SQL = STORE_CTE + """
SELECT username, edit_time, edit_count FROM store WHERE username IN (SELECT username FROM latest_user)
"""

# The relational flagged-users table after loading the burst flags (threshold 100) into it.
NEW_FLAGS_CTE = VALID_EDITS_CTE + """
, new_flags AS (
  SELECT username, edit_time AS edit_timestamp, CAST(edit_count AS INTEGER) AS editcount
  FROM per_user_second WHERE edit_count > 100)
, stored AS (
  SELECT username, CAST(edit_timestamp AS TIMESTAMP) AS edit_timestamp, editcount FROM flagged_users)
"""

FLAGGED_USERS_AFTER_APPEND_SQL = NEW_FLAGS_CTE + "SELECT * FROM stored UNION ALL SELECT * FROM new_flags"

FLAGGED_USERS_AFTER_MERGE_SQL = NEW_FLAGS_CTE + """
SELECT * FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM new_flags n WHERE n.username = s.username AND n.edit_timestamp = s.edit_timestamp)
UNION ALL SELECT * FROM new_flags
"""

FLAGGED_USERS_AFTER_OVERWRITE_SQL = NEW_FLAGS_CTE + "SELECT * FROM new_flags"

# The serving store after writing the stream's per-user, per-second counts as a new batch.
STORE_AFTER_NEW_COUNTS_SQL = STAMPED_EDITS_CTE + """
, store AS (
  SELECT username, edit_time, arg_max_null(edit_count, batch_id) AS edit_count
  FROM user_second_writes GROUP BY username, edit_time)
, fresh AS (
  SELECT username, strftime(edit_time, '%Y-%m-%d %H:%M:%S') AS edit_time, edit_count
  FROM per_user_ingest_second)
SELECT * FROM store s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.username = s.username AND f.edit_time = s.edit_time)
UNION ALL SELECT * FROM fresh
"""

# Editing sessions per user: a new session starts after an idle stretch longer than 30 minutes.
EDIT_SESSIONS_SQL = VALID_EDITS_CTE + """
, marked AS (
  SELECT *, CASE WHEN edit_time - lag(edit_time) OVER (PARTITION BY username ORDER BY edit_time)
                      <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM per_user_second)
, numbered AS (SELECT *, sum(starts) OVER (PARTITION BY username ORDER BY edit_time) AS session FROM marked)
SELECT username, min(edit_time) AS session_start, max(edit_time) AS last_edit,
       sum(edit_count)::BIGINT AS edits, count(*) AS active_seconds
FROM numbered GROUP BY username, session
"""

# Flagged seconds, users and denylisted users for thresholds 1, 2, 5, 10, 20, 50 and 100.
THRESHOLD_SWEEP_SQL = VALID_EDITS_CTE + """
, peaks AS (SELECT username, max(edit_count) AS peak FROM per_user_second GROUP BY username)
, t AS (SELECT unnest([1, 2, 5, 10, 20, 50, 100])::BIGINT AS threshold)
SELECT threshold,
       (SELECT count(*) FROM per_user_second WHERE edit_count > threshold) AS flagged_seconds,
       (SELECT count(*) FROM peaks WHERE peak > threshold) AS flagged_users,
       (SELECT count(*) FROM peaks WHERE peak > threshold
          AND username IN (SELECT username FROM blocked_users)) AS flagged_users_blocked
FROM t
"""

BLOCK_EVADERS_SQL = VALID_EDITS_CTE + """
, edited AS (SELECT DISTINCT username, article_id FROM edits),
articles AS (SELECT username, count(*) AS n FROM edited GROUP BY ALL),
pairs AS (
  SELECT a.username, b.username AS suspect, count(*) AS shared_articles
  FROM edited a JOIN edited b USING (article_id)
  WHERE a.username IN (SELECT username FROM blocked_users WHERE username IS NOT NULL)
    AND b.username NOT IN (SELECT username FROM blocked_users WHERE username IS NOT NULL)
  GROUP BY ALL HAVING count(*) >= 2
), scored AS (
  SELECT p.*, shared_articles / CAST(a.n + b.n - shared_articles AS DOUBLE) AS similarity
  FROM pairs p JOIN articles a ON a.username = p.username JOIN articles b ON b.username = p.suspect)
SELECT username, suspect, CAST(row_number() OVER (PARTITION BY username ORDER BY similarity DESC, suspect) AS INTEGER) AS position,
       shared_articles, similarity
FROM scored QUALIFY position <= 10
"""

COMPACTED_STORE_SQL = """
WITH writes AS (SELECT DISTINCT * FROM user_second_writes),
aged AS (SELECT *, dense_rank() OVER (ORDER BY batch_id DESC) > 100 AS snapshot FROM writes)
SELECT username, edit_time, edit_count, batch_id, snapshot FROM aged
QUALIFY NOT snapshot OR row_number() OVER (PARTITION BY username, edit_time, snapshot ORDER BY batch_id DESC) = 1
"""
