"""DuckDB SQL stating what some log jobs return, used to test them.

Each statement reads the input tables registered as views under their table
names and recomputes the result without sharing code with the Spark jobs.
"""

# Access-log line pattern (RE2), fields as documented in sluice.functions.accesslog.
_LINE = (r'^([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) '
         r'\[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}) '
         r'([+-]\d{4})\] "([^"\r\n]+)" (\d{3}) (-?\d+) ([+-]?(?:\d+(?:\.\d*)?|\.\d+)) '
         r'"([^"\r\n]*)" "([^"\r\n]*)"$')

VALID_LOG_LINES = f"""
WITH d AS (SELECT DISTINCT topic, channel_partition, msg_offset, value FROM log_lines),
m AS (
  SELECT topic, channel_partition, msg_offset,
         regexp_extract(value, '{_LINE}',
           ['ip', 'ident', 'usr', 't', 'z', 'req', 'status', 'bytes', 'secs', 'ref', 'agent']) AS g
  FROM d WHERE value IS NOT NULL AND regexp_full_match(value, '{_LINE}')),
p AS (
  SELECT topic, channel_partition, msg_offset, g.ip AS ip_address,
         try_strptime(g.t || ' ' || g.z, '%d/%b/%Y:%H:%M:%S %z') AS ts,
         g.req AS request_line, CAST(g.status AS INTEGER) AS status_code,
         TRY_CAST(g.bytes AS INTEGER) AS bytes_sent,
         CAST(g.secs AS DOUBLE) * 1000 AS request_time,
         nullif(g.ref, '-') AS referrer, g.agent AS user_agent
  FROM m),
valid AS (SELECT * FROM p WHERE ts IS NOT NULL AND bytes_sent IS NOT NULL)
"""

LOG_INGEST = VALID_LOG_LINES + "SELECT * FROM valid"


def _window_stats(size: int, where: str = "topic = 'web01-access'", by: str = "",
                  extra: str = "") -> str:
    return VALID_LOG_LINES + f"""
SELECT {by}
       to_timestamp(floor(epoch(ts) / {size}) * {size}) AS start_timestamp,
       to_timestamp(floor(epoch(ts) / {size}) * {size} + {size}) AS end_timestamp,
       count(*) AS request_count, min(request_time) AS min_request_time,
       max(request_time) AS max_request_time, avg(request_time) AS mean_request_time,
       stddev_pop(request_time) AS std_dev_request_time {extra}
FROM valid WHERE {where}
GROUP BY ALL
"""


LOG_WINDOW_STATS = _window_stats(30)
LOG_WINDOW_STATS_HOURLY = _window_stats(3600)
LOG_WINDOW_STATS_BY_SERVER = _window_stats(30, where="true", by="topic,")
LOG_WINDOW_CUSTOM = _window_stats(
    30, extra=", sum(CAST(bytes_sent AS BIGINT)) AS bytes_total, "
              "count(*) FILTER (WHERE status_code >= 500) AS error_count")

LOG_WINDOW_STATUS_MIX = VALID_LOG_LINES + """
SELECT to_timestamp(floor(epoch(ts) / 30) * 30) AS start_timestamp,
       count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS n_2xx,
       count(*) FILTER (WHERE status_code BETWEEN 300 AND 399) AS n_3xx,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS n_4xx,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS n_5xx,
       count(*) FILTER (WHERE status_code NOT BETWEEN 200 AND 599) AS n_other
FROM valid WHERE topic = 'web01-access' GROUP BY 1
"""

LOG_CHANNEL_READ = """
SELECT DISTINCT topic, channel_partition, msg_offset, arrived_at, value
FROM log_lines WHERE topic = 'web01-access'
"""

_RESTART = """
WITH c AS (
  SELECT group_id, topic, channel_partition, committed_offset,
         row_number() OVER (PARTITION BY group_id, topic, channel_partition
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM offset_commits),
r AS (SELECT group_id, topic, channel_partition, committed_offset FROM c WHERE rn = 1)
"""

LOG_CHANNEL_RESUME = _RESTART + """
SELECT DISTINCT l.topic, l.channel_partition, l.msg_offset, l.arrived_at, l.value
FROM log_lines l
LEFT JOIN r ON r.group_id = 'stats-web' AND r.topic = l.topic
           AND r.channel_partition = l.channel_partition
WHERE l.topic = 'web01-access' AND (r.committed_offset IS NULL OR l.msg_offset >= r.committed_offset)
"""

CHANNEL_LAG = _RESTART + """,
k AS (SELECT DISTINCT topic, channel_partition, msg_offset FROM log_lines),
parts AS (SELECT DISTINCT topic, channel_partition FROM k),
groups AS (SELECT DISTINCT group_id FROM offset_commits)
SELECT g.group_id, p.topic, p.channel_partition, r.committed_offset,
       (SELECT count(*) FROM k WHERE k.topic = p.topic AND k.channel_partition = p.channel_partition
          AND (r.committed_offset IS NULL OR k.msg_offset >= r.committed_offset)) AS lag
FROM groups g CROSS JOIN parts p
LEFT JOIN r ON r.group_id = g.group_id AND r.topic = p.topic
           AND r.channel_partition = p.channel_partition
"""

DICTIONARY_LOAD = """
SELECT word, freq, tag FROM (
  SELECT trim(word, ' \t\n\r' || chr(11) || chr(12)) AS word, freq, tag,
         row_number() OVER (PARTITION BY trim(word, ' \t\n\r' || chr(11) || chr(12))
                            ORDER BY entry_no DESC) AS rn
  FROM word_freqs)
WHERE rn = 1 AND word <> ''
"""
