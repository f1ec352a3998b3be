"""DuckDB SQL equivalents of the queries in ``queries.sites``."""

from metricroll.queries.common_sql import body, is_json_object, strict_cast

_BATCH = "site_id, run_no, batch_no"
_POSTS = "(SELECT DISTINCT *, coalesce(status BETWEEN 200 AND 299, false) AS accepted FROM post_log)"

_BATCHES = f"""(
    SELECT {_BATCH}, count(*) AS n_points, min(seq) AS first_seq, max(seq) AS last_seq, {body("payload", "seq")} AS body
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY site_id, run_no ORDER BY seq) - 1) // 1000 AS batch_no
        FROM queued_points
    )
    GROUP BY ALL
)"""

_DECODED = f"""(
    WITH objects AS (SELECT *, if({is_json_object("payload")}, payload, '{{}}') AS point FROM queued_points),
    fields AS (
        SELECT site_id, run_no, seq, if(json_type(point, '$.name') = 'VARCHAR', point ->> '$.name', NULL) AS n,
               {strict_cast("json_extract(point, '$.timestamp')::VARCHAR", "BIGINT")} AS t,
               {strict_cast("json_extract(point, '$.value')::VARCHAR", "BIGINT")} AS v
        FROM objects
    )
    SELECT site_id, run_no, seq, n IS NOT NULL AND t IS NOT NULL AND v IS NOT NULL AS is_valid,
           if(is_valid, n, NULL) AS name, if(is_valid, t, NULL) AS timestamp, if(is_valid, v, NULL) AS value
    FROM fields
)"""

_RUNS = f"""(
    SELECT *, {strict_cast("window_from", "TIMESTAMP")} AS from_ts, {strict_cast("window_to", "TIMESTAMP")} AS to_ts FROM run_log
)"""

DRAIN_QUEUES = f"SELECT * EXCLUDE (body), strlen(body) AS body_bytes, sha256(body) AS body_sha256 FROM {_BATCHES}"

# Every three failed attempts for a batch delay its queue by one sweep.
DRAIN_WITH_RETRIES = f"""
WITH timed AS (
    SELECT *, coalesce(n, 0) AS refusals,
           1 + sum(coalesce(n, 0) // 3) OVER (PARTITION BY site_id, run_no ORDER BY batch_no) AS last_sweep
    FROM {_BATCHES}
    LEFT JOIN (SELECT {_BATCH}, count(*) AS n FROM {_POSTS} WHERE NOT accepted GROUP BY ALL) USING ({_BATCH})
)
SELECT {_BATCH}, n_points,
       if(last_sweep <= 5, refusals + 1, 3 * greatest(0, 6 - (last_sweep - refusals // 3)))::INT AS attempts,
       if(last_sweep <= 5, last_sweep, NULL)::INT AS accepted_round
FROM timed
"""

PENDING_BATCHES = f"""
SELECT {_BATCH}, n_points, first_seq, last_seq, count(posted_ts) AS n_posts, max(posted_ts) AS last_posted_ts,
       batch_no = min(batch_no) OVER (PARTITION BY site_id, run_no) AS is_next
FROM {_BATCHES} LEFT JOIN {_POSTS} USING ({_BATCH})
GROUP BY {_BATCH}, n_points, first_seq, last_seq HAVING count(*) FILTER (accepted) = 0
"""

QUEUE_TOTALS = f"""
SELECT * EXCLUDE (points),
       points[1].name AS first_name, points[1].timestamp AS first_timestamp, points[1].value AS first_point_value,
       points[-1].name AS last_name, points[-1].timestamp AS last_timestamp, points[-1].value AS last_point_value
FROM (
    SELECT site_id, run_no, count(*) AS n_payloads, count(value) AS n_points, count(*) FILTER (value = 0) AS n_zero,
           try_cast(coalesce(sum(value), 0) AS BIGINT) AS value_total,
           list(struct_pack(name, timestamp, value) ORDER BY timestamp, name, seq) FILTER (is_valid) AS points
    FROM {_DECODED} GROUP BY ALL
)
"""

DECODE_QUEUED_POINTS = f"""
WITH split AS (
    SELECT *, string_split(name, '.') AS pieces,
           [place FOR place IN range(1, len(pieces) + 1) IF contains(pieces[place], '=')] AS starts
    FROM {_DECODED}
), paired AS (
    SELECT *, [array_to_string(pieces[starts[n] : coalesce(starts[n + 1] - 1, len(pieces))], '.')
               FOR n IN range(1, len(starts) + 1)] AS pairs
    FROM split
)
SELECT * EXCLUDE (pieces, starts, pairs), [split_part(pair, '=', 1) FOR pair IN pairs] AS labels,
       [nullif(substr(pair, instr(pair, '=') + 1), 'None') FOR pair IN pairs] AS label_values
FROM paired
"""

COMPACT_STRANDED_QUEUES = f"""
SELECT site_id, name, timestamp, last(value ORDER BY run_no, seq) AS value, max(run_no) AS run_no,
       count(*) AS n_copies, count(DISTINCT value) > 1 AS values_differ,
       row_number() OVER (PARTITION BY site_id ORDER BY timestamp, name) AS new_seq
FROM {_DECODED} WHERE is_valid GROUP BY site_id, name, timestamp
"""

CLOSED_HOUR_DISCARDS = f"""
SELECT site_id, run_no, seq, name, timestamp, value,
       max(timestamp) OVER (
           PARTITION BY site_id, name ORDER BY run_no, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS high_mark,
       if(row_number() OVER (PARTITION BY site_id, name, timestamp ORDER BY run_no, seq) > 1,
          'repeat', 'out_of_order') AS reason
FROM {_DECODED} WHERE is_valid QUALIFY high_mark >= timestamp
"""

RUN_LEDGER_REPORT = f"""
SELECT site_id, run_no, printf('run-%07d', run_no) AS run_label,
       strftime(from_ts, '%Y-%m-%d %H:%M:%S') AS from_text, strftime(to_ts, '%Y-%m-%d %H:%M:%S') AS to_text,
       (epoch_us(to_ts) - epoch_us(from_ts)) / 1e6 AS window_seconds,
       if(isfinite(runtime_seconds) AND runtime_seconds > 0, n_points / runtime_seconds, NULL) AS points_per_second,
       run_no - lag(run_no) OVER (PARTITION BY site_id ORDER BY run_no) - 1 AS missing_before
FROM {_RUNS}
"""

NEXT_RUN_WINDOWS = f"""
WITH sites AS (
    SELECT site_id, last(spec_id ORDER BY run_no) AS spec_id, max(to_ts) FILTER (NOT dry_run) AS shipped
    FROM {_RUNS} GROUP BY ALL
), planned AS (
    SELECT site_id, if(regexp_full_match(lag_hours, '[0-9]{{1,4}}'), try_cast(lag_hours AS INT), 96) AS lag,
           if(shipped = date_trunc('hour', shipped), shipped, date_trunc('hour', shipped) + INTERVAL 1 HOUR) AS pointer,
           TIMESTAMP '2024-02-01 14:00' - to_hours(lag) AS cutoff
    FROM sites LEFT JOIN metric_specs USING (spec_id)
)
SELECT site_id, lag AS lag_hours, pointer, coalesce(pointer, cutoff - INTERVAL 5 DAY) AS window_from, cutoff,
       greatest(0, date_diff('hour', window_from, cutoff)) AS hours_due
FROM planned
"""

LEDGER_GAPS_OVERLAPS = f"""
WITH runs AS (SELECT site_id, from_ts, to_ts FROM {_RUNS} WHERE NOT dry_run AND from_ts < to_ts),
pieces AS (
    SELECT site_id, bound AS a, lead(bound) OVER (PARTITION BY site_id ORDER BY bound) AS b
    FROM (SELECT site_id, from_ts AS bound FROM runs UNION SELECT site_id, to_ts FROM runs) QUALIFY b IS NOT NULL
), covered AS (
    SELECT pieces.site_id, a, b, count(from_ts) AS n,
           CASE count(from_ts) WHEN 0 THEN 'gap' WHEN 1 THEN 'once' ELSE 'overlap' END AS kind
    FROM pieces LEFT JOIN runs ON runs.site_id = pieces.site_id AND from_ts <= a AND b <= to_ts
    GROUP BY pieces.site_id, a, b
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY a)
              - row_number() OVER (PARTITION BY site_id, kind ORDER BY a) AS stretch
    FROM covered
)
SELECT site_id, min(a) AS span_from, max(b) AS span_to, kind, max(n) AS max_runs
FROM stretches WHERE kind <> 'once' GROUP BY site_id, kind, stretch
"""

LOST_BATCHES_AUDIT = f"""
WITH expected AS (
    SELECT site_id, run_no, n_points, unnest(range((n_points + 999) // 1000)) AS batch_no
    FROM run_log WHERE NOT dry_run AND n_points > 0
), batches AS (
    SELECT {_BATCH}, least(1000, n_points - 1000 * batch_no) AS size,
           count(posted_ts) AS n_posts, count(*) FILTER (accepted) AS n_accepted
    FROM expected LEFT JOIN {_POSTS} USING ({_BATCH}) GROUP BY ALL
)
SELECT site_id, run_no, count(*) AS expected_batches, count(*) FILTER (n_accepted > 0) AS accepted_batches,
       count(*) FILTER (n_accepted > 1) AS doubled_batches, count(*) FILTER (n_posts = 0) AS unposted_batches,
       sum(if(n_accepted = 0, size, 0))::BIGINT AS lost_points,
       min(batch_no) FILTER (n_accepted = 0) AS first_lost_batch
FROM batches GROUP BY ALL
"""

DELIVERY_HEALTH = f"""
SELECT site_id, day, count(*) AS n_posts, count(*) FILTER (accepted) AS n_accepted,
       count(status) FILTER (NOT accepted) AS n_refused, count(*) FILTER (status IS NULL) AS n_unanswered,
       n_accepted / n_posts AS accepted_share,
       coalesce(sum(body_length) FILTER (accepted), 0)::BIGINT AS accepted_bytes,
       first(status ORDER BY alike DESC, status) FILTER (NOT accepted AND status IS NOT NULL) AS top_refusal
FROM (
    SELECT *, posted_ts::DATE AS day, count(*) OVER (PARTITION BY site_id, posted_ts::DATE, status) AS alike
    FROM {_POSTS}
)
GROUP BY site_id, day
"""
