-- Freshness per league and endpoint over distinct calls of the four league logs.
WITH logs AS (
    SELECT 'roster' AS endpoint, * FROM raw_roster
    UNION ALL SELECT 'team', * FROM raw_team
    UNION ALL SELECT 'matchup_score', * FROM raw_matchup_score
    UNION ALL SELECT 'settings', * FROM raw_settings
), d AS (
    SELECT DISTINCT endpoint, request_id, request_url, ts_load,
        CAST(NULLIF(regexp_extract(request_url, '/leagues/([0-9]+)', 1), '') AS BIGINT) AS league_id,
        (status_code BETWEEN 200 AND 299 AND res IS NOT NULL
         AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END) AS ok
    FROM logs
)
SELECT league_id, endpoint, max(ts_load) AS last_call,
       max(CASE WHEN ok THEN ts_load END) AS last_valid,
       count(*) AS calls, count(*) FILTER (WHERE ok) AS valid_calls,
       count(DISTINCT request_url) AS urls,
       (count(*) - count(*) FILTER (WHERE ok)) / count(*) AS error_rate
FROM d GROUP BY league_id, endpoint
