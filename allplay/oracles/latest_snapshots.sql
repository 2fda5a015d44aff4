-- Newest valid response per (endpoint, URL), with the number of valid request ids.
WITH logs AS (
    SELECT 'roster' AS endpoint, * FROM raw_roster
    UNION ALL SELECT 'team', * FROM raw_team
    UNION ALL SELECT 'matchup_score', * FROM raw_matchup_score
    UNION ALL SELECT 'settings', * FROM raw_settings
    UNION ALL SELECT 'pro_schedules', * FROM raw_pro_schedules
), valid AS (
    SELECT DISTINCT endpoint, request_id, ts_load, request_url FROM logs
    WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
      AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint, request_url) AS valid_count,
           row_number() OVER (PARTITION BY endpoint, request_url
                              ORDER BY ts_load DESC, request_id DESC) AS rn
    FROM valid
)
SELECT endpoint, request_url, request_id, ts_load,
       CAST(NULLIF(regexp_extract(request_url, '/leagues/([0-9]+)', 1), '') AS BIGINT) AS league_id,
       CAST(NULLIF(regexp_extract(request_url, '/seasons/([0-9]+)', 1), '') AS INTEGER) AS season_id,
       CAST(NULLIF(regexp_extract(request_url, '[?&]scoringPeriodId=([0-9]+)', 1), '') AS INTEGER)
           AS scoring_period_id,
       valid_count
FROM ranked WHERE rn = 1
