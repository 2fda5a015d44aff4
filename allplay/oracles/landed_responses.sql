-- One typed row per (endpoint, request_id) of the five logs.
WITH logs AS (
    SELECT 'roster' AS endpoint, * FROM raw_roster
    UNION ALL SELECT 'team', * FROM raw_team
    UNION ALL SELECT 'matchup_score', * FROM raw_matchup_score
    UNION ALL SELECT 'settings', * FROM raw_settings
    UNION ALL SELECT 'pro_schedules', * FROM raw_pro_schedules
), d AS (SELECT DISTINCT * FROM logs)
SELECT endpoint, request_id, ts_load, request_url,
       CAST(NULLIF(regexp_extract(request_url, '/leagues/([0-9]+)', 1), '') AS BIGINT) AS league_id,
       CAST(NULLIF(regexp_extract(request_url, '/seasons/([0-9]+)', 1), '') AS INTEGER) AS season_id,
       CAST(NULLIF(regexp_extract(request_url, '[?&]scoringPeriodId=([0-9]+)', 1), '') AS INTEGER)
           AS scoring_period_id,
       status_code,
       (status_code BETWEEN 200 AND 299 AND res IS NOT NULL
        AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
           AS is_valid,
       CASE WHEN res IS NULL THEN NULL ELSE sha256(res) END AS body_sha256
FROM d
