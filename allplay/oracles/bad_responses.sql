-- Rows of the five logs that cannot be staged, with the first reason that applies.
WITH logs AS (
    SELECT 'roster' AS endpoint, * FROM raw_roster
    UNION ALL SELECT 'team', * FROM raw_team
    UNION ALL SELECT 'matchup_score', * FROM raw_matchup_score
    UNION ALL SELECT 'settings', * FROM raw_settings
    UNION ALL SELECT 'pro_schedules', * FROM raw_pro_schedules
), d AS (
    SELECT DISTINCT *,
        CASE WHEN status_code NOT BETWEEN 200 AND 299 THEN 'http_status'
             WHEN res IS NULL THEN 'no_body'
             WHEN NOT CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END
                 THEN 'invalid_json' END AS reason
    FROM logs
)
SELECT endpoint, request_id, request_url, ts_load,
       CAST(NULLIF(regexp_extract(request_url, '/leagues/([0-9]+)', 1), '') AS BIGINT) AS league_id,
       CAST(NULLIF(regexp_extract(request_url, '/seasons/([0-9]+)', 1), '') AS INTEGER) AS season_id,
       CAST(NULLIF(regexp_extract(request_url, '[?&]scoringPeriodId=([0-9]+)', 1), '') AS INTEGER)
           AS scoring_period_id,
       status_code, reason, left(res, 200) AS body_prefix
FROM d WHERE reason IS NOT NULL
