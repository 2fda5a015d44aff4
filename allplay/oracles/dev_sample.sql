-- The 100 smallest distinct request ids of each log.
WITH vlog AS (
    SELECT 'roster' AS endpoint, * FROM raw_roster
    UNION ALL SELECT 'team', * FROM raw_team
    UNION ALL SELECT 'matchup_score', * FROM raw_matchup_score
    UNION ALL SELECT 'settings', * FROM raw_settings
    UNION ALL SELECT 'pro_schedules', * FROM raw_pro_schedules
), vall AS (
    SELECT *, CAST(NULLIF(regexp_extract(request_url, '/leagues/([0-9]+)', 1), '') AS BIGINT) AS league_id,
           CAST(NULLIF(regexp_extract(request_url, '/seasons/([0-9]+)', 1), '') AS INTEGER) AS season_id,
           (status_code BETWEEN 200 AND 299 AND res IS NOT NULL
            AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END) AS ok
    FROM vlog
)
SELECT DISTINCT endpoint, request_id, request_url, ts_load FROM (
  SELECT *, dense_rank() OVER (PARTITION BY endpoint ORDER BY request_id) AS r FROM vlog) WHERE r <= 100
