-- Newest state per league team over all valid team responses.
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
),
tb AS (
    SELECT DISTINCT league_id, request_id, ts_load, res FROM vall WHERE endpoint = 'team' AND ok
), tt AS (
    SELECT league_id, request_id, ts_load, j.seasonId AS season_id, unnest(j.teams) AS t
    FROM (SELECT league_id, request_id, ts_load,
                 json_transform(res, '{"seasonId":"INTEGER","teams":[{"id":"INTEGER","name":"VARCHAR",
                   "primaryOwner":"VARCHAR","record":{"overall":{"wins":"INTEGER","losses":"INTEGER",
                   "ties":"INTEGER","pointsFor":"DECIMAL(38,18)"}},
                   "transactionCounter":{"acquisitions":"INTEGER"}}]}') AS j FROM tb)
)
SELECT league_id, t.id AS team_id, season_id, t.name AS team_name, t.primaryOwner AS primary_owner,
       t.record.overall.wins AS wins, t.record.overall.losses AS losses, t.record.overall.ties AS ties,
       CAST(round(t.record.overall.pointsFor, 2) AS DECIMAL(18,2)) AS points_for,
       t.transactionCounter.acquisitions AS acquisitions, ts_load AS as_of
FROM tt QUALIFY row_number() OVER (PARTITION BY league_id, t.id ORDER BY ts_load DESC, request_id DESC) = 1
