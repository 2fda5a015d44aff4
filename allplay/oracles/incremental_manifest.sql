-- Current-season requests of leagues in incremental mode.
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
modes AS (
    SELECT league_id FROM vall WHERE endpoint <> 'pro_schedules' AND league_id IS NOT NULL
    GROUP BY league_id HAVING count(DISTINCT CASE WHEN ok THEN endpoint END) = 4
), cs AS (
    SELECT league_id, max(season_id) AS season_id FROM vall
    WHERE endpoint <> 'pro_schedules' AND ok AND league_id IN (SELECT league_id FROM modes) GROUP BY league_id
), fw AS (
    SELECT league_id, season_id,
           json_transform(res, '{"status":{"finalScoringPeriod":"INTEGER"}}').status.finalScoringPeriod AS f
    FROM vall WHERE endpoint = 'settings' AND ok
    QUALIFY row_number() OVER (PARTITION BY league_id, season_id ORDER BY ts_load DESC, request_id DESC) = 1
), weeks AS (
    SELECT c.league_id, c.season_id, unnest(range(1, coalesce(fw.f, 17) + 1)) AS scoring_period_id
    FROM cs c LEFT JOIN fw USING (league_id, season_id)
), eps AS (SELECT * FROM (VALUES ('team', 'mTeam'), ('roster', 'mRoster'), ('matchup_score', 'mMatchupScore'),
                                 ('settings', 'mSettings')) v(endpoint, view))
SELECT w.league_id, e.endpoint, w.season_id, w.scoring_period_id,
       'https://example.invalid/seasons/' || w.season_id || '/segments/0/leagues/' || w.league_id
         || '?scoringPeriodId=' || w.scoring_period_id || '&view=' || e.view AS request_url
FROM weeks w CROSS JOIN eps e
