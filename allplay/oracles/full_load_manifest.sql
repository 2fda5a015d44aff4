-- Requests an initial load of each known league needs.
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
cs AS (SELECT league_id, max(season_id) AS c FROM vall WHERE endpoint = 'team' AND ok GROUP BY league_id),
lt AS (
    SELECT v.league_id, v.res, cs.c FROM vall v JOIN cs ON cs.league_id = v.league_id AND v.season_id = cs.c
    WHERE v.endpoint = 'team' AND v.ok
    QUALIFY row_number() OVER (PARTITION BY v.league_id ORDER BY v.ts_load DESC, v.request_id DESC) = 1
), seasons AS (
    SELECT DISTINCT league_id, unnest(list_concat(
        coalesce(json_transform(res, '{"status":{"previousSeasons":["INTEGER"]}}').status.previousSeasons, []),
        [c])) AS season_id
    FROM lt
), fw AS (
    SELECT league_id, season_id,
           json_transform(res, '{"status":{"finalScoringPeriod":"INTEGER"}}').status.finalScoringPeriod AS f
    FROM vall WHERE endpoint = 'settings' AND ok
    QUALIFY row_number() OVER (PARTITION BY league_id, season_id ORDER BY ts_load DESC, request_id DESC) = 1
), weeks AS (
    SELECT s.league_id, s.season_id, unnest(range(1, coalesce(fw.f, 17) + 1)) AS scoring_period_id
    FROM seasons s LEFT JOIN fw USING (league_id, season_id)
), eps AS (SELECT * FROM (VALUES ('team', 'mTeam'), ('roster', 'mRoster'), ('matchup_score', 'mMatchupScore'),
                                 ('settings', 'mSettings')) v(endpoint, view)),
manifest AS (
    SELECT w.league_id, e.endpoint, w.season_id, w.scoring_period_id,
           'https://example.invalid/seasons/' || w.season_id || '/segments/0/leagues/' || w.league_id
             || '?scoringPeriodId=' || w.scoring_period_id || '&view=' || e.view AS request_url
    FROM weeks w CROSS JOIN eps e
    UNION ALL
    SELECT league_id, 'pro_schedules', season_id, 0,
           'https://example.invalid/seasons/' || season_id || '?view=proTeamSchedules_wl'
    FROM seasons
)
SELECT * FROM manifest
