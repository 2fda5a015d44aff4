-- Pro game listings: pro team, then week, then game.
WITH pg_cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_pro_schedules
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
),
pg_t AS (
    SELECT CAST(regexp_extract(request_url, '/seasons/([0-9]+)', 1) AS INTEGER) AS season_id,
           unnest(json_transform(res, '{"settings":{"proTeams":[{"id":"INTEGER",
             "proGamesByScoringPeriod":"MAP(VARCHAR, STRUCT(id BIGINT, scoringPeriodId INTEGER, date BIGINT, homeProTeamId INTEGER, awayProTeamId INTEGER)[])"}]}}').settings.proTeams) AS t
    FROM pg_cur
), pg_w AS (
    SELECT season_id, t.id AS listing_pro_team_id, unnest(map_entries(t.proGamesByScoringPeriod)) AS kv
    FROM pg_t
), pg AS (
    SELECT season_id, listing_pro_team_id, CAST(kv.key AS INTEGER) AS week_key, unnest(kv.value) AS g
    FROM pg_w
)
SELECT season_id, listing_pro_team_id, week_key, g.id AS game_id, g.scoringPeriodId AS scoring_period_id,
       g.date AS date_ms, g.homeProTeamId AS home_pro_team_id, g.awayProTeamId AS away_pro_team_id
FROM pg
