-- Keyed pro games with kick-off and time buckets.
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
),
gm AS (
    SELECT season_id, g.id AS game_id,
           min({'w': g.scoringPeriodId, 'h': g.homeProTeamId, 'a': g.awayProTeamId, 'd': g.date}) AS v
    FROM pg GROUP BY ALL
), gt AS (
    SELECT season_id, game_id, v.w AS scoring_period_id, v.h AS home_pro_team_id, v.a AS away_pro_team_id,
           CAST(timezone('America/Chicago', to_timestamp(CAST(trunc(v.d / 1000) AS BIGINT))) AS TIMESTAMP)
             AS ts_game
    FROM gm
)
SELECT md5(concat_ws('-', coalesce(CAST(game_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS game_key, game_id, season_id, scoring_period_id, home_pro_team_id,
       away_pro_team_id, ts_game, strftime(ts_game, '%A') AS game_dow, CAST(hour(ts_game) AS INTEGER) AS game_hour,
       CASE WHEN hour(ts_game) < 12 THEN 'morning' WHEN hour(ts_game) < 15 THEN 'early_afternoon'
            WHEN hour(ts_game) < 18 THEN 'late_afternoon' WHEN ts_game IS NOT NULL THEN 'evening' END AS game_tod
FROM gt
