-- One row per schedule item of each current matchup-score response.
WITH cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_matchup_score
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
), b AS (
    SELECT CAST(regexp_extract(request_url, '/leagues/([0-9]+)', 1) AS BIGINT) AS league_id,
           json_transform(res, '{"seasonId":"INTEGER","scoringPeriodId":"INTEGER",
             "schedule":[{"id":"INTEGER","matchupPeriodId":"INTEGER","winner":"VARCHAR",
               "playoffTierType":"VARCHAR",
               "home":{"teamId":"INTEGER","totalPoints":"DECIMAL(38,18)"},
               "away":{"teamId":"INTEGER","totalPoints":"DECIMAL(38,18)"}}]}') AS j
    FROM cur
), items AS (
    SELECT league_id, j.seasonId AS season_id, j.scoringPeriodId AS scoring_period_id,
           unnest(j.schedule) AS m FROM b
)
SELECT league_id, season_id, scoring_period_id, m.id AS schedule_id,
       m.matchupPeriodId AS matchup_period_id, m.winner AS winner,
       m.playoffTierType AS playoff_tier_type, m.home.teamId AS home_team_id,
       m.home.totalPoints AS home_total_points, m.away.teamId AS away_team_id,
       m.away.totalPoints AS away_total_points
FROM items
