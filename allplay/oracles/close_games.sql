-- Decided matchups won by five points or fewer.
WITH cg_cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_matchup_score
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
),
cg_b AS (
    SELECT CAST(regexp_extract(request_url, '/leagues/([0-9]+)', 1) AS BIGINT) AS league_id,
           json_transform(res, '{"seasonId":"INTEGER","scoringPeriodId":"INTEGER",
             "schedule":[{"id":"INTEGER","matchupPeriodId":"INTEGER","winner":"VARCHAR",
               "playoffTierType":"VARCHAR",
               "home":{"teamId":"INTEGER","totalPoints":"DECIMAL(38,18)"},
               "away":{"teamId":"INTEGER","totalPoints":"DECIMAL(38,18)"}}]}') AS j
    FROM cg_cur
), cg AS (
    SELECT league_id, j.seasonId AS season_id, j.scoringPeriodId AS scoring_period_id,
           unnest(j.schedule) AS m FROM cg_b
), g AS (
    SELECT league_id, season_id, scoring_period_id, m.id AS schedule_id, m.home.teamId AS home_team_id,
           m.away.teamId AS away_team_id,
           CAST(round(m.home.totalPoints, 2) AS DECIMAL(18,2)) AS home_points,
           CAST(round(m.away.totalPoints, 2) AS DECIMAL(18,2)) AS away_points,
           CASE WHEN upper(m.playoffTierType) = 'WINNERS_BRACKET' THEN 1 ELSE 0 END AS is_playoffs
    FROM cg WHERE m.matchupPeriodId = scoring_period_id AND m.away IS NOT NULL
      AND upper(m.winner) IN ('HOME', 'AWAY', 'TIE')
)
SELECT league_id, season_id, scoring_period_id, schedule_id, home_team_id, away_team_id, home_points,
       away_points, CAST(abs(home_points - away_points) AS DECIMAL(18,2)) AS margin, is_playoffs
FROM g WHERE abs(home_points - away_points) <= 5
