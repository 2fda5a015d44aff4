-- Keyed team-weeks with opponent, outcome, points and all-play columns.
WITH mu_cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_matchup_score
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
), mu_b AS (
    SELECT CAST(regexp_extract(request_url, '/leagues/([0-9]+)', 1) AS BIGINT) AS league_id,
           json_transform(res, '{"seasonId":"INTEGER","scoringPeriodId":"INTEGER",
             "schedule":[{"id":"INTEGER","matchupPeriodId":"INTEGER","winner":"VARCHAR",
               "playoffTierType":"VARCHAR",
               "home":{"teamId":"INTEGER","totalPoints":"DECIMAL(38,18)"},
               "away":{"teamId":"INTEGER","totalPoints":"DECIMAL(38,18)"}}]}') AS j
    FROM mu_cur
), mu_items AS (
    SELECT league_id, j.seasonId AS season_id, j.scoringPeriodId AS scoring_period_id,
           unnest(j.schedule) AS m FROM mu_b
), mu_own AS (SELECT * FROM mu_items WHERE m.matchupPeriodId = scoring_period_id),
mu_sides AS (
    SELECT league_id, season_id, scoring_period_id, m.id AS schedule_id, m.playoffTierType AS tier,
           upper(m.winner) AS w, 'HOME' AS side, m.home.teamId AS team_id,
           m.away.teamId AS opponent_team_id,
           CAST(round(m.home.totalPoints, 2) AS DECIMAL(18,2)) AS team_points,
           CAST(round(m.away.totalPoints, 2) AS DECIMAL(18,2)) AS opponent_points
    FROM mu_own
    UNION ALL
    SELECT league_id, season_id, scoring_period_id, m.id, m.playoffTierType, upper(m.winner),
           'AWAY', m.away.teamId, m.home.teamId,
           CAST(round(m.away.totalPoints, 2) AS DECIMAL(18,2)),
           CAST(round(m.home.totalPoints, 2) AS DECIMAL(18,2))
    FROM mu_own WHERE m.away IS NOT NULL
), mu_flagged AS (
    SELECT *,
        CASE WHEN upper(tier) = 'NONE' THEN 1 ELSE 0 END AS is_regular_season,
        CASE WHEN upper(tier) = 'WINNERS_BRACKET' THEN 1 ELSE 0 END AS is_playoffs,
        CASE WHEN w IN ('HOME', 'AWAY') THEN CASE WHEN w = side THEN 1 ELSE 0 END END AS team_won,
        CASE WHEN w IN ('HOME', 'AWAY') THEN CASE WHEN w <> side THEN 1 ELSE 0 END END AS team_lost,
        CASE WHEN coalesce(w IN ('HOME', 'AWAY'), false) THEN 0
             WHEN team_points = opponent_points THEN 1 ELSE 0 END AS team_tied
    FROM mu_sides
), mu_ap AS (
    SELECT f.*,
        (SELECT count(*) FROM mu_flagged g WHERE g.league_id = f.league_id AND g.season_id = f.season_id
            AND g.scoring_period_id = f.scoring_period_id AND g.team_points < f.team_points) AS apw,
        (SELECT count(*) FROM mu_flagged g WHERE g.league_id = f.league_id AND g.season_id = f.season_id
            AND g.scoring_period_id = f.scoring_period_id AND g.team_points > f.team_points) AS apl,
        (SELECT count(*) FROM mu_flagged g WHERE g.league_id = f.league_id AND g.season_id = f.season_id
            AND g.scoring_period_id = f.scoring_period_id AND g.team_points = f.team_points) - 1 AS apt,
        (SELECT count(*) FROM mu_flagged g WHERE g.league_id = f.league_id AND g.season_id = f.season_id
            AND g.scoring_period_id = f.scoring_period_id AND g.team_points IS NOT NULL) AS n
    FROM mu_flagged f
),
im AS (
SELECT league_id, season_id, scoring_period_id, team_id, schedule_id, opponent_team_id,
       tier AS playoff_tier_type, w AS winner_upper, is_regular_season, is_playoffs, team_won, team_lost, team_tied,
       team_points, opponent_points,
       CASE WHEN team_points IS NOT NULL THEN apw END AS all_play_wins,
       CASE WHEN team_points IS NOT NULL THEN apl END AS all_play_losses,
       CASE WHEN team_points IS NOT NULL THEN apt END AS all_play_ties,
       CASE WHEN team_points IS NOT NULL AND n > 1 THEN (apw + 0.5 * apt) / (n - 1) END AS power_pct,
       CASE WHEN team_points IS NOT NULL THEN
           1 + (SELECT count(*) FROM mu_ap h WHERE h.league_id = a.league_id
                AND h.season_id = a.season_id AND h.scoring_period_id = a.scoring_period_id
                AND h.team_points IS NOT NULL
                AND 2 * h.apw + h.apt > 2 * a.apw + a.apt) END AS power_rank
FROM mu_ap a
)
SELECT md5(concat_ws('-', coalesce(CAST(league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(team_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS matchup_key, league_id, season_id,
       scoring_period_id, team_id, opponent_team_id, playoff_tier_type, is_regular_season, is_playoffs,
       team_won, team_lost, team_tied, team_points, opponent_points, all_play_wins, all_play_losses,
       all_play_ties, power_rank
FROM im
