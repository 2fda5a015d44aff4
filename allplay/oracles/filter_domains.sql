-- Values a filter offers for each column of the wide table.
WITH ps_cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_roster
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
), ps_b AS (
    SELECT CAST(regexp_extract(request_url, '/leagues/([0-9]+)', 1) AS BIGINT) AS league_id,
      json_transform(res, '{"seasonId":"INTEGER","scoringPeriodId":"INTEGER",
        "teams":[{"id":"INTEGER","roster":{"entries":[{"lineupSlotId":"INTEGER",
          "playerPoolEntry":{"player":{"id":"BIGINT","fullName":"VARCHAR","proTeamId":"INTEGER",
            "stats":[{"seasonId":"INTEGER","scoringPeriodId":"INTEGER","externalId":"VARCHAR",
              "statSourceId":"INTEGER","statSplitTypeId":"INTEGER",
              "appliedStats":"MAP(VARCHAR, DECIMAL(38,18))"}]}}}]}}]}') AS j
    FROM ps_cur
), ps_teams AS (
    SELECT league_id, j.seasonId AS s, j.scoringPeriodId AS w, unnest(j.teams) AS t FROM ps_b
), ps_entries AS (
    SELECT league_id, s, w, t.id AS team_id, unnest(t.roster.entries) AS e FROM ps_teams
), ps_blocks AS (
    SELECT league_id, s, w, team_id, e.lineupSlotId AS slot, e.playerPoolEntry.player.id AS player_id,
           e.playerPoolEntry.player.fullName AS name, e.playerPoolEntry.player.proTeamId AS pro,
           unnest(e.playerPoolEntry.player.stats) AS st
    FROM ps_entries
), ps_own AS (
    SELECT * FROM ps_blocks WHERE st.statSplitTypeId = 1 AND st.seasonId = s AND st.scoringPeriodId = w
), ps_actual AS (
    SELECT league_id, s, w, team_id, slot, player_id, name, pro,
           CAST(st.externalId AS BIGINT) AS game_id, unnest(map_entries(st.appliedStats)) AS kv
    FROM ps_own WHERE st.statSourceId = 0
), ps_projected AS (
    SELECT league_id, s, w, team_id, slot, player_id, name, pro,
           unnest(map_entries(st.appliedStats)) AS kv
    FROM ps_own WHERE st.statSourceId = 1 AND st.externalId = CAST(s AS VARCHAR) || CAST(w AS VARCHAR)
), ps_a AS (
    SELECT *, CAST(kv.key AS INTEGER) AS stat_id,
           CAST(round(kv.value, 2) AS DECIMAL(18,2)) AS points FROM ps_actual
), ps_p AS (
    SELECT *, CAST(kv.key AS INTEGER) AS stat_id,
           CAST(round(kv.value, 2) AS DECIMAL(18,2)) AS points FROM ps_projected
), ps_lines AS (
    SELECT coalesce(ps_a.league_id, ps_p.league_id) AS league_id, coalesce(ps_a.s, ps_p.s) AS season_id,
           coalesce(ps_a.w, ps_p.w) AS scoring_period_id, coalesce(ps_a.team_id, ps_p.team_id) AS team_id,
           coalesce(ps_a.player_id, ps_p.player_id) AS player_id,
           coalesce(ps_a.name, ps_p.name) AS player_full_name, coalesce(ps_a.slot, ps_p.slot) AS lineup_slot_id,
           coalesce(ps_a.pro, ps_p.pro) AS pro_team_id, ps_a.game_id AS reported_game,
           coalesce(ps_a.stat_id, ps_p.stat_id) AS stat_id,
           ps_a.points AS points_actual, ps_p.points AS points_projected
    FROM ps_a FULL OUTER JOIN ps_p
      ON ps_a.league_id = ps_p.league_id AND ps_a.s = ps_p.s AND ps_a.w = ps_p.w AND ps_a.player_id = ps_p.player_id
     AND ps_a.stat_id = ps_p.stat_id
), ps_pro_cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_pro_schedules
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
), ps_pro_teams AS (
    SELECT CAST(regexp_extract(request_url, '/seasons/([0-9]+)', 1) AS INTEGER) AS season_id,
           unnest(json_transform(res, '{"settings":{"proTeams":[{"id":"INTEGER",
             "proGamesByScoringPeriod":"MAP(VARCHAR, STRUCT(id BIGINT, scoringPeriodId INTEGER, homeProTeamId INTEGER, awayProTeamId INTEGER)[])"}]}}').settings.proTeams) AS pt
    FROM ps_pro_cur
), ps_pro_weeks AS (
    SELECT season_id, unnest(map_values(pt.proGamesByScoringPeriod)) AS games FROM ps_pro_teams
), ps_pro_games AS (SELECT season_id, unnest(games) AS g FROM ps_pro_weeks),
ps_team_games AS (
    SELECT season_id, g.scoringPeriodId AS scoring_period_id, pro_team_id, min(g.id) AS game_id
    FROM (SELECT season_id, g, g.homeProTeamId AS pro_team_id FROM ps_pro_games
          UNION ALL SELECT season_id, g, g.awayProTeamId FROM ps_pro_games)
    WHERE pro_team_id IS NOT NULL
    GROUP BY ALL
),
ips AS (
SELECT l.league_id, l.season_id, l.scoring_period_id, l.team_id, l.player_id, l.player_full_name,
       l.lineup_slot_id, sl.abbrev AS position_abbrev,
       CASE WHEN l.lineup_slot_id IN (20, 21) THEN 0 ELSE 1 END AS is_starter,
       sl.bench AS is_on_bench, l.lineup_slot_id = 21 AS is_on_ir,
       coalesce(l.reported_game, tg.game_id) AS game_id,
       (l.reported_game IS NULL AND tg.game_id IS NOT NULL) AS game_id_imputed,
       l.stat_id, l.points_actual, l.points_projected
FROM ps_lines l
LEFT JOIN lookup_slots sl ON sl.id = l.lineup_slot_id
LEFT JOIN ps_team_games tg ON tg.season_id = l.season_id
     AND tg.scoring_period_id = l.scoring_period_id AND tg.pro_team_id = l.pro_team_id
),
mu_cur AS (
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
),
tm_cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_team
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
), tm_b AS (
    SELECT CAST(regexp_extract(request_url, '/leagues/([0-9]+)', 1) AS BIGINT) AS league_id,
      json_transform(res, '{"seasonId":"INTEGER","scoringPeriodId":"INTEGER",
        "teams":[{"id":"INTEGER","name":"VARCHAR","abbrev":"VARCHAR","primaryOwner":"VARCHAR",
          "record":{"overall":{"wins":"INTEGER","losses":"INTEGER","ties":"INTEGER",
            "pointsFor":"DECIMAL(38,18)","pointsAgainst":"DECIMAL(38,18)"}},
          "transactionCounter":{"acquisitions":"INTEGER","drops":"INTEGER","trades":"INTEGER",
            "misc":"INTEGER","moveToIR":"INTEGER","paid":"DECIMAL(38,18)"}}]}') AS j
    FROM tm_cur
), tm_t AS (SELECT league_id, j.seasonId AS season_id, j.scoringPeriodId AS scoring_period_id,
                unnest(j.teams) AS tm_t FROM tm_b),
it AS (
SELECT league_id, season_id, scoring_period_id, tm_t.id AS team_id, tm_t.name AS team_name,
       coalesce(tm_t.abbrev, tm_t.name) AS team_abbrev, tm_t.primaryOwner AS primary_owner,
       tm_t.record.overall.wins AS wins, tm_t.record.overall.losses AS losses,
       tm_t.record.overall.ties AS ties,
       CAST(round(tm_t.record.overall.pointsFor, 2) AS DECIMAL(18,2)) AS points_for,
       CAST(round(tm_t.record.overall.pointsAgainst, 2) AS DECIMAL(18,2)) AS points_against,
       tm_t.transactionCounter.acquisitions AS acquisitions, tm_t.transactionCounter.drops AS drops,
       tm_t.transactionCounter.trades AS trades, tm_t.transactionCounter.moveToIR AS move_to_ir,
       tm_t.transactionCounter.misc AS misc,
       CAST(round(tm_t.transactionCounter.paid, 2) AS DECIMAL(18,2)) AS paid
FROM tm_t
),
mem_cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_team
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
), mem_b AS (
    SELECT CAST(regexp_extract(request_url, '/leagues/([0-9]+)', 1) AS BIGINT) AS league_id,
      json_transform(res, '{"seasonId":"INTEGER","scoringPeriodId":"INTEGER",
        "members":[{"id":"VARCHAR","displayName":"VARCHAR","firstName":"VARCHAR","lastName":"VARCHAR"}]}') AS j
    FROM mem_cur
), mem AS (
    SELECT league_id, j.seasonId AS season_id, j.scoringPeriodId AS scoring_period_id,
           m.id AS member_id, m.displayName AS display_name, m.firstName AS first_name,
           m.lastName AS last_name
    FROM (SELECT league_id, j, unnest(j.members) AS m FROM mem_b)
),
owners AS (
    SELECT league_id, season_id, scoring_period_id, team_id, min(primary_owner) AS owner_id
    FROM it GROUP BY ALL
),
fact AS (
    SELECT s.league_id, s.season_id, s.scoring_period_id, s.player_id, s.stat_id,
           md5(concat_ws('-', coalesce(CAST(s.league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS time_key,
           md5(concat_ws('-', coalesce(CAST(s.season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.game_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.stat_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS stat_key,
           md5(concat_ws('-', coalesce(CAST(s.game_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS game_key,
           md5(concat_ws('-', coalesce(CAST(s.league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.game_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.player_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS player_key,
           md5(concat_ws('-', coalesce(CAST(s.league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.team_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS team_key,
           md5(concat_ws('-', coalesce(CAST(s.league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.team_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS matchup_key,
           md5(concat_ws('-', coalesce(CAST(s.league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(s.scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(o.owner_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS member_key,
           s.points_actual, s.points_projected
    FROM ips s LEFT JOIN owners o USING (league_id, season_id, scoring_period_id, team_id)
),
pg_cur AS (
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
    SELECT season_id, game_id, v.w AS scoring_period_id,
           CAST(timezone('America/Chicago', to_timestamp(CAST(trunc(v.d / 1000) AS BIGINT))) AS TIMESTAMP)
             AS ts_game
    FROM gm
),
d_games AS (
    SELECT md5(concat_ws('-', coalesce(CAST(game_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS game_key, game_id, ts_game, strftime(ts_game, '%A') AS game_dow,
      CASE WHEN hour(ts_game) < 12 THEN 'morning' WHEN hour(ts_game) < 15 THEN 'early_afternoon'
           WHEN hour(ts_game) < 18 THEN 'late_afternoon' WHEN ts_game IS NOT NULL THEN 'evening' END AS game_tod
    FROM gt
), d_players AS (
    SELECT DISTINCT md5(concat_ws('-', coalesce(CAST(league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(game_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(player_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS player_key,
           team_id, player_full_name, position_abbrev, is_starter, is_on_bench, is_on_ir
    FROM ips
), d_stats AS (
    SELECT md5(concat_ws('-', coalesce(CAST(d.season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(d.scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(d.game_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(d.stat_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS stat_key,
           s.displayAbbrev AS stat_abbrev
    FROM (SELECT DISTINCT season_id, scoring_period_id, game_id, stat_id FROM ips) d
    LEFT JOIN lookup_stats s ON s.id = d.stat_id
), d_teams AS (
    SELECT md5(concat_ws('-', coalesce(CAST(league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(team_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS team_key, team_id, team_name FROM it
), d_matchups AS (
    SELECT md5(concat_ws('-', coalesce(CAST(league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(team_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS matchup_key, opponent_team_id,
           is_regular_season, is_playoffs, team_won, team_lost, team_tied, team_points, opponent_points,
           all_play_wins, all_play_losses, all_play_ties, power_rank
    FROM im
), d_members AS (
    SELECT DISTINCT md5(concat_ws('-', coalesce(CAST(league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(member_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS member_key, member_id,
           first_name || ' ' || last_name AS member_name
    FROM mem
), wide AS (
    SELECT f.league_id, f.season_id, f.scoring_period_id, f.stat_id, ds.stat_abbrev, f.points_actual,
           f.points_projected, g.game_id, g.ts_game, g.game_dow, g.game_tod, p.player_full_name,
           p.position_abbrev, p.is_starter, p.is_on_bench, p.is_on_ir,
           coalesce(p.team_id, t.team_id) AS team_id, t.team_name, mm.member_id, mm.member_name,
           m.opponent_team_id, m.is_regular_season, m.is_playoffs, m.team_won, m.team_lost, m.team_tied,
           m.team_points, m.opponent_points, m.all_play_wins, m.all_play_losses, m.all_play_ties,
           m.power_rank
    FROM fact f
    LEFT JOIN d_games g ON g.game_key = f.game_key
    LEFT JOIN d_players p ON p.player_key = f.player_key
    LEFT JOIN d_stats ds ON ds.stat_key = f.stat_key
    LEFT JOIN d_teams t ON t.team_key = f.team_key
    LEFT JOIN d_matchups m ON m.matchup_key = f.matchup_key
    LEFT JOIN d_members mm ON mm.member_key = f.member_key
)
SELECT DISTINCT 'stat_abbrev' AS column_name, 'value' AS kind, stat_abbrev AS text_value, CAST(NULL AS DOUBLE) AS num_value FROM wide WHERE stat_abbrev IS NOT NULL
UNION ALL
SELECT DISTINCT 'game_dow' AS column_name, 'value' AS kind, game_dow AS text_value, CAST(NULL AS DOUBLE) AS num_value FROM wide WHERE game_dow IS NOT NULL
UNION ALL
SELECT DISTINCT 'game_tod' AS column_name, 'value' AS kind, game_tod AS text_value, CAST(NULL AS DOUBLE) AS num_value FROM wide WHERE game_tod IS NOT NULL
UNION ALL
SELECT DISTINCT 'player_full_name' AS column_name, 'value' AS kind, player_full_name AS text_value, CAST(NULL AS DOUBLE) AS num_value FROM wide WHERE player_full_name IS NOT NULL
UNION ALL
SELECT DISTINCT 'position_abbrev' AS column_name, 'value' AS kind, position_abbrev AS text_value, CAST(NULL AS DOUBLE) AS num_value FROM wide WHERE position_abbrev IS NOT NULL
UNION ALL
SELECT DISTINCT 'team_name' AS column_name, 'value' AS kind, team_name AS text_value, CAST(NULL AS DOUBLE) AS num_value FROM wide WHERE team_name IS NOT NULL
UNION ALL
SELECT DISTINCT 'member_id' AS column_name, 'value' AS kind, member_id AS text_value, CAST(NULL AS DOUBLE) AS num_value FROM wide WHERE member_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'member_name' AS column_name, 'value' AS kind, member_name AS text_value, CAST(NULL AS DOUBLE) AS num_value FROM wide WHERE member_name IS NOT NULL
UNION ALL
SELECT 'points_actual', 'min', NULL, CAST(min(points_actual) AS DOUBLE) FROM wide HAVING min(points_actual) IS NOT NULL
UNION ALL
SELECT 'points_actual', 'mid', NULL, CAST((min(points_actual) + max(points_actual)) / 2 AS DOUBLE) FROM wide HAVING min(points_actual) IS NOT NULL
UNION ALL
SELECT 'points_actual', 'max', NULL, CAST(max(points_actual) AS DOUBLE) FROM wide HAVING max(points_actual) IS NOT NULL
UNION ALL
SELECT 'points_projected', 'min', NULL, CAST(min(points_projected) AS DOUBLE) FROM wide HAVING min(points_projected) IS NOT NULL
UNION ALL
SELECT 'points_projected', 'mid', NULL, CAST((min(points_projected) + max(points_projected)) / 2 AS DOUBLE) FROM wide HAVING min(points_projected) IS NOT NULL
UNION ALL
SELECT 'points_projected', 'max', NULL, CAST(max(points_projected) AS DOUBLE) FROM wide HAVING max(points_projected) IS NOT NULL
UNION ALL
SELECT 'team_points', 'min', NULL, CAST(min(team_points) AS DOUBLE) FROM wide HAVING min(team_points) IS NOT NULL
UNION ALL
SELECT 'team_points', 'mid', NULL, CAST((min(team_points) + max(team_points)) / 2 AS DOUBLE) FROM wide HAVING min(team_points) IS NOT NULL
UNION ALL
SELECT 'team_points', 'max', NULL, CAST(max(team_points) AS DOUBLE) FROM wide HAVING max(team_points) IS NOT NULL
UNION ALL
SELECT 'opponent_points', 'min', NULL, CAST(min(opponent_points) AS DOUBLE) FROM wide HAVING min(opponent_points) IS NOT NULL
UNION ALL
SELECT 'opponent_points', 'mid', NULL, CAST((min(opponent_points) + max(opponent_points)) / 2 AS DOUBLE) FROM wide HAVING min(opponent_points) IS NOT NULL
UNION ALL
SELECT 'opponent_points', 'max', NULL, CAST(max(opponent_points) AS DOUBLE) FROM wide HAVING max(opponent_points) IS NOT NULL
UNION ALL
SELECT 'league_id', 'min', NULL, CAST(min(league_id) AS DOUBLE) FROM wide HAVING min(league_id) IS NOT NULL
UNION ALL
SELECT 'league_id', 'max', NULL, CAST(max(league_id) AS DOUBLE) FROM wide HAVING max(league_id) IS NOT NULL
UNION ALL
SELECT 'season_id', 'min', NULL, CAST(min(season_id) AS DOUBLE) FROM wide HAVING min(season_id) IS NOT NULL
UNION ALL
SELECT 'season_id', 'max', NULL, CAST(max(season_id) AS DOUBLE) FROM wide HAVING max(season_id) IS NOT NULL
UNION ALL
SELECT 'scoring_period_id', 'min', NULL, CAST(min(scoring_period_id) AS DOUBLE) FROM wide HAVING min(scoring_period_id) IS NOT NULL
UNION ALL
SELECT 'scoring_period_id', 'max', NULL, CAST(max(scoring_period_id) AS DOUBLE) FROM wide HAVING max(scoring_period_id) IS NOT NULL
UNION ALL
SELECT 'stat_id', 'min', NULL, CAST(min(stat_id) AS DOUBLE) FROM wide HAVING min(stat_id) IS NOT NULL
UNION ALL
SELECT 'stat_id', 'max', NULL, CAST(max(stat_id) AS DOUBLE) FROM wide HAVING max(stat_id) IS NOT NULL
UNION ALL
SELECT 'game_id', 'min', NULL, CAST(min(game_id) AS DOUBLE) FROM wide HAVING min(game_id) IS NOT NULL
UNION ALL
SELECT 'game_id', 'max', NULL, CAST(max(game_id) AS DOUBLE) FROM wide HAVING max(game_id) IS NOT NULL
UNION ALL
SELECT 'is_starter', 'min', NULL, CAST(min(is_starter) AS DOUBLE) FROM wide HAVING min(is_starter) IS NOT NULL
UNION ALL
SELECT 'is_starter', 'max', NULL, CAST(max(is_starter) AS DOUBLE) FROM wide HAVING max(is_starter) IS NOT NULL
UNION ALL
SELECT 'team_id', 'min', NULL, CAST(min(team_id) AS DOUBLE) FROM wide HAVING min(team_id) IS NOT NULL
UNION ALL
SELECT 'team_id', 'max', NULL, CAST(max(team_id) AS DOUBLE) FROM wide HAVING max(team_id) IS NOT NULL
UNION ALL
SELECT 'opponent_team_id', 'min', NULL, CAST(min(opponent_team_id) AS DOUBLE) FROM wide HAVING min(opponent_team_id) IS NOT NULL
UNION ALL
SELECT 'opponent_team_id', 'max', NULL, CAST(max(opponent_team_id) AS DOUBLE) FROM wide HAVING max(opponent_team_id) IS NOT NULL
UNION ALL
SELECT 'is_regular_season', 'min', NULL, CAST(min(is_regular_season) AS DOUBLE) FROM wide HAVING min(is_regular_season) IS NOT NULL
UNION ALL
SELECT 'is_regular_season', 'max', NULL, CAST(max(is_regular_season) AS DOUBLE) FROM wide HAVING max(is_regular_season) IS NOT NULL
UNION ALL
SELECT 'is_playoffs', 'min', NULL, CAST(min(is_playoffs) AS DOUBLE) FROM wide HAVING min(is_playoffs) IS NOT NULL
UNION ALL
SELECT 'is_playoffs', 'max', NULL, CAST(max(is_playoffs) AS DOUBLE) FROM wide HAVING max(is_playoffs) IS NOT NULL
UNION ALL
SELECT 'team_won', 'min', NULL, CAST(min(team_won) AS DOUBLE) FROM wide HAVING min(team_won) IS NOT NULL
UNION ALL
SELECT 'team_won', 'max', NULL, CAST(max(team_won) AS DOUBLE) FROM wide HAVING max(team_won) IS NOT NULL
UNION ALL
SELECT 'team_lost', 'min', NULL, CAST(min(team_lost) AS DOUBLE) FROM wide HAVING min(team_lost) IS NOT NULL
UNION ALL
SELECT 'team_lost', 'max', NULL, CAST(max(team_lost) AS DOUBLE) FROM wide HAVING max(team_lost) IS NOT NULL
UNION ALL
SELECT 'team_tied', 'min', NULL, CAST(min(team_tied) AS DOUBLE) FROM wide HAVING min(team_tied) IS NOT NULL
UNION ALL
SELECT 'team_tied', 'max', NULL, CAST(max(team_tied) AS DOUBLE) FROM wide HAVING max(team_tied) IS NOT NULL
UNION ALL
SELECT 'all_play_wins', 'min', NULL, CAST(min(all_play_wins) AS DOUBLE) FROM wide HAVING min(all_play_wins) IS NOT NULL
UNION ALL
SELECT 'all_play_wins', 'max', NULL, CAST(max(all_play_wins) AS DOUBLE) FROM wide HAVING max(all_play_wins) IS NOT NULL
UNION ALL
SELECT 'all_play_losses', 'min', NULL, CAST(min(all_play_losses) AS DOUBLE) FROM wide HAVING min(all_play_losses) IS NOT NULL
UNION ALL
SELECT 'all_play_losses', 'max', NULL, CAST(max(all_play_losses) AS DOUBLE) FROM wide HAVING max(all_play_losses) IS NOT NULL
UNION ALL
SELECT 'all_play_ties', 'min', NULL, CAST(min(all_play_ties) AS DOUBLE) FROM wide HAVING min(all_play_ties) IS NOT NULL
UNION ALL
SELECT 'all_play_ties', 'max', NULL, CAST(max(all_play_ties) AS DOUBLE) FROM wide HAVING max(all_play_ties) IS NOT NULL
UNION ALL
SELECT 'power_rank', 'min', NULL, CAST(min(power_rank) AS DOUBLE) FROM wide HAVING min(power_rank) IS NOT NULL
UNION ALL
SELECT 'power_rank', 'max', NULL, CAST(max(power_rank) AS DOUBLE) FROM wide HAVING max(power_rank) IS NOT NULL
