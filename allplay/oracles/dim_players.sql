-- Keyed player-games with slot and lineup flags.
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
)
SELECT DISTINCT md5(concat_ws('-', coalesce(CAST(league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(game_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(player_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS player_key,
       league_id, season_id, scoring_period_id, game_id, player_id, team_id, player_full_name,
       lineup_slot_id, position_abbrev, is_starter, is_on_bench, is_on_ir
FROM ips
