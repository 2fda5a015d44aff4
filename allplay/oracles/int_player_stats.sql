-- Actual against projected points per (league, week, player, stat), with lineup flags
-- and the pro game (backfilled from the player's pro team schedule when missing).
WITH cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_roster
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
), b AS (
    SELECT CAST(regexp_extract(request_url, '/leagues/([0-9]+)', 1) AS BIGINT) AS league_id,
      json_transform(res, '{"seasonId":"INTEGER","scoringPeriodId":"INTEGER",
        "teams":[{"id":"INTEGER","roster":{"entries":[{"lineupSlotId":"INTEGER",
          "playerPoolEntry":{"player":{"id":"BIGINT","fullName":"VARCHAR","proTeamId":"INTEGER",
            "stats":[{"seasonId":"INTEGER","scoringPeriodId":"INTEGER","externalId":"VARCHAR",
              "statSourceId":"INTEGER","statSplitTypeId":"INTEGER",
              "appliedStats":"MAP(VARCHAR, DECIMAL(38,18))"}]}}}]}}]}') AS j
    FROM cur
), teams AS (
    SELECT league_id, j.seasonId AS s, j.scoringPeriodId AS w, unnest(j.teams) AS t FROM b
), entries AS (
    SELECT league_id, s, w, t.id AS team_id, unnest(t.roster.entries) AS e FROM teams
), blocks AS (
    SELECT league_id, s, w, team_id, e.lineupSlotId AS slot, e.playerPoolEntry.player.id AS player_id,
           e.playerPoolEntry.player.fullName AS name, e.playerPoolEntry.player.proTeamId AS pro,
           unnest(e.playerPoolEntry.player.stats) AS st
    FROM entries
), own AS (
    SELECT * FROM blocks WHERE st.statSplitTypeId = 1 AND st.seasonId = s AND st.scoringPeriodId = w
), actual AS (
    SELECT league_id, s, w, team_id, slot, player_id, name, pro,
           CAST(st.externalId AS BIGINT) AS game_id, unnest(map_entries(st.appliedStats)) AS kv
    FROM own WHERE st.statSourceId = 0
), projected AS (
    SELECT league_id, s, w, team_id, slot, player_id, name, pro,
           unnest(map_entries(st.appliedStats)) AS kv
    FROM own WHERE st.statSourceId = 1 AND st.externalId = CAST(s AS VARCHAR) || CAST(w AS VARCHAR)
), a AS (
    SELECT *, CAST(kv.key AS INTEGER) AS stat_id,
           CAST(round(kv.value, 2) AS DECIMAL(18,2)) AS points FROM actual
), p AS (
    SELECT *, CAST(kv.key AS INTEGER) AS stat_id,
           CAST(round(kv.value, 2) AS DECIMAL(18,2)) AS points FROM projected
), lines AS (
    SELECT coalesce(a.league_id, p.league_id) AS league_id, coalesce(a.s, p.s) AS season_id,
           coalesce(a.w, p.w) AS scoring_period_id, coalesce(a.team_id, p.team_id) AS team_id,
           coalesce(a.player_id, p.player_id) AS player_id,
           coalesce(a.name, p.name) AS player_full_name, coalesce(a.slot, p.slot) AS lineup_slot_id,
           coalesce(a.pro, p.pro) AS pro_team_id, a.game_id AS reported_game,
           coalesce(a.stat_id, p.stat_id) AS stat_id,
           a.points AS points_actual, p.points AS points_projected
    FROM a FULL OUTER JOIN p
      ON a.league_id = p.league_id AND a.s = p.s AND a.w = p.w AND a.player_id = p.player_id
     AND a.stat_id = p.stat_id
), pro_cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_pro_schedules
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
), pro_teams AS (
    SELECT CAST(regexp_extract(request_url, '/seasons/([0-9]+)', 1) AS INTEGER) AS season_id,
           unnest(json_transform(res, '{"settings":{"proTeams":[{"id":"INTEGER",
             "proGamesByScoringPeriod":"MAP(VARCHAR, STRUCT(id BIGINT, scoringPeriodId INTEGER, homeProTeamId INTEGER, awayProTeamId INTEGER)[])"}]}}').settings.proTeams) AS pt
    FROM pro_cur
), pro_weeks AS (
    SELECT season_id, unnest(map_values(pt.proGamesByScoringPeriod)) AS games FROM pro_teams
), pro_games AS (SELECT season_id, unnest(games) AS g FROM pro_weeks),
team_games AS (
    SELECT season_id, g.scoringPeriodId AS scoring_period_id, pro_team_id, min(g.id) AS game_id
    FROM (SELECT season_id, g, g.homeProTeamId AS pro_team_id FROM pro_games
          UNION ALL SELECT season_id, g, g.awayProTeamId FROM pro_games)
    WHERE pro_team_id IS NOT NULL
    GROUP BY ALL
)
SELECT l.league_id, l.season_id, l.scoring_period_id, l.team_id, l.player_id, l.player_full_name,
       l.lineup_slot_id, sl.abbrev AS position_abbrev,
       CASE WHEN l.lineup_slot_id IN (20, 21) THEN 0 ELSE 1 END AS is_starter,
       sl.bench AS is_on_bench, l.lineup_slot_id = 21 AS is_on_ir,
       coalesce(l.reported_game, tg.game_id) AS game_id,
       (l.reported_game IS NULL AND tg.game_id IS NOT NULL) AS game_id_imputed,
       l.stat_id, l.points_actual, l.points_projected
FROM lines l
LEFT JOIN lookup_slots sl ON sl.id = l.lineup_slot_id
LEFT JOIN team_games tg ON tg.season_id = l.season_id
     AND tg.scoring_period_id = l.scoring_period_id AND tg.pro_team_id = l.pro_team_id
