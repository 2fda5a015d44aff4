-- All-time actual and all-play records per current owner.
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
latest AS (
    SELECT league_id, max({'s': season_id, 'w': scoring_period_id}) AS lw
    FROM ips WHERE points_actual IS NOT NULL GROUP BY league_id
),
cur_teams AS (
    SELECT t.* FROM it t JOIN latest l ON l.league_id = t.league_id
      AND t.season_id = l.lw.s AND t.scoring_period_id = l.lw.w
    WHERE t.primary_owner IS NOT NULL
      AND EXISTS (SELECT 1 FROM ips x WHERE x.league_id = t.league_id AND x.season_id = t.season_id
                  AND x.scoring_period_id = t.scoring_period_id AND x.team_id = t.team_id)
), cur_members AS (
    SELECT league_id, season_id, scoring_period_id, member_id,
           min(first_name || ' ' || last_name) AS member_name
    FROM mem GROUP BY ALL
), cur_owners AS (
    SELECT t.league_id, t.primary_owner AS member_id, m.member_name,
           min({'team_id': t.team_id, 'team_name': t.team_name}) AS tt
    FROM cur_teams t LEFT JOIN cur_members m ON m.league_id = t.league_id
      AND m.season_id = t.season_id AND m.scoring_period_id = t.scoring_period_id
      AND m.member_id = t.primary_owner
    GROUP BY ALL
),
starter_weeks AS (
    SELECT league_id, season_id, scoring_period_id, team_id, sum(points_actual) AS starter_points
    FROM ips WHERE is_starter = 1 GROUP BY ALL
), ow AS (
    SELECT o.league_id, o.owner_id AS member_id, o.season_id, o.scoring_period_id,
           min({'team_id': o.team_id,
                'starter_points': CAST(sw.starter_points AS DECIMAL(18,2)),
                'team_points': m.team_points, 'opponent_points': m.opponent_points,
                'team_won': m.team_won, 'team_lost': m.team_lost, 'team_tied': m.team_tied,
                'all_play_wins': m.all_play_wins, 'all_play_losses': m.all_play_losses,
                'all_play_ties': m.all_play_ties}) AS v
    FROM owners o
    JOIN starter_weeks sw USING (league_id, season_id, scoring_period_id, team_id)
    JOIN latest l ON l.league_id = o.league_id
    JOIN im m ON m.league_id = o.league_id AND m.season_id = o.season_id
      AND m.scoring_period_id = o.scoring_period_id AND m.team_id = o.team_id
    WHERE o.owner_id IS NOT NULL
      AND {'s': o.season_id, 'w': o.scoring_period_id} <= l.lw
      AND upper(m.playoff_tier_type) = 'NONE'
      AND EXISTS (SELECT 1 FROM cur_owners c WHERE c.league_id = o.league_id
                  AND c.member_id = o.owner_id)
    GROUP BY ALL
),
rec AS (
    SELECT league_id, member_id,
           sum(coalesce(v.team_won, 0)) AS wins, sum(coalesce(v.team_lost, 0)) AS losses,
           sum(coalesce(v.team_tied, 0)) AS ties,
           sum(coalesce(v.all_play_wins, 0)) AS apw, sum(coalesce(v.all_play_losses, 0)) AS apl,
           sum(coalesce(v.all_play_ties, 0)) AS apt,
           CAST(round(sum(coalesce(v.team_points, 0)), 0) AS DECIMAL(20,0)) AS points_for,
           CAST(round(sum(coalesce(v.opponent_points, 0)), 0) AS DECIMAL(20,0)) AS points_against
    FROM ow GROUP BY ALL
), recs AS (
    SELECT r.*, c.member_name, c.tt.team_name AS team_name,
           CASE WHEN wins + losses + ties > 0 THEN (wins + 0.5 * ties) / (wins + losses + ties) END AS win_pct,
           CASE WHEN apw + apl + apt > 0 THEN (apw + 0.5 * apt) / (apw + apl + apt) END AS all_play_pct
    FROM rec r LEFT JOIN cur_owners c USING (league_id, member_id)
)
SELECT league_id, member_id, member_name, team_name, points_for, points_against,
       wins, losses, ties, wins || '-' || losses || '-' || ties AS record, win_pct,
       apw AS all_play_wins, apl AS all_play_losses, apt AS all_play_ties,
       apw || '-' || apl || '-' || apt AS all_play_record, all_play_pct
FROM recs
