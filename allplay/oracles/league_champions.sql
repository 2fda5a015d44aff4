-- Champion and runner-up of each finished league season.
WITH tm_cur AS (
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
owners AS (
    SELECT league_id, season_id, scoring_period_id, team_id, min(primary_owner) AS owner_id
    FROM it GROUP BY ALL
),
st_cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_settings
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
),
st AS (
    SELECT CAST(regexp_extract(request_url, '/leagues/([0-9]+)', 1) AS BIGINT) AS league_id,
           request_id, ts_load,
      json_transform(res, '{"seasonId":"INTEGER","scoringPeriodId":"INTEGER",
        "status":{"firstScoringPeriod":"INTEGER","finalScoringPeriod":"INTEGER"},
        "settings":{"name":"VARCHAR","size":"INTEGER",
          "rosterSettings":{"lineupSlotCounts":"MAP(VARCHAR, INTEGER)"},
          "scoringSettings":{"scoringItems":[{"statId":"INTEGER","points":"DECIMAL(38,18)"}]}}}') AS j
    FROM st_cur
),
lc_cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_matchup_score
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
),
lc_b AS (
    SELECT CAST(regexp_extract(request_url, '/leagues/([0-9]+)', 1) AS BIGINT) AS league_id,
           json_transform(res, '{"seasonId":"INTEGER","scoringPeriodId":"INTEGER",
             "schedule":[{"id":"INTEGER","matchupPeriodId":"INTEGER","winner":"VARCHAR",
               "playoffTierType":"VARCHAR",
               "home":{"teamId":"INTEGER","totalPoints":"DECIMAL(38,18)"},
               "away":{"teamId":"INTEGER","totalPoints":"DECIMAL(38,18)"}}]}') AS j
    FROM lc_cur
), it2 AS (SELECT league_id, j.seasonId AS season_id, j.scoringPeriodId AS wk, unnest(j.schedule) AS m FROM lc_b),
fin AS (SELECT league_id, j.seasonId AS season_id, max(j.status.finalScoringPeriod) AS fw FROM st GROUP BY ALL),
games AS (
    SELECT i.league_id, i.season_id, i.wk AS scoring_period_id,
           CASE WHEN upper(m.winner) = 'HOME' THEN m.home.teamId ELSE m.away.teamId END AS champion_team_id,
           CASE WHEN upper(m.winner) = 'HOME' THEN m.away.teamId ELSE m.home.teamId END AS runner_up_team_id,
           CAST(round(CASE WHEN upper(m.winner) = 'HOME' THEN m.home.totalPoints ELSE m.away.totalPoints END, 2) AS DECIMAL(18,2)) AS champion_points,
           CAST(round(CASE WHEN upper(m.winner) = 'HOME' THEN m.away.totalPoints ELSE m.home.totalPoints END, 2) AS DECIMAL(18,2)) AS runner_up_points
    FROM it2 i JOIN fin f ON f.league_id = i.league_id AND f.season_id = i.season_id AND i.wk = f.fw
    WHERE m.matchupPeriodId = i.wk AND upper(m.playoffTierType) = 'WINNERS_BRACKET' AND m.away IS NOT NULL
      AND upper(m.winner) IN ('HOME', 'AWAY')
), one AS (
    SELECT * FROM games QUALIFY count(*) OVER (PARTITION BY league_id, season_id) = 1
)
SELECT g.league_id, g.season_id, g.champion_team_id, g.runner_up_team_id, g.champion_points,
       g.runner_up_points, o.owner_id AS champion_member_id
FROM one g LEFT JOIN owners o ON o.league_id = g.league_id AND o.season_id = g.season_id
  AND o.scoring_period_id = g.scoring_period_id AND o.team_id = g.champion_team_id
