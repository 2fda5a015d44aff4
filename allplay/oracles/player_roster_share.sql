-- Share of leagues that roster and start each player per week.
WITH re_cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_roster
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
),
re_b AS (
    SELECT CAST(regexp_extract(request_url, '/leagues/([0-9]+)', 1) AS BIGINT) AS league_id,
      json_transform(res, '{"seasonId":"INTEGER","scoringPeriodId":"INTEGER",
        "teams":[{"id":"INTEGER","roster":{"entries":[{"lineupSlotId":"INTEGER",
          "acquisitionType":"VARCHAR","acquisitionDate":"BIGINT","injuryStatus":"VARCHAR",
          "playerPoolEntry":{"player":{"id":"BIGINT","fullName":"VARCHAR","defaultPositionId":"INTEGER",
            "proTeamId":"INTEGER","eligibleSlots":["INTEGER"],"injured":"BOOLEAN"}}}]}}]}') AS j
    FROM re_cur
), re_t AS (SELECT league_id, j.seasonId AS season_id, j.scoringPeriodId AS scoring_period_id,
                   unnest(j.teams) AS t FROM re_b),
entries AS (
    SELECT league_id, season_id, scoring_period_id, t.id AS team_id, unnest(t.roster.entries) AS e
    FROM re_t
), re AS (
    SELECT league_id, season_id, scoring_period_id, team_id,
           e.playerPoolEntry.player.id AS player_id, e.playerPoolEntry.player.fullName AS full_name,
           e.lineupSlotId AS lineup_slot_id, e.acquisitionType AS acquisition_type,
           make_timestamp(e.acquisitionDate * 1000) AS acquisition_ts, e.injuryStatus AS injury_status,
           e.playerPoolEntry.player.defaultPositionId AS default_position_id,
           e.playerPoolEntry.player.proTeamId AS pro_team_id,
           e.playerPoolEntry.player.injured AS injured,
           e.playerPoolEntry.player.eligibleSlots AS eligible_slots
    FROM entries
),
lg AS (
    SELECT season_id, scoring_period_id, count(DISTINCT league_id) AS leagues FROM re GROUP BY ALL
), pl AS (
    SELECT season_id, scoring_period_id, player_id, league_id,
           max(CASE WHEN lineup_slot_id IN (20, 21) THEN 0 ELSE 1 END) AS started
    FROM re WHERE player_id IS NOT NULL GROUP BY ALL
)
SELECT p.season_id, p.scoring_period_id, p.player_id, lg.leagues, count(*) AS rostered_leagues,
       count(*) FILTER (WHERE started = 1) AS started_leagues, count(*) / lg.leagues AS rostered_share,
       count(*) FILTER (WHERE started = 1) / lg.leagues AS started_share
FROM pl p JOIN lg USING (season_id, scoring_period_id)
GROUP BY p.season_id, p.scoring_period_id, p.player_id, lg.leagues
