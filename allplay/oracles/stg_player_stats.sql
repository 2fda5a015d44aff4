-- One row per stat block of each rostered player, with the slot looked up.
WITH sp_cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_roster
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
),
sp_b AS (
    SELECT CAST(regexp_extract(request_url, '/leagues/([0-9]+)', 1) AS BIGINT) AS league_id,
      json_transform(res, '{"seasonId":"INTEGER","scoringPeriodId":"INTEGER",
        "teams":[{"id":"INTEGER","roster":{"entries":[{"lineupSlotId":"INTEGER",
          "playerPoolEntry":{"player":{"id":"BIGINT","fullName":"VARCHAR",
            "stats":[{"seasonId":"INTEGER","scoringPeriodId":"INTEGER","externalId":"VARCHAR",
              "statSourceId":"INTEGER","statSplitTypeId":"INTEGER","appliedTotal":"DECIMAL(38,18)",
              "appliedStats":"MAP(VARCHAR, DECIMAL(38,18))"}]}}}]}}]}') AS j
    FROM sp_cur
), t AS (SELECT league_id, j.seasonId AS s, j.scoringPeriodId AS w, unnest(j.teams) AS t FROM sp_b),
e AS (SELECT league_id, s, w, t.id AS team_id, unnest(t.roster.entries) AS e FROM t),
bl AS (SELECT league_id, s, w, team_id, e.lineupSlotId AS slot, e.playerPoolEntry.player.id AS player_id,
              e.playerPoolEntry.player.fullName AS name, unnest(e.playerPoolEntry.player.stats) AS st FROM e)
SELECT bl.league_id, s AS season_id, w AS scoring_period_id, team_id, slot AS lineup_slot_id,
       sl.abbrev AS slot_abbrev, sl.name AS slot_name, sl.bench AS is_bench, player_id, bl.name AS player_full_name,
       st.seasonId AS stat_season_id, st.scoringPeriodId AS stat_scoring_period_id, st.externalId AS external_id,
       st.statSourceId AS stat_source_id, st.statSplitTypeId AS stat_split_type_id,
       st.appliedTotal AS applied_total, st.appliedStats AS applied_stats
FROM bl LEFT JOIN lookup_slots sl ON sl.id = bl.slot
