-- Stat blocks whose appliedTotal disagrees with the sum of their stats.
WITH ac_cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_roster
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
),
ac_b AS (
    SELECT CAST(regexp_extract(request_url, '/leagues/([0-9]+)', 1) AS BIGINT) AS league_id,
      json_transform(res, '{"seasonId":"INTEGER","scoringPeriodId":"INTEGER",
        "teams":[{"id":"INTEGER","roster":{"entries":[{"playerPoolEntry":{"player":{"id":"BIGINT",
          "stats":[{"seasonId":"INTEGER","scoringPeriodId":"INTEGER","statSourceId":"INTEGER",
            "statSplitTypeId":"INTEGER","appliedTotal":"DECIMAL(38,18)",
            "appliedStats":"MAP(VARCHAR, DECIMAL(38,18))"}]}}}]}}]}') AS j
    FROM ac_cur
), t AS (SELECT league_id, j.seasonId AS s, j.scoringPeriodId AS w, unnest(j.teams) AS t FROM ac_b),
e AS (SELECT league_id, s, w, t.id AS team_id, unnest(t.roster.entries) AS e FROM t),
bl AS (SELECT league_id, s, w, team_id, e.playerPoolEntry.player.id AS player_id,
              unnest(e.playerPoolEntry.player.stats) AS st FROM e),
calc AS (
    SELECT league_id, s AS season_id, w AS scoring_period_id, team_id, player_id,
           st.statSourceId AS stat_source_id, st.statSplitTypeId AS stat_split_type_id,
           st.seasonId AS block_season_id, st.scoringPeriodId AS block_scoring_period_id,
           CAST(round(st.appliedTotal, 2) AS DECIMAL(18,2)) AS applied_total,
           CAST(CASE WHEN st.appliedStats IS NULL THEN NULL
                ELSE coalesce(list_sum(list_transform(map_values(st.appliedStats), lambda x: round(x, 2))), 0) END
                AS DECIMAL(18,2)) AS stat_sum
    FROM bl
)
SELECT *, CAST(applied_total - stat_sum AS DECIMAL(18,2)) AS diff FROM calc
WHERE applied_total IS NULL OR stat_sum IS NULL OR abs(applied_total - stat_sum) > 0.01
