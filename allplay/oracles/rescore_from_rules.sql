-- Actual stat lines recomputed from raw values and league rules.
WITH st_cur AS (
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
rr_cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_roster
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
),
rr_b AS (
    SELECT CAST(regexp_extract(request_url, '/leagues/([0-9]+)', 1) AS BIGINT) AS league_id,
      json_transform(res, '{"seasonId":"INTEGER","scoringPeriodId":"INTEGER",
        "teams":[{"roster":{"entries":[{"playerPoolEntry":{"player":{"id":"BIGINT",
          "stats":[{"seasonId":"INTEGER","scoringPeriodId":"INTEGER","statSourceId":"INTEGER",
            "statSplitTypeId":"INTEGER","appliedStats":"MAP(VARCHAR, DECIMAL(38,18))",
            "stats":"MAP(VARCHAR, DECIMAL(38,18))"}]}}}]}}]}') AS j
    FROM rr_cur
), t AS (SELECT league_id, j.seasonId AS s, j.scoringPeriodId AS w, unnest(j.teams) AS t FROM rr_b),
e AS (SELECT league_id, s, w, unnest(t.roster.entries) AS e FROM t),
bl AS (SELECT league_id, s, w, e.playerPoolEntry.player.id AS player_id,
              list_filter(e.playerPoolEntry.player.stats, lambda b: b.statSourceId = 0 AND b.statSplitTypeId = 1
                          AND b.seasonId = s AND b.scoringPeriodId = w)[1] AS b FROM e),
keys AS (
    SELECT league_id, s, w, player_id, b,
           unnest(list_distinct(list_concat(coalesce(map_keys(b.stats), []), coalesce(map_keys(b.appliedStats), [])))) AS k
    FROM bl WHERE b IS NOT NULL
), rules AS (
    SELECT league_id, season_id, scoring_period_id, stat_id, arg_min(points, pos) AS rule
    FROM (SELECT league_id, j.seasonId AS season_id, j.scoringPeriodId AS scoring_period_id,
                 unnest(j.settings.scoringSettings.scoringItems) AS it,
                 generate_subscripts(j.settings.scoringSettings.scoringItems, 1) AS pos FROM st)
    CROSS JOIN LATERAL (SELECT it.statId AS stat_id, it.points AS points)
    GROUP BY ALL
), x AS (
    SELECT k.league_id, k.s AS season_id, k.w AS scoring_period_id, k.player_id,
           CAST(k.k AS INTEGER) AS stat_id, k.b.stats[k.k] AS raw, k.b.appliedStats[k.k] AS applied, r.rule
    FROM keys k LEFT JOIN rules r ON r.league_id = k.league_id AND r.season_id = k.s
      AND r.scoring_period_id = k.w AND r.stat_id = CAST(k.k AS INTEGER)
)
SELECT league_id, season_id, scoring_period_id, player_id, stat_id, CAST(raw AS DOUBLE) AS raw_value,
       CAST(rule AS DOUBLE) AS rule_points, CAST(round(raw * rule, 2) AS DECIMAL(18,2)) AS rescored_points,
       CAST(round(applied, 2) AS DECIMAL(18,2)) AS applied_points,
       CAST(round(applied, 2) - round(raw * rule, 2) AS DECIMAL(18,2)) AS diff
FROM x WHERE applied IS NOT NULL OR (raw IS NOT NULL AND rule IS NOT NULL)
