-- One row per league: name, size, seasons, reception points, first and last call.
WITH vlog AS (
    SELECT 'roster' AS endpoint, * FROM raw_roster
    UNION ALL SELECT 'team', * FROM raw_team
    UNION ALL SELECT 'matchup_score', * FROM raw_matchup_score
    UNION ALL SELECT 'settings', * FROM raw_settings
    UNION ALL SELECT 'pro_schedules', * FROM raw_pro_schedules
), vall AS (
    SELECT *, CAST(NULLIF(regexp_extract(request_url, '/leagues/([0-9]+)', 1), '') AS BIGINT) AS league_id,
           CAST(NULLIF(regexp_extract(request_url, '/seasons/([0-9]+)', 1), '') AS INTEGER) AS season_id,
           (status_code BETWEEN 200 AND 299 AND res IS NOT NULL
            AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END) AS ok
    FROM vlog
),
lg AS (
    SELECT league_id, list_sort(list_distinct(list(season_id) FILTER (WHERE ok))) AS seasons,
           min(ts_load) AS first_call, max(ts_load) AS last_call
    FROM vall WHERE endpoint <> 'pro_schedules' AND league_id IS NOT NULL GROUP BY league_id
), ls AS (
    SELECT league_id, json_transform(res, '{"settings":{"name":"VARCHAR","size":"INTEGER",
             "scoringSettings":{"scoringItems":[{"statId":"INTEGER","points":"DOUBLE"}]}}}') AS j
    FROM vall WHERE endpoint = 'settings' AND ok
    QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY ts_load DESC, request_id DESC) = 1
), rec AS (
    SELECT league_id, arg_min(it.points, pos) AS rp
    FROM (SELECT league_id, unnest(j.settings.scoringSettings.scoringItems) AS it,
                 generate_subscripts(j.settings.scoringSettings.scoringItems, 1) AS pos FROM ls)
    WHERE it.statId IN (SELECT id FROM lookup_stats WHERE abbrev = 'REC')
    GROUP BY league_id
)
SELECT lg.league_id, ls.j.settings.name AS name, ls.j.settings.size AS size,
       coalesce(lg.seasons, []::INTEGER[]) AS seasons, coalesce(rec.rp, 0.0) AS reception_points,
       lg.first_call, lg.last_call
FROM lg LEFT JOIN ls USING (league_id) LEFT JOIN rec USING (league_id)
