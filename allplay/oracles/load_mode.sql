-- Initial or incremental load per league, with the league logs that lack a valid row.
WITH logs AS (
    SELECT 'roster' AS endpoint, * FROM raw_roster
    UNION ALL SELECT 'team', * FROM raw_team
    UNION ALL SELECT 'matchup_score', * FROM raw_matchup_score
    UNION ALL SELECT 'settings', * FROM raw_settings
), d AS (
    SELECT endpoint,
        CAST(NULLIF(regexp_extract(request_url, '/leagues/([0-9]+)', 1), '') AS BIGINT) AS league_id,
        (status_code BETWEEN 200 AND 299 AND res IS NOT NULL
         AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END) AS ok
    FROM logs
), leagues AS (SELECT DISTINCT league_id FROM d WHERE league_id IS NOT NULL),
eps AS (SELECT unnest(['matchup_score', 'roster', 'settings', 'team']) AS endpoint),
missing AS (
    SELECT l.league_id, e.endpoint FROM leagues l CROSS JOIN eps e
    WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.league_id = l.league_id
                      AND d.endpoint = e.endpoint AND d.ok)
)
SELECT l.league_id,
       CASE WHEN count(m.endpoint) = 0 THEN 'incremental' ELSE 'initial' END AS load_mode,
       coalesce(list_sort(list(m.endpoint) FILTER (WHERE m.endpoint IS NOT NULL)),
                []::VARCHAR[]) AS missing_endpoints
FROM leagues l LEFT JOIN missing m USING (league_id)
GROUP BY l.league_id
