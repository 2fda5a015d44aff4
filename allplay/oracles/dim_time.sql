-- Keyed league weeks of the season spine.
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
spine AS (
    SELECT DISTINCT league_id, season_id, unnest(range(f, l + 1)) AS scoring_period_id
    FROM (SELECT DISTINCT league_id, j.seasonId AS season_id, j.status.firstScoringPeriod AS f,
                 j.status.finalScoringPeriod AS l FROM st)
    WHERE f IS NOT NULL AND l IS NOT NULL AND f <= l
)
SELECT md5(concat_ws('-', CAST(league_id AS VARCHAR), CAST(season_id AS VARCHAR),
                     CAST(scoring_period_id AS VARCHAR))) AS time_key,
       league_id, season_id, scoring_period_id
FROM spine
