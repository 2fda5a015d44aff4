-- Keyed member-weeks with names.
WITH mem_cur AS (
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
)
SELECT DISTINCT md5(concat_ws('-', coalesce(CAST(league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(member_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS member_key, league_id,
       season_id, scoring_period_id, member_id, display_name, first_name, last_name,
       first_name || ' ' || last_name AS member_name
FROM mem
