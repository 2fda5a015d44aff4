-- Keyed team-weeks with owner, record, points and counters.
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
)
SELECT md5(concat_ws('-', coalesce(CAST(league_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(season_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(scoring_period_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(team_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS team_key, league_id, season_id,
       scoring_period_id, team_id, team_name, team_abbrev, primary_owner, wins, losses, ties, points_for,
       points_against, acquisitions, drops, trades, move_to_ir, paid
FROM it
