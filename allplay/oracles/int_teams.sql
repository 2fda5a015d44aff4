-- Typed fantasy teams per league week from current team responses.
WITH cur AS (
    SELECT * FROM (SELECT DISTINCT * FROM raw_team
                   WHERE status_code BETWEEN 200 AND 299 AND res IS NOT NULL
                     AND CASE WHEN json_valid(res) THEN json_type(res::JSON) = 'OBJECT' ELSE false END)
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY ts_load DESC, request_id DESC) = 1
), b AS (
    SELECT CAST(regexp_extract(request_url, '/leagues/([0-9]+)', 1) AS BIGINT) AS league_id,
      json_transform(res, '{"seasonId":"INTEGER","scoringPeriodId":"INTEGER",
        "teams":[{"id":"INTEGER","name":"VARCHAR","abbrev":"VARCHAR","primaryOwner":"VARCHAR",
          "record":{"overall":{"wins":"INTEGER","losses":"INTEGER","ties":"INTEGER",
            "pointsFor":"DECIMAL(38,18)","pointsAgainst":"DECIMAL(38,18)"}},
          "transactionCounter":{"acquisitions":"INTEGER","drops":"INTEGER","trades":"INTEGER",
            "misc":"INTEGER","moveToIR":"INTEGER","paid":"DECIMAL(38,18)"}}]}') AS j
    FROM cur
), t AS (SELECT league_id, j.seasonId AS season_id, j.scoringPeriodId AS scoring_period_id,
                unnest(j.teams) AS t FROM b)
SELECT league_id, season_id, scoring_period_id, t.id AS team_id, t.name AS team_name,
       coalesce(t.abbrev, t.name) AS team_abbrev, t.primaryOwner AS primary_owner,
       t.record.overall.wins AS wins, t.record.overall.losses AS losses,
       t.record.overall.ties AS ties,
       CAST(round(t.record.overall.pointsFor, 2) AS DECIMAL(18,2)) AS points_for,
       CAST(round(t.record.overall.pointsAgainst, 2) AS DECIMAL(18,2)) AS points_against,
       t.transactionCounter.acquisitions AS acquisitions, t.transactionCounter.drops AS drops,
       t.transactionCounter.trades AS trades, t.transactionCounter.moveToIR AS move_to_ir,
       t.transactionCounter.misc AS misc,
       CAST(round(t.transactionCounter.paid, 2) AS DECIMAL(18,2)) AS paid
FROM t
