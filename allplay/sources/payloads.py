"""Schemas of the JSON response bodies, as read by the jobs.

Only the paths the jobs use are declared; every field is nullable and a
missing field parses as NULL. Points are parsed as exact decimals.
"""

PTS = "decimal(38,18)"

ROSTER_SCHEMA = f"""
seasonId int, scoringPeriodId int,
teams array<struct<id:int, roster:struct<entries:array<struct<
  lineupSlotId:int, acquisitionType:string, acquisitionDate:bigint, injuryStatus:string,
  playerPoolEntry:struct<player:struct<id:bigint, fullName:string, defaultPositionId:int,
    proTeamId:int, eligibleSlots:array<int>, injured:boolean,
    stats:array<struct<seasonId:int, scoringPeriodId:int, externalId:string, statSourceId:int,
      statSplitTypeId:int, appliedTotal:{PTS}, appliedStats:map<string,{PTS}>,
      stats:map<string,decimal(38,18)>>>>>>>>>>
"""

TEAM_SCHEMA = f"""
seasonId int, scoringPeriodId int, status struct<previousSeasons:array<int>>,
members array<string>,
teams array<struct<id:int, name:string, abbrev:string, primaryOwner:string,
  record:struct<overall:struct<wins:int, losses:int, ties:int, pointsFor:{PTS},
    pointsAgainst:{PTS}>>,
  transactionCounter:struct<acquisitions:int, drops:int, trades:int, misc:int, moveToIR:int,
    paid:{PTS}>>>
"""

MEMBER_SCHEMA = "id string, displayName string, firstName string, lastName string"

MATCHUP_SCHEMA = f"""
seasonId int, scoringPeriodId int,
schedule array<struct<id:int, matchupPeriodId:int, winner:string, playoffTierType:string,
  home:struct<teamId:int, totalPoints:{PTS}>, away:struct<teamId:int, totalPoints:{PTS}>>>
"""

SETTINGS_SCHEMA = """
seasonId int, scoringPeriodId int,
status struct<firstScoringPeriod:int, finalScoringPeriod:int, previousSeasons:array<int>>,
settings struct<name:string, size:int,
  rosterSettings:struct<lineupSlotCounts:map<string,int>>,
  scoringSettings:struct<scoringItems:array<struct<statId:int, points:decimal(38,18)>>>>
"""

PRO_SCHEDULE_SCHEMA = """
settings struct<proTeams:array<struct<id:int, abbrev:string, name:string, byeWeek:int,
  proGamesByScoringPeriod:map<string,array<struct<id:bigint, scoringPeriodId:int, date:bigint,
    homeProTeamId:int, awayProTeamId:int>>>>>>
"""
