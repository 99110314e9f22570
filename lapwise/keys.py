"""Key columns shared by every job.

A race is (series_id, season, round_number); a run is a race plus driver; a lap
is a run plus lap_number.
"""

SEASON = ["series_id", "season"]
RACE = ["series_id", "season", "round_number"]
RUN = RACE + ["driver"]
LAP = RUN + ["lap_number"]
