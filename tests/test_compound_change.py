"""Stop costs by compound change on laps worked out by hand."""

from lapwise.operators import pit_loss as pl

RUN_KEY = "series_id long, season int, round_number int, driver string"


def test_stops_split_by_change(spark):
    laps = [(1, 2024, 3, d, lap, c) for d, compounds in {
        "ABC": [" soft", "SOFT", "hard ", "HARD", None], "XYZ": ["Soft", "soft", "HARD", "HARD", "HARD"],
    }.items() for lap, c in enumerate(compounds, 1)]
    ingested = spark.createDataFrame(laps, f"{RUN_KEY}, lap_number int, compound string")
    kept = spark.createDataFrame([(1, 2024, 3, "ABC", 2, 20.0), (1, 2024, 3, "XYZ", 2, 24.0), (1, 2024, 3, "ABC", 4, 30.0),
                                  (1, 2024, 3, "XYZ", 4, 18.0)], f"{RUN_KEY}, in_lap int, loss_s double")
    found = {tuple(r)[3:] for r in pl.loss_by_compound_change(ingested, kept).collect()}
    assert found == {("SOFT", "HARD", 2, 22.0, 22.0), ("HARD", None, 1, 30.0, 30.0), ("HARD", "HARD", 1, 18.0, 18.0)}
