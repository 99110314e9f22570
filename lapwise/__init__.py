"""lapwise: motor-racing lap analytics on Spark DataFrames.

Cleans received lap timing and joins it to the calendar and weather, measures
pace against each race's clean median, estimates what a pit stop costs, fits
and backtests lap-time models, and ranks tyre plans with bootstrap intervals,
for every series, season, race and driver of a table at once.
"""

import sys

from pyspark import cloudpickle

from lapwise.keys import LAP, RACE, RUN, SEASON

# Functions this package hands to Python workers (the per-group solvers run by
# applyInPandas) are pickled by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["LAP", "RACE", "RUN", "SEASON"]
