"""gridpanel: gridded environmental time series on Spark.

The package turns satellite moisture swaths, gridded rainfall cubes and raw
temperature grids into one daily panel, audits that panel, builds lag and
seasonal features, validates regressors year by year, and clips quantised
rasters to district boundaries.  Every step is a function from DataFrame to
DataFrame, so jobs chain with ``DataFrame.transform`` and Catalyst plans the
whole chain at once.
"""

from gridpanel.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
