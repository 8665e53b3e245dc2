"""zonecast: zone supply and demand forecasting on Spark.

Trip records of two families (street-hail and ride-hail) become 15-minute
cells per zone with demand, supply, supply elasticity and a demand excess
ratio (DER).  Cells get per-zone lag, velocity and next-step label features,
are split at a date, joined with a city-wide weather series and fed to a
boosted-tree regressor.  Forecasts and typed-in scenarios are labelled with a
pricing level, a suggested action and contributing factors.

Every step is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
