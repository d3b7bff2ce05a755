"""aeroloom: Spark-native analytics for urban air-quality, weather and traffic feeds.

The library turns raw site-registry arrivals, hourly air, weather and traffic
feeds, landed provider responses and topic messages into stored tables, an
hourly wide history per site, profiling and map summaries, traffic imputation
and what-if pollutant forecasts. Every step is a DataFrame transformation, so
Catalyst plans it and the work spreads over the cluster.
"""

from aeroloom.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
