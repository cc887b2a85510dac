"""dairycast: demand forecasting for perishable dairy goods on Apache Spark.

Raw sale lines are cleaned, rolled up into a monthly customer x item panel,
turned into lag / rolling / calendar / frequency features, used to train and
validate regression models with Spark MLlib, and forecast twelve months ahead
with quarterly and yearly totals.  Every step is a ``DataFrame -> DataFrame``
function that runs distributed; only scalars and fitted models reach the
Spark driver.
"""

from dairycast.config import ForecastConfig

__all__ = ["ForecastConfig"]
