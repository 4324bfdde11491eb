"""wattline: cleaning, forecasting and scoring of many hourly load series on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function keyed by ``series_id``.
Jobs in :mod:`wattline.plans` and :mod:`wattline.streaming` read the stored tables
from a folder given as an argument and chain the operators into Spark plans.
"""

__version__ = "0.1.0"
