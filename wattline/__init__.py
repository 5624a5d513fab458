"""wattline: energy-cost analytics for industrial sites on Apache Spark.

The library turns raw 15-minute meter deliveries, day-ahead price files and
daily station weather into priced hourly site tables, fits and applies linear
load models, backtests rolling autoregressive forecasts, and picks the
cheapest hourly equipment settings within operating limits.  Every operator
is a ``DataFrame -> DataFrame`` function keyed by site (or station), so one
Spark job handles any number of sites.

Sub-packages
------------
``functions``   column expressions (time parsing, channel names, formulas)
``sources``     readers, parsers and sinks for the landed tables and files
``operators``   keyed table operators (resampling, cleaning, profiles, models)
``plans``       end-to-end jobs built from the operators
``streaming``   Structured Streaming versions of the landing jobs
"""

__version__ = "0.1.0"
