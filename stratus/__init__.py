"""stratus: hourly city weather analytics on Spark.

The package turns wide hourly weather files (one column per city, one file
per measure) and a live message feed into long typed readings, assigns each
city a country and time zone from boundary polygons, and answers the
analytical questions built on top: clear-sky springs, monthly country
statistics, seasonal temperature gaps, cleaning and gap filling, data
quality reports, document export and streaming ingestion.

Everything is expressed with the DataFrame API so that Catalyst plans the
work; no function collects data to the Spark driver.
"""

__version__ = "0.1.0"
