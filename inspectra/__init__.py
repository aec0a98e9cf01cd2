"""inspectra: food-safety inspection analytics on Spark.

The library turns a raw, append-only scrape log of inspection reports into a
deduplicated fact table, and derives from it the published profiles, trends,
search, map and geocoding outputs. Every operator is a DataFrame -> DataFrame
function; nothing is collected to the driver.

Subpackages:

* ``functions``  column expressions (parsing, cleaning, scales, distances)
* ``sources``    typed readers and writers for the input and output tables
* ``operators``  table operators: cleaning, scoring, insights, geocoding, ...
* ``plans``      end-to-end jobs that read a data folder and run operators
* ``streaming``  Structured Streaming jobs that keep outputs current
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
