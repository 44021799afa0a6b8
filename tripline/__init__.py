"""tripline: vehicle trip analytics on Spark.

Loads monthly trip files of three vehicle classes whose schemas drift over
time, turns them into one validated, deduplicated trip table, and maintains
hourly zone demand, fare/surge profiles and daily dispatch-base rankings,
with reports and data-quality checks on top.
"""

__version__ = "0.1.0"
