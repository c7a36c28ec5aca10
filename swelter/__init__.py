"""Station weather analytics on Spark.

Raw station reports become a clean hourly table; a long-record station's
history, shifted by a learned month-by-hour offset, stands in for a
short-record neighbour; and the resulting histories answer extreme-heat
questions (days and hours over a heat-index threshold, days that never
cooled, trends, gaps, summaries and extracts).

Subpackages:
    functions  column expressions: text parsing, humidity, heat index,
               null-propagating aggregates
    sources    declared schemas, table readers, table and extract writers
    operators  DataFrame -> DataFrame building blocks
    plans      named jobs over a folder of raw tables
    streaming  the same jobs kept current from a stream of reports
"""

__version__ = "0.1.0"
