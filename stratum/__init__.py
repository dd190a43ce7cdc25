"""stratum: DataFrame operators for address streams, typed text tables, filtered joins,
skylines and versioned change logs, built on Spark SQL.

Every operator takes and returns DataFrames. Summaries (Bloom filters, Count-Min tables,
range filters, window block counts) are ordinary tables, so they can be written, merged
and joined like any other data.
"""

__version__ = "0.1.2"
