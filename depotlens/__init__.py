"""depotlens: supply-chain and dataset analytics as Spark DataFrame jobs.

Operators take DataFrames and return DataFrames; plans bind them to the raw
tables of a data folder; streaming holds the Structured Streaming jobs over the
supply event log.
"""

__version__ = "0.1.0"
