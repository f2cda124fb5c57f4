"""wattframe: Spark DataFrame jobs for sensor and energy time series.

The package lands raw device messages, refines them into bronze, silver and
gold tables (in batch or with Structured Streaming), and offers DataFrame
operators for resampling, data quality, cross-border electricity flows,
asset/signal queries, community overlap, request-log metrics and geodata.

Layout:
    sources/    readers and writers at the edges (tables, landing files, CSV, exports)
    functions/  column expressions shared by the operators (JSON checks, time parsing, geometry)
    operators/  DataFrame -> DataFrame transformations
    plans/      whole jobs over a folder of input tables, one function per job
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
