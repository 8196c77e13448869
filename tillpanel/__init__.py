"""Retail sales analytics on Spark.

Cleans daily till exports, checks them against declarative contracts,
expands them into a month x shop x item panel with forecasting features,
and answers the analytical questions of the sales team (totals, rankings,
pivots, seasonal decomposition, autocorrelation) for every series at once.

Layout:
    sources    - reading the retail tables, Parquet/CSV I/O, checkpoint tables
    functions  - Column-level helpers (date parsing, names, calendar)
    operators  - DataFrame -> DataFrame building blocks
    plans      - complete jobs over a folder of tables, one per question
    streaming  - incremental versions of the daily and monthly totals
"""

__version__ = "0.1.0"
