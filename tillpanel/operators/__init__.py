"""DataFrame -> DataFrame building blocks: cleaning, profiling, grids, windows,
aggregates, rankings, time series and contracts."""
