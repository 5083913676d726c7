"""DataFrame-in, DataFrame-out operators over cells, wells, jobs and uploads."""
