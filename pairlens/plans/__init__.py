"""Named jobs and reports, each a function of (spark, table root) returning a DataFrame."""
