"""Models, reports, checks and summaries as functions over DataFrames."""
