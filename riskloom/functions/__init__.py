"""Column expressions. None of them shuffles or triggers a job, so they also work on streaming DataFrames."""
