"""DataFrame transformations for profiling, splitting, preprocessing, evaluation and scoring."""
