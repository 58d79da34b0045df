"""Classifiers and their Spark training jobs."""
