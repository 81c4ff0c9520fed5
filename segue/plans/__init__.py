"""Pipelines built from operators: the recommender, the resumable staged run and table maintenance."""
