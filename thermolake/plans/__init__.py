"""Composed jobs: each function reads the stored tables under a root folder
and returns the job's result as a DataFrame."""
