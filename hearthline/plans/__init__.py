"""Pipelines that chain several jobs, from uploaded files to the final report."""
