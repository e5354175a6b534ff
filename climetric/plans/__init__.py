"""Analyses, reports and end-to-end loading jobs."""
