"""Batch jobs for preparation, training and scoring, plus a resumable pipeline that runs all three."""
