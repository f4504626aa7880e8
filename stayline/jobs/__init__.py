"""Batch jobs that compose operators and write results to the directories configured in the run settings."""
