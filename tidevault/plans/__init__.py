"""Scheduled pipelines that orchestrate the stages from the raw log to the marts."""
