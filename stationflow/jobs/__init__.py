"""Batch jobs that write data: collection, ingestion, and archive and table maintenance.

Append jobs are idempotent per `batch` name. Rerunning a job with the same name completes any
writes left unfinished by an interrupted run and has no other effect.
"""
