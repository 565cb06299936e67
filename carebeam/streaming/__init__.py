"""Structured Streaming forms of the ingest, routing and mart jobs.

Every sink is written from `foreachBatch` into a folder named by the
micro-batch id and moved into place as a whole, so a restart from the
checkpoint neither loses nor duplicates rows.
"""
