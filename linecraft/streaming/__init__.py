"""Structured Streaming jobs over the play feed.

Each job reads the feed as a file stream and, per micro-batch, merges the new
deliveries into keyed tables (latest delivery wins), then refreshes derived
tables for the games the batch touched. Progress lives in the query's
checkpoint folder, and every table write is keyed and replayable, so a
restarted query neither loses nor double-counts rows.
"""
