"""Structured Streaming jobs: tables read as streams, state kept in Spark's state store, results upserted by key."""
