"""Structured Streaming jobs that update tables incrementally as rows arrive.

Each ``start_*`` function takes streaming DataFrames and a location, and returns the running query. The query is
checkpointed under the same location, so calling the function again resumes from that checkpoint. Rows can arrive
hundreds of days late and must never be dropped, so no watermarks are used, and state is stored in RocksDB.
"""
