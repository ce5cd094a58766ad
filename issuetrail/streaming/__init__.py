"""Tables maintained by Structured Streaming.

Journals can arrive months late and must never be dropped, so no watermark could safely evict
anything from Spark's state store. Running aggregates are kept in Parquet tables instead, and each
micro-batch rewrites only the affected files; see `UpsertTable`.
"""
