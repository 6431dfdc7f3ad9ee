"""Structured Streaming jobs that ingest polls and maintain live reports.

Polls can arrive days late and must still be included, so a watermark could never evict anything from Spark's state
store. The jobs therefore keep state in their result tables, and each micro-batch reads and rewrites only the affected
partitions. Executors are stateless, and replaying a micro-batch is idempotent.
"""
