"""Record parsing for each feed type.

A decoded poll is kept as a single row, with its records in an array, for as long as possible. This avoids a shuffle
when counting or validating a poll's records, and keeps empty polls from being dropped by a `groupBy`.
"""
