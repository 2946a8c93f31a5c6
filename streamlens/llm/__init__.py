"""Training-data operators: cleaning, deduplicating, scoring and packing text.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and a job that applies it to the stored tables.
"""
