"""Structured Streaming jobs that keep the mart and its auxiliary tables up to date.

Late data is always accepted, so no job uses a watermark. To keep state bounded, Spark's state
store holds only state keyed by calendar period; state that grows with the number of products or
rows is stored in the Parquet table that the job maintains.
"""
