"""Structured Streaming jobs over arriving game reports and assignments.

Each job keeps its progress (source offsets and operator state) in a
checkpoint folder and appends what it learns to a plain Parquet table, so a
job stopped at any point restarts where it left off and a repeated batch
neither loses nor double-counts reports.
"""
