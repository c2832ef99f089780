"""Streaming versions of the batch computations, updated incrementally as Parquet files arrive.

No job uses a watermark, so late data is never dropped. Each job checkpoints its progress in its output
directory: rerunning with the same directory resumes where it stopped, without losing or
duplicating rows.
"""
