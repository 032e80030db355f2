"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job takes ``(spark, source, out_dir=None, *, pace=CATCH_UP)``, processes the available files
and returns its output table. Restarting with the same ``out_dir`` resumes from the checkpoint.

Line items can arrive months late or with mistyped dates and must never be dropped, so no job uses
a watermark. The state store holds only per-product aggregates. State that grows with the number of
line items is kept in persistent tables instead, where Spark can prune it and split skewed keys.
"""
