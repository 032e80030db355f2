"""Batch jobs that publish reports and maintain tables.

Every job takes ``(spark, source, out_dir=None)``. ``source`` is a data directory or ``Tables``.
``out_dir`` defaults to a new directory under the cluster's shared checkpoint directory.
"""
