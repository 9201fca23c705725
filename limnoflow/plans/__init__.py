"""Named queries: end-to-end jobs that read a directory of input tables and return a result.

Each query is a function of ``(spark, data_dir, settings)``. Files, reports and fitted models are
written to ``settings.output_dir``; input tables are never modified.
"""
