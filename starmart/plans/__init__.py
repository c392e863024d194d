"""Warehouse jobs for loading, validation, maintenance, reporting and forecasting.

Each job has two layers: a transformation function that operates on DataFrames, and an entry point
that takes `(spark, data_dir)`, reads the feeds and calls it. Entry points that write output take a
`target` directory, which defaults to a new directory under the shared checkpoint directory.
"""
