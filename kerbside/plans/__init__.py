"""Composed jobs. Each public job takes (spark, data_dir, **options) and returns a DataFrame."""
