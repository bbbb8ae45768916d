"""DataFrame -> DataFrame operators of the hourly sensor jobs."""
