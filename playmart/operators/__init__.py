"""DataFrame -> DataFrame operators of the load, checks and reports."""
