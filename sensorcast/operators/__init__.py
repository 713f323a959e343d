"""DataFrame -> DataFrame building blocks of the reading, profile and forecast jobs."""
