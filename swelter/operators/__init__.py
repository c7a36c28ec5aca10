"""DataFrame -> DataFrame building blocks of the station jobs."""
