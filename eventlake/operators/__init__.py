"""DataFrame -> DataFrame building blocks of the event jobs."""
