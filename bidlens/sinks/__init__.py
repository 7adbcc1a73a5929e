"""Writers at the edges of the jobs."""
