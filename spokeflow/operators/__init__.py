"""DataFrame operators used to compose the jobs."""
