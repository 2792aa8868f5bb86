"""DataFrame -> DataFrame operators: cleaning, sampling, reports, statistics."""
