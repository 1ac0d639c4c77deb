"""Account analytics on postings: payment graph analysis, approximate aggregates and machine learning models."""
