"""DataFrame operators: transforms, reports, data-quality checks and models."""
