"""Machine learning models for ships and traffic, each with an evaluation report."""
