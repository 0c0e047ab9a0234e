"""DataFrame transformations for survey data."""
