"""Build the star schema from staging data and maintain its tables."""
