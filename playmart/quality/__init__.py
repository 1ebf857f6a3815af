"""Data quality checks that block publishing, and diagnostic audits for pipeline operators."""
