"""End-to-end jobs: read the tables, run the operators, return or write the results."""
