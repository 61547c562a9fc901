"""DataFrame operators: parsing, counting, joining, scoring, ranking and reports."""
