"""End-to-end jobs that read a table, chain the operators and publish their outputs."""
