"""End-to-end jobs that read input, run a chain of operators and publish the output."""
