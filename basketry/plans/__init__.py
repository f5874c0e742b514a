"""End-to-end jobs that chain readers, operators and writers, and write their results under an output root."""
