"""End-to-end jobs that read from input paths, write their outputs and report the results."""
