"""End-to-end jobs that read input data, run several processing steps and write output files."""
