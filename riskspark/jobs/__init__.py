"""End-to-end batch jobs. Each processes its input and writes results to an output directory."""
