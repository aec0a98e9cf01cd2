"""End-to-end jobs: each reads a data folder, runs operators and returns or writes results."""
