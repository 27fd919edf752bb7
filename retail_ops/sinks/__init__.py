"""Report writers.  Each writes a folder of part files under a caller-given
run folder (overwriting that run's previous output) and can read it back."""
