"""Multi-step jobs composed from operators: refreshes, cycles and cutovers."""
