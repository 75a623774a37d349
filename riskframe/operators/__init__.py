"""DataFrame operators: cleaning, history rollups, profiling, selection, metrics, splitting."""
