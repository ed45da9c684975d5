"""Source table profiling and data consistency checks."""
