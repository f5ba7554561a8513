"""Output sinks: scratch space for intermediate results, and tables that persist between runs."""
