"""Output sinks with atomic commits, so readers never see partial writes."""
