"""Sources and sinks: stored collections, JSON field maps, XML update requests and saved search responses."""
