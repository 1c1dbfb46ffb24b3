"""Sources and sinks: table readers, the landing zone, paged APIs, model files."""
