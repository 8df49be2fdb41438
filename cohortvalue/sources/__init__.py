"""Table I/O: schema definitions, validating readers, writers and the shared working directory."""
