"""Report definition: shared tables, sections and the JSON document."""
