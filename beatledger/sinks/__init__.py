"""Output sinks: persisted tables, CSV for spreadsheets and nested JSON documents."""
