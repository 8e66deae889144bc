"""DataFrame-to-DataFrame operators: parsing, routing, rolling state, windows,
lateness, alerts, de-duplication and word counts."""
