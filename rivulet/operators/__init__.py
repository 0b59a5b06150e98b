"""DataFrame-to-DataFrame operators: parsing, keyed aggregates, event-time
windows, window joins and co-groups, lateness, enrichment and sketches."""
