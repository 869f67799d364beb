"""DataFrame-to-DataFrame operators, grouped by the records they work on."""
