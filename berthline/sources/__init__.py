"""Sources and sinks: raw tables with explicit schemas, JSON feed payloads,
whitespace text tables, quote feeds, document cell grids, HTML pages and the
writers for reports, CSV panels and JSON payloads."""
