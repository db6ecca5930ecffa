"""Sources and sinks: declared tables, feeds, spreadsheet exports, site files and model endpoints."""
