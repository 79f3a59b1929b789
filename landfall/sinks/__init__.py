"""Writers: CSV exports, tables and load-by-load destinations, feed landing zones, object copies."""
