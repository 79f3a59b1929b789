"""Column expressions: URL templates, version ranges, partition paths, spreadsheet dates, row digests."""
