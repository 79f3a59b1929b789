"""Readers: source databases, workbooks, JSON documents, feeds, archives and object stores."""
