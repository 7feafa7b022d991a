"""Maintenance of the warehouse and derived tables: corrections, deduplication, archive, summary."""
