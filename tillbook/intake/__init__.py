"""Ingestion: parsing raw lines, quarantining malformed ones and building the dump calendar."""
