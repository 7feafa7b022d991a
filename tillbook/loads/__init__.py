"""Incremental processing of warehouse loads: amount corrections, a journal and a reporting model."""
