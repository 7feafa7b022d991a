"""Models for handling incomplete and anomalous sales.

A trained model is a DataFrame with a row per product or vendor. It is stored as a table and applied
with joins, so it scales with the size of the catalogue.
"""
