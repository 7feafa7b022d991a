"""Data quality checks for rows the daily batch would silently drop, duplicate, misprice or accept."""
