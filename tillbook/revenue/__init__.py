"""Reports on warehouse sales: revenue by day, region, product and vendor, and currency effects."""
