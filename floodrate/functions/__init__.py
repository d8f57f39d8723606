"""Reusable column expressions for business rules: dates, rates, zones, costs, cells, fields and digests."""
