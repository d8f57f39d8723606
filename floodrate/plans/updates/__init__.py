"""Incremental releases of policy records: corrections, late-arriving terms and withdrawals."""
