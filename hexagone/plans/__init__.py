"""Warehouse builds, integrity checks, refresh, reports and analytics, as DataFrame plans."""
