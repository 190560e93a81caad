"""Bulk import and export: upserts, error-tolerant loads, JSON, downloads and uploads."""
