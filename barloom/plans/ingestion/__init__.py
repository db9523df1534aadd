"""Vendor data ingestion."""
