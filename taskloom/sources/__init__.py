"""Readers and writers for Parquet tables, CSV exports, uploads, requests and intermediate storage."""
