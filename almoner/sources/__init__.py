"""Readers and writers: project tables, CSV and workbook ingest, staging, reports."""
