"""Readers for stored tables and raw deliveries: JSON responses, web pages, workbooks and CSV."""
