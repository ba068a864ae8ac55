"""Readers for report tables, CSV report files and the delivered file feed."""
