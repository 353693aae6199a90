"""Reusable operators over any DataFrame: analytics, table utilities, checks, sketches."""
