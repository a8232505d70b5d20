"""Skew-resistant query plans for data in which one key holds a large fraction of the rows."""
