"""Relational operators built from DataFrame primitives (joins, windows, grouping)."""
