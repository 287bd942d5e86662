"""Relational building blocks shared by the flows and reports."""
