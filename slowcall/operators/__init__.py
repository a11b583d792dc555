"""Operators: guarded calls, window joins, outcome audits and ordered scans."""
