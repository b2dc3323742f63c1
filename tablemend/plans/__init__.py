"""Skew-resistant query plans for ordered scans, exact quantiles and lookup joins."""
