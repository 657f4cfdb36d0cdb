"""DataFrame operators, grouped by the part of the platform they analyse."""
