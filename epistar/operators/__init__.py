"""DataFrame operators: cleaning, keys, dimensions, facts, marts, checks and reports."""
