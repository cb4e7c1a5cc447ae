"""Column expressions: payload text and parsing, UTC calendar and durations, distances, text repair."""
