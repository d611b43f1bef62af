"""Domain-agnostic DataFrame operators that work on any table."""
