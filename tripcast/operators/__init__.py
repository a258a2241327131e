"""DataFrame operators that work on any entity table and event log."""
