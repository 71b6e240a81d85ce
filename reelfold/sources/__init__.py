"""Data sources and sinks: input tables, stored tables, dumps and bulk actions."""
