"""Readers and writers at the edges of the jobs: warehouse tables, log lines,
databases over JDBC and message topics."""
