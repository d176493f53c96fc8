"""The jobs, the daily run, reports and one function per published query."""
