"""Jobs that read landed tables and compose operators into reports and runs."""
