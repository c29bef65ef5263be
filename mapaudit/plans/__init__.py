"""End-to-end jobs: scans plus analyses plus sinks, and jobs over a folder of tables."""
