"""End-to-end jobs that read, transform and publish data. Each is safe to rerun or resume."""
