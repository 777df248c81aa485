"""End-to-end jobs that read, write, register and verify data, and handle their own cleanup."""
