"""End-to-end cleaning jobs that read and write files."""
