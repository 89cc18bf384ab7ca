"""Worker CPU and memory usage, parsed from log lines like ``node,311.40%,2.217GiB / 7.637GiB``."""
