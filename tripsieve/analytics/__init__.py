"""Traffic, route and revenue analytics on cleaned trips."""
