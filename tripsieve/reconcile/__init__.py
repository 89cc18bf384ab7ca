"""Check exports for equality and report their differences.

Tables are compared as multisets: row order is ignored and duplicates count. Null equals null, NaN equals
NaN and -0.0 equals 0.0; otherwise doubles must match bit for bit and strings code point by code point.
"""
