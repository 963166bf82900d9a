"""Column expressions: strict JSON, record decoding, time arithmetic and text formatting."""
