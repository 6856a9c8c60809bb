"""Column expressions: JSON decoding of values and bodies, and UTC time helpers."""
