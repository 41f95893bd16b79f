"""Column expressions for missing values, JSON payloads, CSV fields and NumPy vector UDFs."""
