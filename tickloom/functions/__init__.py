"""Column expressions for timestamps, JSON payloads, order book levels and fill prices."""
