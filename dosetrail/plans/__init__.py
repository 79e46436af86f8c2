"""End-to-end plans: the landing-zone model, loads, exports and the query functions."""
