"""Reading raw inputs and landing them as typed tables."""
