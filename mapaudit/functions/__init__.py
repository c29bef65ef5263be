"""Column expressions for the number and report formats of the exports."""
