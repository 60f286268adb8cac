"""The NumPy and Arrow steps that tasks apply to one bounded batch at a time."""
