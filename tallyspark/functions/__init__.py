"""Column -> Column helpers: calendar, clock classes, rounding, percent and text."""
