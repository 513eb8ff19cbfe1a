"""The business reports: payroll, revenue, ratios, audits, loads and history."""
