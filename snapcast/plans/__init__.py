"""Models and reports: compositions of the generic operators."""
