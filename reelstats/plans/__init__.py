"""End-to-end jobs built from the operators, each runnable over a data folder."""
