"""Reading input tables and storing features, models, run records and segments."""
