"""Load freight records from JSON change packages and allocate costs to the cent, on Spark."""
